SELECT deployment_id,
       count(*) FILTER (WHERE ok) AS scored_windows,
       count(*) FILTER (WHERE ok AND NOT (avg_gpu_util < lo OR avg_gpu_util > hi)) AS inside_windows,
       (count(*) FILTER (WHERE ok AND NOT (avg_gpu_util < lo OR avg_gpu_util > hi)))
         / nullif(count(*) FILTER (WHERE ok), 0) AS coverage
FROM scored GROUP BY deployment_id
