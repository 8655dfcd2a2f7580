SELECT deployment_id, count(*) AS row_count,
       count(*) FILTER (WHERE gpu_util_pct < 0 OR gpu_util_pct > 100 OR isnan(gpu_util_pct)) AS util_out,
       count(*) FILTER (WHERE power_watts < 0 OR power_watts > 90 OR isnan(power_watts)) AS power_out,
       count(*) FILTER (WHERE kv_cache_usage_perc < 0 OR kv_cache_usage_perc > 1 OR isnan(kv_cache_usage_perc)) AS kv_out,
       count(*) FILTER (WHERE num_requests_running < 0 OR num_requests_waiting < 0) AS requests_out
FROM gpu_telemetry GROUP BY deployment_id
