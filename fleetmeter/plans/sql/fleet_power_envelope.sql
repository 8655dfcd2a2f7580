WITH w AS (
  SELECT deployment_id, gpu_uuid, gpu_model, ts - ts % 15000 AS wsm,
         avg(power_watts) FILTER (WHERE NOT isnan(power_watts)) AS power
  FROM (SELECT DISTINCT * FROM gpu_telemetry) GROUP BY ALL
)
SELECT deployment_id, epoch_ms(wsm - wsm % 3600000) AS hour_start, count(*) AS windows,
       count(power > tdp_w) AS measured_windows, count(*) FILTER (WHERE power > tdp_w) AS over_windows,
       count(*) FILTER (WHERE power > tdp_w) / nullif(count(power > tdp_w), 0) AS over_share
FROM w LEFT JOIN gpu_products USING (gpu_model) GROUP BY deployment_id, wsm - wsm % 3600000
