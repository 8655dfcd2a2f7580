-- The causal seasonal model, step by step over each series' windows.
, t AS (
  SELECT *, (wsm // 15000) % 12 AS slot, row_number() OVER s - 1 AS n_before,
         CASE WHEN count(*) OVER (s ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING) = 12
              THEN avg(avg_gpu_util) OVER (s ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING) END AS trend
  FROM win WINDOW s AS (PARTITION BY deployment_id, gpu_uuid ORDER BY wsm)
), se AS (
  SELECT *, coalesce(avg(avg_gpu_util - trend) OVER (PARTITION BY deployment_id, gpu_uuid, slot ORDER BY wsm
                     ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING), 0) AS seasonal
  FROM t
), lr AS (
  SELECT *, lag(avg_gpu_util - trend - seasonal) OVER s AS lag_r, avg_gpu_util - trend - seasonal AS r
  FROM se WINDOW s AS (PARTITION BY deployment_id, gpu_uuid ORDER BY wsm)
), ph AS (
  SELECT *, greatest(-0.99, least(0.99, coalesce(
           sum(r * lag_r) OVER (s ROWS BETWEEN 239 PRECEDING AND 1 PRECEDING)
           / nullif(sum(CASE WHEN r IS NOT NULL AND lag_r IS NOT NULL THEN lag_r * lag_r END)
                    OVER (s ROWS BETWEEN 239 PRECEDING AND 1 PRECEDING), 0), 0))) AS phi
  FROM lr WINDOW s AS (PARTITION BY deployment_id, gpu_uuid ORDER BY wsm)
), fc AS (
  SELECT *, trend + seasonal + phi * coalesce(lag_r, 0) AS forecast FROM ph
), er AS (
  SELECT *, sqrt(avg((avg_gpu_util - forecast) * (avg_gpu_util - forecast))
                 OVER (s ROWS BETWEEN 240 PRECEDING AND 1 PRECEDING)) AS rmse
  FROM fc WINDOW s AS (PARTITION BY deployment_id, gpu_uuid ORDER BY wsm)
), scored AS (
  SELECT *, n_before >= 30 AND forecast IS NOT NULL AND rmse IS NOT NULL AS ok,
         forecast - 1.959964 * rmse AS lo, forecast + 1.959964 * rmse AS hi
  FROM er
)
