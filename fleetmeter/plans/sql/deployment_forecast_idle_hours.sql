, ends AS (
  SELECT * FROM fcast QUALIFY row_number() OVER (PARTITION BY deployment_id, gpu_uuid ORDER BY wsm DESC) = 1
), slots AS (
  SELECT * FROM slot_state QUALIFY row_number() OVER (PARTITION BY deployment_id, gpu_uuid, slot ORDER BY wsm DESC) = 1
), steps AS (
  SELECT e.*, ((SELECT max(wsm) FROM win) - e.wsm) // 15000 + g.i AS h FROM ends e, range(1, 5761) g(i) WHERE e.n_before >= 36
), idle AS (
  SELECT p.deployment_id, count(*) FILTER (WHERE round(
           p.next_trend + coalesce(s.seas, 0) + pow(p.next_phi, p.h) * coalesce(p.r, 0), 6) < 20) AS windows
  FROM steps p LEFT JOIN slots s
    ON s.deployment_id = p.deployment_id AND s.gpu_uuid = p.gpu_uuid AND s.slot = (p.slot + p.h) % 12
  GROUP BY p.deployment_id
), counted AS (
  SELECT deployment_id, count(*) AS gpus, count(*) FILTER (WHERE n_before >= 36) AS forecast_gpus FROM ends GROUP BY deployment_id
)
SELECT deployment_id, gpus, forecast_gpus, windows * 15 / 3600.0::DOUBLE AS idle_gpu_hours,
       windows * 15 / 3600.0::DOUBLE / nullif(24 * forecast_gpus, 0) AS idle_share
FROM counted LEFT JOIN idle USING (deployment_id)
