, made AS (SELECT *, next_actual - next_forecast AS error FROM fcast WHERE n_before >= 36),
errors AS (SELECT deployment_id, gpu_uuid, wsm, error FROM made WHERE error IS NOT NULL),
paired AS (
  SELECT m.deployment_id, m.gpu_uuid, m.wsm, m.next_forecast, m.next_actual, e.error,
         row_number() OVER (PARTITION BY m.deployment_id, m.gpu_uuid, m.wsm ORDER BY e.wsm DESC) AS age
  FROM made m LEFT JOIN errors e ON e.deployment_id = m.deployment_id AND e.gpu_uuid = m.gpu_uuid AND e.wsm < m.wsm
)
SELECT deployment_id, gpu_uuid, epoch_ms(wsm) AS window_start, any_value(next_forecast) AS predicted_util,
       count(*) FILTER (WHERE round(next_forecast + error, 6) < 20) / nullif(count(error), 0) AS idle_risk,
       any_value(next_actual) < 20 AS was_idle
FROM paired WHERE age <= 240 GROUP BY deployment_id, gpu_uuid, wsm
