-- One-step-ahead values for a window placed 15 s after each window, from history up to it.
, nx AS (
  SELECT *, CASE WHEN count(*) OVER (s ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) = 12
                 THEN avg(avg_gpu_util) OVER (s ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) END AS next_trend,
         greatest(-0.99, least(0.99, coalesce(
           sum(r * lag_r) OVER (s ROWS BETWEEN 238 PRECEDING AND CURRENT ROW)
           / nullif(sum(CASE WHEN r IS NOT NULL AND lag_r IS NOT NULL THEN lag_r * lag_r END)
                    OVER (s ROWS BETWEEN 238 PRECEDING AND CURRENT ROW), 0), 0))) AS next_phi,
         sqrt(avg((avg_gpu_util - forecast) * (avg_gpu_util - forecast))
              OVER (s ROWS BETWEEN 239 PRECEDING AND CURRENT ROW)) AS next_rmse,
         count(avg_gpu_util - forecast) OVER (s ROWS BETWEEN 239 PRECEDING AND CURRENT ROW) AS next_n,
         CASE WHEN lead(wsm) OVER s = wsm + 15000 THEN lead(avg_gpu_util) OVER s END AS next_actual,
         (slot + 1) % 12 AS next_slot
  FROM scored WINDOW s AS (PARTITION BY deployment_id, gpu_uuid ORDER BY wsm)
), slot_state AS (
  SELECT deployment_id, gpu_uuid, slot, wsm,
         avg(avg_gpu_util - trend) OVER (PARTITION BY deployment_id, gpu_uuid, slot ORDER BY wsm
                                        ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS seas
  FROM scored
), nf AS (
  SELECT nx.*, coalesce(ss.seas, 0) AS next_seasonal
  FROM nx ASOF LEFT JOIN slot_state ss
    ON nx.deployment_id = ss.deployment_id AND nx.gpu_uuid = ss.gpu_uuid AND nx.next_slot = ss.slot
   AND nx.wsm >= ss.wsm
), fcast AS (
  SELECT *, next_trend + next_seasonal + next_phi * coalesce(r, 0) AS next_forecast FROM nf
)
