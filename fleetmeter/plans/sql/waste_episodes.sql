, flagged AS (
  SELECT *, CASE WHEN avg_gpu_util < 25 THEN 'IDLE_WINDOW' ELSE 'WASTE_HIGH_UTIL' END AS flag
  FROM win
  WHERE avg_gpu_util < 25 OR (avg_gpu_util >= 90 AND prompt_tokens_win + gen_tokens_win <= 1000
                              AND gen_tokens_win >= 0.3 * (prompt_tokens_win + gen_tokens_win))
), starts AS (
  SELECT *, CASE WHEN lag(wsm) OVER s = wsm - 15000 AND lag(flag) OVER s = flag THEN 0 ELSE 1 END AS new_episode
  FROM flagged WINDOW s AS (PARTITION BY deployment_id, gpu_uuid ORDER BY wsm)
), numbered AS (
  SELECT *, sum(new_episode) OVER (PARTITION BY deployment_id, gpu_uuid ORDER BY wsm) AS episode FROM starts
)
SELECT deployment_id, gpu_uuid, epoch_ms(min(wsm)) AS start_ts, epoch_ms(max(wsm) + 15000) AS end_ts,
       flag AS condition_flag, count(*) AS windows, sum(energy_joules_win) AS energy_joules,
       count(*) * 15 / 3600.0 * 0.8508::DOUBLE AS gpu_cost_usd,
       CASE flag WHEN 'IDLE_WINDOW' THEN 'Consolidate or scale down: GPU allocated but idle'
                 ELSE 'Raise batch concurrency or right-size the model: high util, low useful throughput' END AS recommended_action
FROM numbered GROUP BY deployment_id, gpu_uuid, flag, episode
