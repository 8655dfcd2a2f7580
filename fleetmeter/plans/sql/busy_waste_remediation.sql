SELECT deployment_id, gpu_uuid, epoch_ms(wsm) AS window_start, 'WASTE_HIGH_UTIL' AS condition_flag,
       'Raise batch concurrency or right-size the model: high util, low useful throughput' AS recommended_action,
       155.25 AS est_reclaimable_usd_per_mo
FROM win
WHERE avg_gpu_util >= 90 AND prompt_tokens_win + gen_tokens_win <= 1000
  AND gen_tokens_win >= 0.3 * (prompt_tokens_win + gen_tokens_win)
