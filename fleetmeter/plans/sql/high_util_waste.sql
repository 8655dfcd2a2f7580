SELECT deployment_id, gpu_uuid, epoch_ms(wsm) AS window_start, avg_gpu_util, gen_tokens_win, prompt_tokens_win,
       prompt_tokens_win + gen_tokens_win AS useful_tokens_win,
       (prompt_tokens_win + gen_tokens_win) / 15.0 AS useful_tokens_per_sec,
       'WASTE_HIGH_UTIL' AS waste_flag
FROM win
WHERE avg_gpu_util >= 90 AND prompt_tokens_win + gen_tokens_win <= 1000
  AND gen_tokens_win >= 0.3 * (prompt_tokens_win + gen_tokens_win)
