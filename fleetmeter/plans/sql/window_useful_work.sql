SELECT deployment_id, gpu_uuid, epoch_ms(wsm) AS window_start,
       prompt_tokens_win + gen_tokens_win AS useful_tokens_win,
       (prompt_tokens_win + gen_tokens_win) / 15.0 AS useful_tokens_per_sec,
       energy_joules_win / nullif(prompt_tokens_win + gen_tokens_win, 0) * 1000 AS joules_per_1k_useful,
       prompt_tokens_win / nullif(prompt_tokens_win + gen_tokens_win, 0) AS prefill_share
FROM win
