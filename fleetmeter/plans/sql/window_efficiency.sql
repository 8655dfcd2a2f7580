SELECT deployment_id, gpu_uuid, epoch_ms(wsm) AS window_start, avg_gpu_util, gen_tokens_win, prompt_tokens_win,
       energy_joules_win, energy_joules_win / nullif(gen_tokens_win, 0) * 1000 AS joules_per_1k_tokens
FROM win
