SELECT deployment_id, epoch_ms(wsm - wsm % 3600000) AS hour_start, count(*) AS windows,
       count(DISTINCT gpu_uuid) AS gpus, avg(avg_gpu_util) AS avg_gpu_util,
       sum(energy_joules_win) AS energy_joules, sum(gen_tokens_win)::BIGINT AS gen_tokens,
       sum(gen_tokens_win + prompt_tokens_win)::BIGINT AS useful_tokens,
       sum(energy_joules_win) / nullif(sum(gen_tokens_win), 0) * 1000 AS joules_per_1k_tokens,
       count(*) FILTER (WHERE avg_gpu_util < 25) AS idle_windows,
       count(*) FILTER (WHERE avg_gpu_util >= 90 AND prompt_tokens_win + gen_tokens_win <= 1000
                          AND gen_tokens_win >= 0.3 * (prompt_tokens_win + gen_tokens_win)) AS waste_windows
FROM win GROUP BY deployment_id, wsm - wsm % 3600000
