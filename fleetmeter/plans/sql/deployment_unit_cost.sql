SELECT deployment_id, count(*) AS windows, count(*) * 15 / 3600.0 AS gpu_hours,
       sum(prompt_tokens_win + gen_tokens_win)::BIGINT AS useful_tokens,
       count(*) * 15 / 3600.0 * 0.8508 AS usd,
       count(*) * 15 / 3600.0 * 0.8508 / nullif(sum(prompt_tokens_win + gen_tokens_win), 0) * 1e6 AS usd_per_1m_useful_tokens
FROM win GROUP BY deployment_id
