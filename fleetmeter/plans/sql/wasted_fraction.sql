SELECT deployment_id, count(*) AS windows,
       count(*) FILTER (WHERE avg_gpu_util < 25) AS idle_windows,
       count(*) FILTER (WHERE avg_gpu_util >= 90 AND prompt_tokens_win + gen_tokens_win <= 1000
                          AND gen_tokens_win >= 0.3 * (prompt_tokens_win + gen_tokens_win)) AS waste_windows,
       (count(*) FILTER (WHERE avg_gpu_util < 25)
        + count(*) FILTER (WHERE avg_gpu_util >= 90 AND prompt_tokens_win + gen_tokens_win <= 1000
                             AND gen_tokens_win >= 0.3 * (prompt_tokens_win + gen_tokens_win))) / count(*) AS wasted_fraction
FROM win GROUP BY deployment_id
