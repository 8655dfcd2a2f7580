SELECT run_id, concurrency, useful_tok_s,
       round_even(0.8508 / nullif(useful_tok_s * 3600, 0) * 1e6, 2) AS usd_per_1m_useful_tokens
FROM sweep_frontiers
