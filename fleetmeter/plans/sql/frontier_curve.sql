SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY useful_tok_s, concurrency) AS point_order,
       concurrency, useful_tok_s, j_per_1k
FROM sweep_frontiers
