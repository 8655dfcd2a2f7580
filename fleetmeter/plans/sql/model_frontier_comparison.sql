WITH b AS (SELECT * FROM sweep_frontiers WHERE run_id = (SELECT min(run_id) FROM sweep_frontiers))
SELECT o.run_id AS other_run_id, o.concurrency, b.useful_tok_s AS base_useful_tok_s, b.j_per_1k AS base_j_per_1k,
       o.useful_tok_s AS other_useful_tok_s, o.j_per_1k AS other_j_per_1k,
       round_even((o.j_per_1k - b.j_per_1k) / b.j_per_1k * 100, 0) AS delta_pct
FROM sweep_frontiers o JOIN b ON o.concurrency = b.concurrency
WHERE o.run_id <> b.run_id
