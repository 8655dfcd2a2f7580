SELECT run_id, concurrency, power_w <= 72 AS power_within_envelope,
       j_per_1k < lag(j_per_1k) OVER (PARTITION BY run_id ORDER BY concurrency) AS j_falls
FROM sweep_frontiers
