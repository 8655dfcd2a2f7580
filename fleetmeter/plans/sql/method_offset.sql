WITH o AS (
  SELECT run_id, concurrency, round_even((j_per_1k_counter - j_per_1k) / j_per_1k * 100, 1) AS offset_pct
  FROM sweep_frontiers WHERE j_per_1k_counter IS NOT NULL
)
SELECT run_id, concurrency, offset_pct, median(offset_pct) OVER (PARTITION BY run_id) AS run_median_offset_pct FROM o
