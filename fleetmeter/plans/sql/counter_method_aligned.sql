, a AS (
  SELECT run_id, concurrency, count(*) FILTER (WHERE energy_step) AS steps,
         arg_max(energy_mj, seq) FILTER (WHERE energy_step) AS e_hi, arg_max(u, seq) FILTER (WHERE energy_step) AS u_hi,
         arg_min(energy_mj, seq) FILTER (WHERE energy_step) AS e_lo, arg_min(u, seq) FILTER (WHERE energy_step) AS u_lo
  FROM st WHERE kept GROUP BY run_id, concurrency
)
SELECT run_id, concurrency,
       round_even(CASE WHEN steps >= 4 AND u_hi <> u_lo AND e_hi <> e_lo THEN (e_hi - e_lo) / (u_hi - u_lo) END, 0)::BIGINT
         AS j_per_1k_counter_aligned
FROM a
