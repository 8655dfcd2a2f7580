, a AS (
  SELECT run_id, concurrency, avg(power_watts) AS pw,
         (arg_max(ts, seq) - arg_min(ts, seq)) / 1000.0 AS dt,
         arg_max(generation_tokens_total, seq) - arg_min(generation_tokens_total, seq) AS dg,
         arg_max(u, seq) - arg_min(u, seq) AS du,
         count(*) FILTER (WHERE energy_step) AS steps,
         arg_max(energy_mj, seq) FILTER (WHERE energy_step) AS e_hi, arg_max(u, seq) FILTER (WHERE energy_step) AS u_hi,
         arg_min(prev_e, seq) FILTER (WHERE energy_step) AS e_lo, arg_min(prev_u, seq) FILTER (WHERE energy_step) AS u_lo
  FROM st WHERE kept GROUP BY run_id, concurrency
), r AS (
  SELECT *, dg / nullif(dt, 0) AS gt, du / nullif(dt, 0) AS ut,
         CASE WHEN steps >= 4 AND u_hi <> u_lo AND e_hi <> e_lo THEN (e_hi - e_lo) / (u_hi - u_lo) END AS jc
  FROM a
)
SELECT run_id, concurrency, round_even(pw, 1) AS power_w, round_even(ut, 1) AS useful_tok_s, round_even(gt, 1) AS gen_tok_s,
       round_even(pw / nullif(ut, 0) * 1000, 0)::BIGINT AS j_per_1k,
       round_even(pw / nullif(gt, 0) * 1000, 0)::BIGINT AS j_per_1k_gen_only,
       round_even(jc, 0)::BIGINT AS j_per_1k_counter
FROM r
