WITH e AS (
  SELECT f.run_id, f.concurrency, f.j_per_1k,
         round_even(2.0 * s.n_params * f.useful_tok_s / s.peak_flops * 100, 2) AS mfu_pct,
         round_even(s.bytes_per_param * s.n_params * f.gen_tok_s / (f.concurrency * s.peak_bw) * 100, 1) AS mbu_pct
  FROM sweep_frontiers f LEFT JOIN model_specs s ON f.model_id = s.model_id
)
SELECT run_id, min(concurrency) AS lowest_concurrency, max(concurrency) AS highest_concurrency,
       arg_min(j_per_1k, concurrency)::DOUBLE / arg_max(j_per_1k, concurrency) AS batching_span,
       min(mfu_pct) AS min_mfu_pct, max(mfu_pct) AS max_mfu_pct, min(mbu_pct) AS min_mbu_pct, max(mbu_pct) AS max_mbu_pct
FROM e GROUP BY run_id
