SELECT f.run_id, f.concurrency, round_even(f.j_per_1k / 1000, 3) AS j_per_token,
       round_even(2.0 * s.n_params * f.useful_tok_s / s.peak_flops * 100, 2) AS mfu_pct,
       round_even(s.bytes_per_param * s.n_params * f.gen_tok_s / (f.concurrency * s.peak_bw) * 100, 1) AS mbu_pct
FROM sweep_frontiers f LEFT JOIN model_specs s ON f.model_id = s.model_id
