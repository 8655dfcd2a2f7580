-- Per run and phase over kept rows: J/1k and J/token, MFU, MBU, TTFT p95, goodput, prefill share.
, a AS (
  SELECT run_id, concurrency, arg_min(model_id, seq) AS model_id, avg(power_watts) AS pw,
         (arg_max(ts, seq) - arg_min(ts, seq)) / 1000.0 AS dt,
         arg_max(generation_tokens_total, seq) - arg_min(generation_tokens_total, seq) AS dg,
         arg_max(u, seq) - arg_min(u, seq) AS du,
         quantile_cont(ttft_seconds, 0.95) FILTER (WHERE ttft_seconds > 0) AS p95,
         count(*) FILTER (WHERE ttft_seconds > 0) AS n_ttft,
         count(*) FILTER (WHERE ttft_seconds > 0 AND ttft_seconds <= 1.0) AS ok_ttft
  FROM st WHERE kept GROUP BY run_id, concurrency
), r AS (
  SELECT a.*, dg / nullif(dt, 0) AS gt, du / nullif(dt, 0) AS ut, s.n_params, s.bytes_per_param, s.peak_flops, s.peak_bw
  FROM a LEFT JOIN model_specs s ON s.model_id = a.model_id
), m AS (SELECT *, pw / nullif(ut, 0) * 1000 AS jp FROM r)
SELECT run_id, concurrency, round_even(ut, 1) AS useful_tps, round_even(gt, 1) AS gen_tps,
       round_even(jp, 0)::BIGINT AS j_per_1k, round_even(jp / 1000, 3) AS j_per_token,
       round_even(2 * n_params * ut / peak_flops * 100, 2) AS mfu_pct,
       round_even(bytes_per_param * n_params * gt / (concurrency * peak_bw) * 100, 1) AS mbu_pct,
       round_even(p95, 3) AS ttft_p95_s,
       round_even(ut * ok_ttft / nullif(n_ttft, 0), 1) AS goodput_tps,
       1 - gt / nullif(ut, 0) AS prefill_share
FROM m
