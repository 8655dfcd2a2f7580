-- Sweep phases: ordered distinct rows, the phase reached so far, edge trimming, counter steps.
WITH d AS (SELECT DISTINCT * FROM sweep_samples),
o AS (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY ts, generation_tokens_total, prompt_tokens_total, energy_mj,
                               deployment_id, model_id, gpu_uuid, gpu_model, gpu_util_pct, sm_active_ratio,
                               tensor_active_ratio, dram_active_ratio, fb_used_mib, power_watts, temp_celsius,
                               num_requests_running, num_requests_waiting, kv_cache_usage_perc, ttft_seconds,
                               inter_token_latency_s, e2e_latency_seconds) - 1 AS seq
  FROM d
),
ph AS (
  SELECT *, max(CASE WHEN num_requests_running IN (1, 2, 4, 8, 16, 32) THEN num_requests_running END)
              OVER (PARTITION BY run_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS concurrency
  FROM o
),
tr AS (
  SELECT *, ts >= min(ts) OVER p + 15000 AND ts <= max(ts) OVER p - 15000 AS inside
  FROM ph WHERE concurrency IS NOT NULL WINDOW p AS (PARTITION BY run_id, concurrency)
),
k AS (SELECT *, inside OR NOT bool_or(inside) OVER (PARTITION BY run_id, concurrency) AS kept FROM tr),
st AS (
  SELECT *, CASE WHEN kept THEN coalesce(energy_mj <> lag(energy_mj) OVER q, false) END AS energy_step,
         lag(energy_mj) OVER q AS prev_e, lag(prompt_tokens_total + generation_tokens_total) OVER q AS prev_u,
         prompt_tokens_total + generation_tokens_total AS u
  FROM k WINDOW q AS (PARTITION BY run_id, concurrency, kept ORDER BY seq)
)
