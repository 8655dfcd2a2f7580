WITH d AS (SELECT DISTINCT * FROM sweep_samples)
SELECT run_id, ts, (ts - min(ts) OVER (PARTITION BY run_id)) / 60000.0 AS minutes, power_watts, gpu_util_pct FROM d
