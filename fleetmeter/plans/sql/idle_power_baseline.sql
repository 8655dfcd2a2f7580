WITH d AS (SELECT DISTINCT * FROM sweep_samples)
SELECT run_id, count(*) FILTER (WHERE num_requests_running = 0) AS idle_rows,
       round_even(avg(power_watts) FILTER (WHERE num_requests_running = 0), 1) AS idle_power_w,
       avg(gpu_util_pct) FILTER (WHERE num_requests_running = 0) AS idle_util
FROM d GROUP BY run_id
