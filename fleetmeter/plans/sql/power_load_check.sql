WITH d AS (SELECT DISTINCT * FROM gpu_telemetry),
p AS (
  SELECT deployment_id, avg(power_watts) FILTER (WHERE gpu_util_pct > 80) AS high_util_power,
         avg(power_watts) FILTER (WHERE gpu_util_pct < 20) AS low_util_power
  FROM d GROUP BY deployment_id
)
SELECT deployment_id, high_util_power, low_util_power, high_util_power > low_util_power AS passes FROM p
