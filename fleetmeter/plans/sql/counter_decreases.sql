WITH d AS (SELECT DISTINCT deployment_id, gpu_uuid, ts, energy_mj, prompt_tokens_total, generation_tokens_total
           FROM gpu_telemetry),
l AS (
  UNPIVOT d ON energy_mj, prompt_tokens_total, generation_tokens_total INTO NAME counter VALUE value
),
p AS (
  SELECT *, lag(value) OVER (PARTITION BY deployment_id, gpu_uuid, counter ORDER BY ts, value) AS previous_value
  FROM l
)
SELECT DISTINCT deployment_id, gpu_uuid, ts, counter, previous_value, value FROM p WHERE value < previous_value
