-- Window counter deltas from per-row increments that cross window edges and survive resets.
WITH d AS (SELECT DISTINCT deployment_id, gpu_uuid, ts, energy_mj, prompt_tokens_total, generation_tokens_total
           FROM gpu_telemetry),
l AS (
  UNPIVOT d ON energy_mj, prompt_tokens_total, generation_tokens_total INTO NAME counter VALUE value
),
p AS (
  SELECT *, lag(value) OVER (PARTITION BY deployment_id, gpu_uuid, counter ORDER BY ts, value) AS previous_value
  FROM l
),
i AS (
  SELECT deployment_id, gpu_uuid, ts - ts % 15000 AS wsm, counter,
         CASE WHEN previous_value IS NULL THEN 0 WHEN value >= previous_value THEN value - previous_value ELSE value END AS inc
  FROM p
),
w AS (
  SELECT deployment_id, gpu_uuid, wsm,
         sum(inc) FILTER (WHERE counter = 'generation_tokens_total')::BIGINT AS gen_tokens_win,
         sum(inc) FILTER (WHERE counter = 'prompt_tokens_total')::BIGINT AS prompt_tokens_win,
         sum(inc) FILTER (WHERE counter = 'energy_mj') / 1000.0 AS energy_joules_win
  FROM i GROUP BY deployment_id, gpu_uuid, wsm
)
SELECT deployment_id, gpu_uuid, epoch_ms(wsm) AS window_start, gen_tokens_win, prompt_tokens_win, energy_joules_win,
       energy_joules_win / nullif(gen_tokens_win, 0) * 1000 AS joules_per_1k_tokens
FROM w
