-- Shared prefix: distinct telemetry rows and their 15 s window aggregates per GPU series.
WITH dedup AS (SELECT DISTINCT * FROM gpu_telemetry),
win AS (
  SELECT deployment_id, gpu_uuid, ts - ts % 15000 AS wsm,
         avg(gpu_util_pct) AS avg_gpu_util,
         max(generation_tokens_total) - min(generation_tokens_total) AS gen_tokens_win,
         max(prompt_tokens_total) - min(prompt_tokens_total) AS prompt_tokens_win,
         (max(energy_mj) - min(energy_mj)) / 1000.0 AS energy_joules_win
  FROM dedup GROUP BY deployment_id, gpu_uuid, ts - ts % 15000
)
