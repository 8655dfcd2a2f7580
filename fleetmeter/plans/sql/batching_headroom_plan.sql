WITH best AS (
  SELECT model_id, concurrency AS best_concurrency, useful_tok_s AS best_useful_tok_s FROM sweep_frontiers WHERE useful_tok_s > 0
  QUALIFY row_number() OVER (PARTITION BY model_id ORDER BY useful_tok_s DESC, concurrency) = 1
), w AS (
  SELECT deployment_id, gpu_uuid, model_id, ts - ts % 15000 AS wsm,
         coalesce((max(prompt_tokens_total) - min(prompt_tokens_total) + max(generation_tokens_total) - min(generation_tokens_total))
                  / nullif((max(ts) - min(ts)) / 1000.0::DOUBLE, 0), 0) AS rate
  FROM (SELECT DISTINCT * FROM gpu_telemetry) GROUP BY ALL
), out AS (
  SELECT deployment_id, model_id, count(*) * 15 / 3600.0::DOUBLE AS gpu_hours, any_value(best_concurrency) AS best_concurrency,
         any_value(best_useful_tok_s) AS best_useful_tok_s,
         sum(CASE WHEN best_useful_tok_s IS NOT NULL THEN least(rate / best_useful_tok_s, 1) END) * 15 / 3600.0::DOUBLE AS needed_gpu_hours
  FROM w LEFT JOIN best USING (model_id) GROUP BY deployment_id, model_id
)
SELECT *, (gpu_hours - needed_gpu_hours) * 0.8508::DOUBLE AS reclaimable_usd FROM out
