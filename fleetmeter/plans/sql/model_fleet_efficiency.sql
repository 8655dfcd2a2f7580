WITH dedup AS (SELECT DISTINCT * FROM gpu_telemetry),
w AS (
  SELECT model_id, deployment_id, gpu_uuid, ts - ts % 15000 AS wsm,
         max(generation_tokens_total) - min(generation_tokens_total) AS g,
         max(prompt_tokens_total) - min(prompt_tokens_total) AS p,
         (max(energy_mj) - min(energy_mj)) / 1000.0 AS e
  FROM dedup GROUP BY 1, 2, 3, 4
),
m AS (
  SELECT model_id, count(*) AS windows, sum(e) AS energy_joules, sum(g)::BIGINT AS gen_tokens,
         sum(g + p)::BIGINT AS useful_tokens
  FROM w GROUP BY model_id
)
SELECT model_id, windows, energy_joules, gen_tokens, useful_tokens,
       energy_joules / nullif(gen_tokens, 0) * 1000 AS j_per_1k_gen,
       energy_joules / nullif(useful_tokens, 0) * 1000 AS j_per_1k_useful,
       model_id IN (SELECT model_id FROM model_specs) AS in_catalogue
FROM m
