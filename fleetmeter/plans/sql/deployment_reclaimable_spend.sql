, f AS (
  SELECT deployment_id, count(DISTINCT gpu_uuid) AS gpus,
         (count(*) FILTER (WHERE avg_gpu_util < 25)
          + count(*) FILTER (WHERE avg_gpu_util >= 90 AND prompt_tokens_win + gen_tokens_win <= 1000
                               AND gen_tokens_win >= 0.3 * (prompt_tokens_win + gen_tokens_win))) / count(*) AS wasted_fraction
  FROM win GROUP BY deployment_id
)
SELECT deployment_id, wasted_fraction, gpus, 0.8508 * 730 * wasted_fraction AS usd_per_gpu_month,
       0.8508 * 730 * wasted_fraction * gpus AS usd_per_month
FROM f
