SELECT run_id, count(*) AS records, min(ts) AS first_ts, max(ts) AS last_ts, (max(ts) - min(ts)) / 1000.0 AS span_s
FROM sweep_samples GROUP BY run_id
