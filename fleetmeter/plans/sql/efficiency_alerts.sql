SELECT deployment_id, gpu_uuid, epoch_ms(wsm) AS window_start, avg_gpu_util, true AS is_anomaly,
       forecast AS expected_util, lo AS lower_bound, hi AS upper_bound,
       CASE WHEN avg_gpu_util < lo THEN 'IDLE_WASTE' WHEN avg_gpu_util > hi THEN 'SATURATION' ELSE 'OK' END AS efficiency_flag
FROM scored
WHERE ok AND (avg_gpu_util < lo OR avg_gpu_util > hi)
