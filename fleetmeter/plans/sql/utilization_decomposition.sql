SELECT deployment_id, gpu_uuid, epoch_ms(wsm) AS window_start, avg_gpu_util, trend, seasonal, r AS residual
FROM scored
