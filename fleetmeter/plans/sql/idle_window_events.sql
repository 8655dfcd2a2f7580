SELECT deployment_id, gpu_uuid, epoch_ms(wsm) AS window_start, 'IDLE_WINDOW' AS event_type,
       'GPU efficiency event: deployment=' || deployment_id || ' avg_util=' || printf('%.2f', round(avg_gpu_util, 2))
       || ' window=' || strftime(epoch_ms(wsm), '%Y-%m-%d %H:%M:%S')
       || ' -- idle-but-allocated GPU; recommend a remediation.' AS summary
FROM win
WHERE avg_gpu_util < 25
