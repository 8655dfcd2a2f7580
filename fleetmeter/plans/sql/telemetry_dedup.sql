SELECT DISTINCT * FROM gpu_telemetry
