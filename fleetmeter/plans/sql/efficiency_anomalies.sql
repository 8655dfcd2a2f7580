SELECT deployment_id, gpu_uuid, epoch_ms(wsm) AS window_start, avg_gpu_util, gen_tokens_win, prompt_tokens_win,
       energy_joules_win / nullif(gen_tokens_win, 0) * 1000 AS joules_per_1k_tokens,
       struct_pack(is_anomaly := CASE WHEN ok THEN avg_gpu_util < lo OR avg_gpu_util > hi END,
                   forecast_value := CASE WHEN ok THEN forecast END,
                   lower_bound := CASE WHEN ok THEN lo END,
                   upper_bound := CASE WHEN ok THEN hi END) AS anomaly
FROM scored
