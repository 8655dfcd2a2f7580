SELECT f.deployment_id, f.gpu_uuid, epoch_ms(f.wsm) AS window_start, f.avg_gpu_util,
       f.energy_joules_win / nullif(f.gen_tokens_win, 0) * 1000 AS joules_per_1k_tokens,
       f.avg_gpu_util < 25 AS idle,
       f.avg_gpu_util >= 90 AND f.prompt_tokens_win + f.gen_tokens_win <= 1000
         AND f.gen_tokens_win >= 0.3 * (f.prompt_tokens_win + f.gen_tokens_win) AS busy_waste,
       CASE WHEN f.ok AND f.avg_gpu_util < f.lo THEN 'IDLE_WASTE' WHEN f.ok AND f.avg_gpu_util > f.hi THEN 'SATURATION' END AS efficiency_flag,
       p.wsm IS NOT NULL AS predicted_idle
FROM fcast f LEFT JOIN fcast p
  ON p.deployment_id = f.deployment_id AND p.gpu_uuid = f.gpu_uuid AND p.wsm = f.wsm - 15000
 AND p.n_before >= 36 AND p.next_forecast < 20
