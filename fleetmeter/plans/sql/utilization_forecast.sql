SELECT deployment_id, gpu_uuid, epoch_ms(wsm) AS window_start, avg_gpu_util,
       CASE WHEN n_before >= 36 THEN [struct_pack(
              forecast_value := next_forecast,
              lower_bound := next_forecast - 1.959964 * next_rmse,
              upper_bound := next_forecast + 1.959964 * next_rmse,
              actual_value := next_actual,
              rmse := next_rmse,
              aic := CASE WHEN next_rmse > 0 THEN next_n * ln(next_rmse * next_rmse) + 4 END)]
            ELSE [] END AS fc
FROM fcast
