SELECT 'projections' AS table_name, false AS created, count(*) AS n_rows FROM user_forecast_3m
UNION ALL SELECT 'history', true, 0
