SELECT user_id, calc_dt, violation, count(*) AS n_rows
FROM forecast_1m_staged, unnest([
    CASE WHEN user_id IS NOT NULL AND calc_dt IS NOT NULL THEN 'repeated_key' END,
    CASE WHEN user_id IS NULL THEN 'null_user_id' END,
    CASE WHEN calc_dt IS NULL THEN 'null_calc_dt' END,
    CASE WHEN forecast_1m_usd IS NULL THEN 'null_forecast' END
]) t(violation)
WHERE violation IS NOT NULL
GROUP BY ALL
HAVING violation <> 'repeated_key' OR n_rows > 1
