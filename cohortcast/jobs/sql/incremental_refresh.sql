WITH first_run AS (
    WITH {fitting}, feed AS (FROM forecast_1m WHERE calc_dt < '2026-06-24'), history AS (FROM coefficients),
    {scoring}
    SELECT * FROM scores
),
second_run AS (WITH {live} SELECT * FROM scores)
SELECT user_id, if(first_run.user_id IS NULL, 'inserted', 'updated') AS outcome,
    first_run.forecast_1m_usd AS old_forecast_1m_usd, second_run.forecast_1m_usd AS new_forecast_1m_usd,
    first_run.forecast_3m_usd AS old_forecast_3m_usd, second_run.forecast_3m_usd AS new_forecast_3m_usd
FROM second_run LEFT JOIN first_run USING (user_id)
WHERE outcome = 'inserted' OR old_forecast_1m_usd IS DISTINCT FROM new_forecast_1m_usd
