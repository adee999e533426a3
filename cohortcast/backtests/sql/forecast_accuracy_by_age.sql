WITH {fitting},
in_force AS (
    SELECT age_days, forecast_1m_usd AS forecast, rev_1m::DOUBLE AS actual
    FROM forecast_1m JOIN actuals USING (user_id), unnest([0, 1, 3, 7, 14, 30]) t(age_days)
    WHERE reg_month < '2026-06-01' AND forecast BETWEEN 0 AND 100000 AND calc_dt::DATE <= reg_date + age_days
    QUALIFY row_number() OVER (PARTITION BY user_id, age_days ORDER BY calc_dt DESC, forecast DESC) = 1
)
SELECT age_days, count(*) AS n_users, avg(forecast) AS mean_forecast, avg(actual) AS mean_actual,
    avg(abs(forecast - actual)) AS mae, sqrt(avg(pow(forecast - actual, 2))) AS rmse
FROM in_force
GROUP BY ALL
