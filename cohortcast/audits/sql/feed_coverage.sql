WITH {fitting},
flagged AS (
    SELECT *,
        EXISTS (FROM forecast_1m WHERE user_id = actuals.user_id) AS is_forecast,
        (SELECT max(pay_date) FROM paid WHERE user_id = actuals.user_id AND amount > 0 AND day_offset BETWEEN 0 AND 30)
            > (SELECT max(calc_dt)::DATE FROM forecast_1m WHERE user_id = actuals.user_id) AS is_behind
    FROM actuals
    WHERE reg_month IS NOT NULL
)
SELECT reg_month, country, count(*) AS n_users, count(*) FILTER (is_forecast) AS n_forecast,
    count(*) FILTER (is_behind) AS n_behind, count(*) FILTER (rev_1m > 0) AS buyers,
    count(*) FILTER (rev_1m > 0 AND NOT is_forecast) AS unforecast_buyers,
    sum(greatest(rev_1m, 0))::DECIMAL(28, 2) AS buyer_usd,
    sum(if(is_forecast, 0, greatest(rev_1m, 0)))::DECIMAL(28, 2) AS unforecast_usd
FROM flagged
GROUP BY ALL
