WITH kept AS (
    SELECT user_id, calc_dt, max(forecast_1m_usd) AS forecast_1m_usd
    FROM forecast_1m
    WHERE user_id IS NOT NULL AND calc_dt IS NOT NULL AND forecast_1m_usd BETWEEN 0 AND 100000
    GROUP BY ALL
)
SELECT *, lag(calc_dt) OVER of_user AS previous_calc_dt, lag(forecast_1m_usd) OVER of_user AS previous_usd,
    CASE
        WHEN forecast_1m_usd > previous_usd * 2 THEN 'up'
        WHEN forecast_1m_usd < previous_usd / 2 THEN 'down'
    END AS direction
FROM kept
WINDOW of_user AS (PARTITION BY user_id ORDER BY calc_dt)
QUALIFY direction IS NOT NULL
