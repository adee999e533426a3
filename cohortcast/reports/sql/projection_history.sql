WITH {live},
changes AS (
    SELECT user_id, calc_dt, max(feed.forecast_1m_usd) AS forecast_1m_usd
    FROM feed
    WHERE user_id IS NOT NULL AND calc_dt IS NOT NULL
    GROUP BY user_id, calc_dt
    WINDOW of_user AS (PARTITION BY user_id ORDER BY calc_dt)
    QUALIFY row_number() OVER of_user = 1
        OR max(feed.forecast_1m_usd) IS DISTINCT FROM lag(max(feed.forecast_1m_usd)) OVER of_user
)
SELECT user_id, calc_dt AS valid_from, lead(calc_dt) OVER (PARTITION BY user_id ORDER BY calc_dt) AS valid_to,
    forecast_1m_usd, coeff_1m_to_3m, {projection} AS forecast_3m_usd
FROM changes LEFT JOIN winners USING (user_id)
