WITH activity AS (
    SELECT 'live' AS feed, user_id, calc_dt FROM forecast_1m
    UNION ALL SELECT 'staged', user_id, calc_dt FROM forecast_1m_staged
    UNION ALL SELECT unnest(['live', 'staged']), NULL, TIMESTAMP '2026-07-01'
)
SELECT feed, lag(calc_dt) OVER (PARTITION BY feed ORDER BY calc_dt) AS gap_start, calc_dt AS gap_end,
    (epoch_us(gap_end) - epoch_us(gap_start)) / 3.6e9 AS gap_hours, gap_hours > 26 AS is_stale,
    count(DISTINCT user_id) AS users_at_resume
FROM activity
WHERE calc_dt <= '2026-07-01'
GROUP BY feed, calc_dt
QUALIFY gap_hours > 2
