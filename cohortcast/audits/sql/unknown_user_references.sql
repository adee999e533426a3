WITH mentions AS (
    SELECT user_id, 1 AS source FROM payments
    UNION ALL SELECT user_id, 2 FROM forecast_1m
    UNION ALL SELECT user_id, 3 FROM forecast_1m_staged
    UNION ALL SELECT user_id, 4 FROM user_forecast_3m
    UNION ALL SELECT user_id, 0 FROM users
)
SELECT user_id, count(*) FILTER (source = 1) AS n_payments, count(*) FILTER (source = 2) AS n_revisions,
    count(*) FILTER (source = 3) AS n_staged, count(*) FILTER (source = 4) AS n_published,
    min(if(min(source) = 0, user_id, NULL)) OVER (
        PARTITION BY translate(trim(user_id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
    ) AS likely_user_id
FROM mentions
WHERE user_id IS NOT NULL
GROUP BY user_id
QUALIFY min(source) > 0
