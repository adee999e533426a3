WITH RECURSIVE periods AS (
    WITH {fitting},
    ended AS (SELECT user_id, unnest(range((DATE '2026-07-01' - reg_date) // 30)) AS nth FROM accounts)
    SELECT user_id, nth, coalesce(sum(amount), 0) AS usd,
        CASE WHEN usd <= 0 THEN 0 WHEN usd <= 10 THEN 1 WHEN usd <= 50 THEN 2 ELSE 3 END AS state
    FROM ended
    LEFT JOIN (SELECT user_id, floor(day_offset / 30)::BIGINT AS nth, amount FROM paid) USING (user_id, nth)
    GROUP BY user_id, nth
),
seen AS (
    SELECT here.state, there.state AS next_state,
        count(*) / sum(count(*)) OVER (PARTITION BY here.state) AS chance
    FROM periods here JOIN periods there ON here.user_id = there.user_id AND here.nth + 1 = there.nth
    GROUP BY 1, 2
),
states AS (SELECT range::INTEGER AS state FROM range(4)),
moves AS (FROM seen UNION ALL SELECT state, state, 1 FROM states ANTI JOIN seen USING (state)),
shares AS (
    SELECT 0 AS period_no, state, count(*) / sum(count(*)) OVER () AS part
    FROM periods WHERE nth = 0 GROUP BY state
    UNION ALL
    SELECT period_no + 1, next_state, sum(part * chance)
    FROM shares JOIN moves USING (state) WHERE period_no < 11 GROUP BY 1, 2
)
SELECT period_no, state AS spend_state, coalesce(part, 0) AS user_share,
    coalesce(part * mean_usd, 0) AS expected_usd
FROM (FROM (SELECT DISTINCT period_no FROM shares), states)
LEFT JOIN shares USING (period_no, state)
LEFT JOIN (SELECT state, avg(usd) AS mean_usd FROM periods GROUP BY ALL) USING (state)
