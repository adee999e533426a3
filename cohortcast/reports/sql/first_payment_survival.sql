WITH {fitting},
firsts AS (
    SELECT user_id, min(pay_date) AS first_date
    FROM paid
    WHERE amount > 0 AND pay_date BETWEEN reg_date AND '2026-06-30'
    GROUP BY ALL
)
SELECT age_group, day_offset, count(*) AS at_risk,
    count(*) FILTER (reg_date + day_offset = first_date) AS first_payers,
    product(1 - first_payers / at_risk) OVER (PARTITION BY age_group ORDER BY day_offset) AS unpaid_share
FROM accounts LEFT JOIN firsts USING (user_id), (SELECT range::INTEGER AS day_offset FROM range(90))
WHERE reg_date + day_offset <= coalesce(first_date, '2026-06-30')
GROUP BY age_group, day_offset
