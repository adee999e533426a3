WITH {live},
usual AS (
    SELECT day_offset, sum(amount) AS usd FROM paid
    WHERE day_offset BETWEEN 0 AND 89 AND reg_date + 89 <= '2026-06-30'
    GROUP BY day_offset HAVING usd > 0
),
so_far AS (
    SELECT user_id, sum(amount) AS paid_usd FROM paid WHERE pay_date BETWEEN reg_date AND '2026-06-30' GROUP BY ALL
),
spread AS (
    SELECT reg_date, reg_month, country, day_offset,
        greatest(forecast_3m_usd - coalesce(paid_usd, 0), 0)
            * coalesce(coalesce(usd, 0) / sum(usd) OVER (PARTITION BY user_id), (day_offset = 89)::INTEGER) AS due
    FROM scores JOIN accounts USING (user_id) LEFT JOIN so_far USING (user_id)
    JOIN (SELECT range::INTEGER AS day_offset FROM range(90)) ON reg_date + day_offset > '2026-06-30' OR day_offset = 89
    LEFT JOIN usual USING (day_offset)
    WHERE forecast_3m_usd IS NOT NULL AND DATE '2026-06-30' - reg_date BETWEEN 0 AND 89
)
SELECT date_trunc('month', reg_date + day_offset)::DATE AS pay_month, reg_month, country, sum(due) AS expected_usd
FROM spread
GROUP BY ALL
