WITH {live},
so_far AS (
    SELECT user_id, sum(amount) AS usd FROM paid WHERE pay_date BETWEEN reg_date AND '2026-06-30' GROUP BY ALL
)
SELECT user_id, (DATE '2026-06-30' - reg_date)::INTEGER AS age_days, forecast_3m_usd,
    coalesce(usd, 0)::DECIMAL(28, 2) AS paid_usd,
    greatest(forecast_3m_usd - paid_usd, 0)::DECIMAL(28, 2) AS remaining_usd,
    paid_usd > forecast_3m_usd AS is_ahead
FROM scores JOIN accounts USING (user_id) LEFT JOIN so_far USING (user_id)
WHERE forecast_3m_usd IS NOT NULL AND age_days BETWEEN 0 AND 89
