SELECT created_at::DATE + days_after::INTEGER AS as_of_date, label AS country,
    count(DISTINCT user_id) AS approx_payers
FROM payments JOIN users USING (user_id), range(31) t(days_after), unnest(['', nullif(country, '')]) u(label)
WHERE status = 'completed' AND amount > 0 AND label IS NOT NULL
    AND as_of_date BETWEEN '2025-07-01' AND '2026-06-30'
GROUP BY ALL
