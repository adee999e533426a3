WITH {staged}
SELECT kpi_dt, count(user_id) AS batch_users, count(country) AS n_rows,
    count(*) FILTER (buyers >= 100) AS n_reliable,
    count(*) FILTER (buyers >= 100 AND country || age_group || gender = '') AS n_fallback,
    CASE WHEN n_rows = 0 THEN 'missing' WHEN n_fallback = 0 THEN 'no_fallback' ELSE 'ok' END AS coverage
FROM (FROM history UNION ALL BY NAME SELECT reg_month AS kpi_dt, user_id FROM batch)
WHERE kpi_dt IS NOT NULL
GROUP BY kpi_dt
