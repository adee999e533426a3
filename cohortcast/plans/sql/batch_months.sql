WITH {staged}
SELECT reg_month, count(*) AS batch_users, max(calc_dt) AS newest_calc_dt
FROM batch
WHERE reg_month IS NOT NULL
GROUP BY ALL
