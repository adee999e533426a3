WITH {live}
SELECT reg_month, accounts.country, coalesce(winners.fallback_level, 9) AS fallback_level,
    count(*) AS n_users, n_users / sum(n_users) OVER (PARTITION BY reg_month, accounts.country) AS user_share
FROM accounts LEFT JOIN winners USING (user_id)
WHERE reg_month IS NOT NULL
GROUP BY 1, 2, 3
