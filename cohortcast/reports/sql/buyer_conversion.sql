WITH {fitting}
SELECT reg_month, country, count(*) AS n_users, count(*) FILTER (rev_1m > 0) AS buyers,
    count(*) FILTER (rev_1m <= 0 AND rev_3m > 0) AS late_payers,
    sum(if(rev_1m > 0, rev_3m, 0))::DECIMAL(28, 2) AS buyer_rev_3m,
    sum(if(rev_1m <= 0 AND rev_3m > 0, rev_3m, 0))::DECIMAL(28, 2) AS late_rev_3m,
    buyers / n_users AS buyer_share
FROM actuals
WHERE reg_month < '2026-04-01'
GROUP BY reg_month, country
