WITH {fitting},
buyers AS (
    SELECT user_id, reg_month, rev_1m, DATE '2026-06-30' - reg_date AS age,
        unnest(list_distinct(['', country])) AS country
    FROM revenue
    WHERE rev_1m > 0 AND age >= 30
),
later AS (
    SELECT user_id, day_offset AS day, sum(amount) AS usd
    FROM paid
    WHERE day_offset BETWEEN 31 AND 89 AND pay_date <= '2026-06-30'
    GROUP BY ALL
),
buyer_days AS (
    SELECT * REPLACE (coalesce(usd, 0) AS usd)
    FROM (SELECT *, unnest(range(31, 90)) AS day FROM buyers) LEFT JOIN later USING (user_id, day)
),
rates AS (
    SELECT country, day, sum(usd) / sum(rev_1m) AS rate
    FROM buyer_days
    WHERE day <= age
    GROUP BY ALL
    HAVING country = '' OR count(*) >= 100
),
totals AS (
    SELECT reg_month, days.country, count(*) FILTER (days.day = 31) AS buyers,
        sum(days.rev_1m) FILTER (days.day = 31) AS rev_1m,
        sum(days.rev_1m) FILTER (days.day = 31) + sum(usd) AS rev_3m,
        sum(if(days.day > age, days.rev_1m * coalesce(own.rate, overall.rate, 0), 0)) AS usd_to_come
    FROM buyer_days days
    LEFT JOIN rates own ON own.day = days.day AND own.country = days.country
    LEFT JOIN rates overall ON overall.day = days.day AND overall.country = ''
    GROUP BY ALL
)
SELECT reg_month, country, buyers, {coefficient} AS coeff_so_far,
    (rev_3m + usd_to_come) / rev_1m - 1 AS nowcast_coeff
FROM totals
