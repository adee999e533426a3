WITH {fitting},
pair_buyers AS (
    SELECT base_day, target_day, user_id, country, age_group, gender,
        sum(if(day_offset <= base_day, amount, 0)) AS base, sum(if(day_offset <= target_day, amount, 0)) AS target
    FROM paid, unnest([6, 30]) b(base_day), unnest([59, 89, 179]) t(target_day)
    WHERE day_offset >= 0 AND reg_month IN ('2025-10-01', '2025-11-01')
    GROUP BY ALL
    HAVING base > 0
),
totals AS (
    SELECT base_day, target_day, {segment}, sum(base) AS rev_1m, sum(target) AS rev_3m, count(*) AS buyers
    FROM pair_buyers, levels
    GROUP BY 1, 2, 3, 4, 5
)
SELECT base_day, target_day, country, age_group, gender, {coefficient} AS coeff, buyers
FROM totals
WHERE country || age_group || gender IS NOT NULL
