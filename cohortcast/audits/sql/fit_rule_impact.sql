WITH {fitting},
variants AS (
    SELECT unnest(['baseline', 'no_cohort', 'late_payers_kept', 'elapsed_time', 'duplicates_kept']) AS fit_variant
),
dated AS (
    SELECT fit_variant, user_id, reg_month, amount,
        if(
            fit_variant = 'elapsed_time',
            floor((epoch_us(created_at) - epoch_us(registered_at)) / 8.64e10),
            day_offset
        ) AS age
    FROM paid, variants
    WHERE fit_variant <> 'duplicates_kept'
    UNION ALL
    SELECT 'duplicates_kept', user_id, reg_month, amount, created_at::DATE - reg_date
    FROM payments JOIN accounts USING (user_id)
    WHERE status = 'completed'
),
counting AS (
    SELECT fit_variant, user_id,
        sum(if(age BETWEEN 0 AND 30, amount, 0)) AS one, sum(if(age BETWEEN 0 AND 89, amount, 0)) AS three
    FROM dated
    WHERE fit_variant = 'no_cohort' OR reg_month IN ('2026-01-01', '2026-02-01')
    GROUP BY ALL
    HAVING one > 0 OR fit_variant = 'late_payers_kept' AND three > 0
),
totals AS (
    SELECT fit_variant, count(user_id) AS n_users,
        coalesce(sum(one), 0)::DECIMAL(28, 2) AS rev_1m, coalesce(sum(three), 0)::DECIMAL(28, 2) AS rev_3m
    FROM variants LEFT JOIN counting USING (fit_variant)
    GROUP BY ALL
)
SELECT *, {coefficient} AS coeff_1m_to_3m FROM totals
