WITH {fitting},
trials AS (SELECT unnest([1, 2, 3]) AS cohort_months),
buyer_segments AS (
    SELECT user_id, rev_1m, rev_3m, reg_month, fallback_level, {segment} FROM revenue, levels WHERE rev_1m > 0
),
trial_totals AS (
    SELECT cohort_months, kpi_dt, country, age_group, gender, sum(rev_1m) AS rev_1m, sum(rev_3m) AS rev_3m
    FROM buyer_segments, months, trials
    WHERE date_diff('month', reg_month, kpi_dt) BETWEEN 4 AND 3 + cohort_months
        AND kpi_dt BETWEEN '2026-01-01' AND '2026-03-01'
    GROUP BY ALL
    HAVING count(*) >= 100
),
trial_fits AS (
    SELECT cohort_months, kpi_dt AS reg_month, country, age_group, gender, {coefficient} AS coeff
    FROM trial_totals
),
predictions AS (
    SELECT cohort_months, fallback_level, rev_3m, round(rev_1m * (1 + coeff), 2) AS predicted
    FROM buyer_segments JOIN trial_fits USING (reg_month, country, age_group, gender)
    QUALIFY row_number() OVER (PARTITION BY cohort_months, user_id ORDER BY fallback_level) = 1
)
SELECT cohort_months, {trial_errors}
FROM trials LEFT JOIN predictions USING (cohort_months)
GROUP BY ALL
