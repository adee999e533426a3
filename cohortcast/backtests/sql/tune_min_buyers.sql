WITH {fitting},
thresholds AS (SELECT unnest([1, 10, 30, 100, 300, 1000]) AS min_buyers),
predictions AS (
    SELECT min_buyers, fallback_level, rev_3m, round(rev_1m * (1 + coeff_1m_to_3m), 2) AS predicted
    FROM (SELECT user_id, rev_1m, rev_3m, reg_month AS kpi_dt, fallback_level, {segment} FROM revenue, levels)
    JOIN fits USING (kpi_dt, country, age_group, gender)
    JOIN thresholds ON buyers >= min_buyers
    WHERE rev_1m > 0 AND kpi_dt BETWEEN '2025-11-01' AND '2026-03-01'
    QUALIFY row_number() OVER (PARTITION BY min_buyers, user_id ORDER BY fallback_level) = 1
)
SELECT min_buyers, {trial_errors}
FROM thresholds LEFT JOIN predictions USING (min_buyers)
GROUP BY ALL
