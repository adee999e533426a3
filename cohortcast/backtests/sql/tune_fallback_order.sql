WITH {fitting},
trials (attribute_order, country_weight, age_weight, gender_weight) AS (
    VALUES ('country > age_group > gender', 4, 2, 1), ('country > gender > age_group', 4, 1, 2),
        ('age_group > country > gender', 2, 4, 1), ('age_group > gender > country', 1, 4, 2),
        ('gender > country > age_group', 2, 1, 4), ('gender > age_group > country', 1, 2, 4)
),
predictions AS (
    SELECT attribute_order, fallback_level, rev_3m, round(rev_1m * (1 + coeff_1m_to_3m), 2) AS predicted
    FROM (SELECT user_id, rev_1m, rev_3m, reg_month AS kpi_dt, levels.*, {segment} FROM revenue, levels)
    JOIN fits USING (kpi_dt, country, age_group, gender), trials
    WHERE buyers >= 100 AND rev_1m > 0 AND kpi_dt BETWEEN '2025-11-01' AND '2026-03-01'
    QUALIFY row_number() OVER (
        PARTITION BY attribute_order, user_id
        ORDER BY by_country::INTEGER + by_age::INTEGER + by_gender::INTEGER DESC,
            if(by_country, country_weight, 0) + if(by_age, age_weight, 0) + if(by_gender, gender_weight, 0) DESC
    ) = 1
)
SELECT attribute_order, {trial_errors}
FROM trials LEFT JOIN predictions USING (attribute_order)
GROUP BY ALL
