WITH {live},
profiles AS (
    SELECT user_id, reg_month,
        [country, age_group, gender, dayname(registered_at), (hour(registered_at) // 6)::VARCHAR] AS attributes
    FROM accounts
),
memberships AS (
    SELECT user_id, reg_month, mask::INTEGER AS priority,
        [if(mask & (32 >> place) > 0, nullif(attributes[place], ''), '') FOR place IN range(1, 6)] AS labels
    FROM profiles, range(32) t(mask)
    WHERE list_count(labels) = 5
),
wide_fit AS (
    SELECT labels, buyers, {coefficient} AS coeff_1m_to_3m
    FROM (
        SELECT labels, count(*) AS buyers, sum(rev_1m) AS rev_1m, sum(rev_3m) AS rev_3m
        FROM cohort_buyers JOIN memberships USING (user_id)
        WHERE kpi_dt = '2026-06-01'
        GROUP BY ALL
    )
    WHERE buyers >= 100
)
SELECT user_id, forecast_1m_usd, coeff_1m_to_3m, {projection} AS forecast_3m_usd, priority, buyers
FROM latest JOIN memberships USING (user_id) JOIN wide_fit USING (labels)
WHERE reg_month = '2026-06-01'
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY bit_count(priority) DESC, priority DESC) = 1
