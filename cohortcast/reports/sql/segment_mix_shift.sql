WITH {fitting},
counts AS (
    SELECT kpi_dt, attribute_name, attribute_value,
        count(*) FILTER (reg_month < kpi_dt) AS fit_users, count(*) FILTER (reg_month = kpi_dt) AS scored_users
    FROM (
        SELECT reg_month, unnest(['country', 'age_group', 'gender']) AS attribute_name,
            unnest([country, age_group, gender]) AS attribute_value
        FROM accounts
    )
    JOIN months ON date_diff('month', reg_month, kpi_dt) IN (0, 4, 5)
    WHERE kpi_dt BETWEEN '2025-12-01' AND '2026-06-01'
    GROUP BY ALL
),
shares AS (
    SELECT *, (fit_users + 0.5) / (sum(fit_users) OVER peers + count(*) OVER peers / 2) AS fit_share,
        (scored_users + 0.5) / (sum(scored_users) OVER peers + count(*) OVER peers / 2) AS scored_share
    FROM counts
    WINDOW peers AS (PARTITION BY kpi_dt, attribute_name)
)
SELECT * EXCLUDE (fit_share, scored_share), (scored_share - fit_share) * ln(scored_share / fit_share) AS shift
FROM shares
