WITH flagged AS (
    SELECT 'users' AS table_name, user_id AS row_key, COLUMNS(*) IS NULL AS "null_\0" FROM users
    UNION ALL BY NAME
    SELECT 'payments' AS table_name, payment_id AS row_key, COLUMNS(*) IS NULL AS "null_\0" FROM payments
    UNION ALL BY NAME
    SELECT 'coefficients' AS table_name, (kpi_dt, country, age_group, gender)::VARCHAR AS row_key,
        COLUMNS(*) IS NULL AS "null_\0"
    FROM coefficients
    UNION ALL BY NAME
    SELECT 'user_forecast_3m' AS table_name, user_id AS row_key, COLUMNS(*) IS NULL AS "null_\0"
    FROM user_forecast_3m
),
with_repeats AS (
    SELECT *, count(row_key) OVER (PARTITION BY table_name, row_key) > 1 AS repeated_key FROM flagged
)
SELECT table_name, violation, count(DISTINCT [row_key]) AS n_keys, count(*) AS n_rows
FROM (UNPIVOT with_repeats ON COLUMNS(* EXCLUDE (table_name, row_key)) INTO NAME violation VALUE applies)
WHERE applies
GROUP BY ALL
