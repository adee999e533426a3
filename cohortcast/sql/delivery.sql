-- The delivered CSV lines of all three feeds, typed.
feed_lines AS (
    SELECT 'users' AS feed_name, 'user_id,country,age_group,gender,registered_at' AS header, * FROM users_csv
    UNION ALL SELECT 'payments', 'payment_id,user_id,amount,status,created_at', * FROM payments_csv
    UNION ALL SELECT 'revisions', 'user_id,forecast_1m_usd,calc_dt', * FROM forecast_1m_csv
),
split_lines AS (
    SELECT feed_name, line_id, file_name, line,
        [
            if(field LIKE '"%', replace(field[2:-2], '""', '"'), nullif(field, ''))
            FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
        ] AS fields,
        regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+')
            AND len(fields) = len(split(header, ',')) AS well_formed
    FROM feed_lines
    WHERE line NOT IN ('', header)
),
checked_lines AS (
    SELECT *,
        CASE WHEN fields[-1] NOT LIKE '0000%' AND regexp_full_match(
            fields[-1], '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?)?'
        ) THEN TRY_CAST(regexp_replace(fields[-1], '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP) END AS moment,
        CASE
            WHEN NOT well_formed THEN 'shape'
            WHEN feed_name = 'payments' AND NOT regexp_full_match(fields[3], '-?\d{1,16}(\.\d\d?)?')
                OR feed_name = 'revisions' AND NOT regexp_full_match(fields[2], 'NaN|-?(Infinity|\d+(\.\d+)?)')
                THEN 'number'
            WHEN fields[-1] IS NOT NULL AND moment IS NULL THEN 'time'
        END AS reject_reason
    FROM split_lines
),
records AS (
    SELECT * REPLACE (
        if(reject_reason IS NULL, fields, NULL) AS fields, if(reject_reason IS NULL, moment, NULL) AS moment
    )
    FROM checked_lines
),
imported_users AS (
    SELECT line_id, fields[1] AS user_id, fields[2] AS country, fields[3] AS age_group,
        fields[4] AS gender, moment AS registered_at, reject_reason
    FROM records WHERE feed_name = 'users'
),
imported_payments AS (
    SELECT line_id, fields[1] AS payment_id, fields[2] AS user_id,
        TRY_CAST(fields[3] AS DECIMAL(18, 2)) AS amount, fields[4] AS status, moment AS created_at,
        reject_reason
    FROM records WHERE feed_name = 'payments'
),
imported_revisions AS (
    SELECT line_id, fields[1] AS user_id, TRY_CAST(fields[2] AS DOUBLE) AS forecast_1m_usd,
        moment AS calc_dt, reject_reason
    FROM records WHERE feed_name = 'revisions'
),
delivered_users AS (
    SELECT * EXCLUDE (line_id, reject_reason) FROM imported_users
    WHERE user_id IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY user_id)
),
all_users AS (FROM delivered_users UNION ALL FROM users ANTI JOIN delivered_users USING (user_id)),
all_payments AS (
    FROM payments
    UNION ALL SELECT * EXCLUDE (line_id, reject_reason) FROM imported_payments WHERE reject_reason IS NULL
),
all_revisions AS (
    FROM forecast_1m
    UNION ALL SELECT * EXCLUDE (line_id, reject_reason) FROM imported_revisions WHERE reject_reason IS NULL
)
