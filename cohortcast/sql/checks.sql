-- The checks on `batch` and `history` at the time in `clock`.
row_checks (check_order, check_name, subject, complaint) AS (
    SELECT 2, 'required_fields', field, 'no ' || field
    FROM unnest(['forecast_1m_usd', 'calc_dt', 'country', 'age_group', 'gender', 'reg_month']) t(field)
    UNION ALL
    VALUES (3, 'orphans', '', 'no registered account'), (4, 'negative', '', 'forecast under 0 USD'),
        (5, 'ceiling', '', 'forecast NaN or over 100000 USD')
),
offenders AS (
    SELECT check_name, subject, count(*) AS n_bad,
        (list(user_id ORDER BY user_id) FILTER (user_id IS NOT NULL))[1:5] AS "sample"
    FROM batch, row_checks
    WHERE CASE if(subject = '', check_name, subject)
        WHEN 'forecast_1m_usd' THEN forecast_1m_usd IS NULL
        WHEN 'calc_dt' THEN calc_dt IS NULL
        WHEN 'country' THEN country IS NULL
        WHEN 'age_group' THEN age_group IS NULL
        WHEN 'gender' THEN gender IS NULL
        WHEN 'negative' THEN forecast_1m_usd < 0
        WHEN 'ceiling' THEN isnan(forecast_1m_usd) OR forecast_1m_usd > 100000
        ELSE reg_month IS NULL
    END
    GROUP BY ALL
),
summary AS (
    SELECT count(*) AS size, (epoch_us((FROM clock)) - epoch_us(max(calc_dt))) / 3.6e9 AS age FROM batch
),
month_states AS (
    SELECT reg_month::VARCHAR AS label, count(*) AS n_users,
        CASE
            WHEN reg_month NOT IN (SELECT kpi_dt FROM history) THEN 'missing'
            WHEN reg_month IN (
                SELECT kpi_dt FROM history WHERE country || age_group || gender = '' AND buyers >= 100
            ) THEN 'ok'
            ELSE 'no_fallback'
        END AS state
    FROM batch
    WHERE reg_month IS NOT NULL
    GROUP BY reg_month
),
findings (check_order, check_name, subject, n_bad, "sample", message) AS (
    SELECT check_order, check_name, subject, coalesce(n_bad, 0), coalesce("sample", []),
        coalesce(n_bad, 0) || ' users with ' || complaint
    FROM row_checks LEFT JOIN offenders USING (check_name, subject)
    UNION ALL
    SELECT 1, 'batch_size', '', (size < 1)::BIGINT, [], 'batch of ' || size || ' users; at least 1 expected'
    FROM summary
    UNION ALL
    SELECT 6, 'freshness', '', coalesce(age > 26, false)::BIGINT, [],
        coalesce(printf('last revision %.1f hours ago; 26 allowed', age), 'no revision has a time')
    FROM summary
    UNION ALL
    SELECT place, name, label, (state = failing)::BIGINT, [],
        n_users || ' users registered in the month of ' || label
            || ', whose coefficient coverage is: ' || state
    FROM month_states,
        (VALUES (7, 'month_coverage', 'missing'), (8, 'fallback', 'no_fallback')) t(place, name, failing)
),
failures AS (SELECT * FROM findings WHERE n_bad > 0)
