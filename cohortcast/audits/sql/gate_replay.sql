WITH runs AS (
    SELECT unnest(generate_series(TIMESTAMP '2026-01-01 01:00', TIMESTAMP '2026-07-01', INTERVAL 1 HOUR)) AS run_at
),
spans AS (
    SELECT calc_dt, max(forecast_1m_usd) AS usd,
        lead(calc_dt, 1, 'infinity') OVER (PARTITION BY user_id ORDER BY calc_dt) AS replaced_at
    FROM forecast_1m
    WHERE calc_dt IS NOT NULL
    GROUP BY user_id, calc_dt
)
SELECT run_at, count(calc_dt) AS batch_users, batch_users - count(usd) AS n_null,
    count(*) FILTER (usd < 0) AS n_negative, count(*) FILTER (usd > 100000 OR isnan(usd)) AS n_ceiling,
    max(calc_dt) AS newest_calc_dt,
    coalesce(newest_calc_dt < run_at - INTERVAL 26 HOUR, false) AS is_stale,
    batch_users > 0 AND NOT is_stale AND n_null + n_negative + n_ceiling = 0 AS passed
FROM runs LEFT JOIN spans ON calc_dt <= run_at AND run_at < replaced_at
GROUP BY run_at
