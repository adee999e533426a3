-- A later batch holds every user of an earlier one, so the target is the last batch that passed.
WITH {live},
runs AS (
    SELECT unnest([
        '2025-12-31 12:00', '2026-05-09 12:00', '2026-05-11 00:00',
        '2026-05-11 12:00', '2026-05-12 12:00', '2026-05-13 12:00'
    ])::TIMESTAMP AS run_at
),
batches AS (
    SELECT *, true AS present FROM runs JOIN feed ON calc_dt IS NULL OR calc_dt <= run_at
    QUALIFY row_number() OVER (
        PARTITION BY run_at, user_id ORDER BY calc_dt DESC NULLS FIRST, forecast_1m_usd DESC NULLS LAST
    ) = 1
),
outcomes AS (
    SELECT run_at, count(present) AS size,
        if(size = 0, 1, list_sum([
            bool_or(forecast_1m_usd IS NULL), bool_or(calc_dt IS NULL), bool_or(country IS NULL),
            bool_or(age_group IS NULL), bool_or(gender IS NULL), bool_or(reg_month IS NULL),
            bool_or(reg_month IS NULL), bool_or(forecast_1m_usd < 0), bool_or(forecast_1m_usd > 100000),
            max(calc_dt) < run_at - INTERVAL 26 HOUR
        ]::INTEGER[]) + count(DISTINCT reg_month) FILTER (reg_month NOT IN (
            SELECT kpi_dt FROM history WHERE country || age_group || gender = '' AND buyers >= 100
        )))::BIGINT AS n_failures,
        sum({projection}) AS total_usd
    FROM runs
    LEFT JOIN batches USING (run_at)
    LEFT JOIN accounts USING (user_id)
    LEFT JOIN (SELECT user_id, coeff_1m_to_3m FROM winners) USING (user_id)
    GROUP BY run_at
)
SELECT to_timestamp(epoch(run.run_at)) AS run_at, run.size AS users_to_forecast, run.n_failures,
    run.n_failures = 0 AS published, coalesce(passed.size, 0) AS target_rows,
    coalesce(passed.total_usd, 0)::DECIMAL(28, 2) AS target_total_usd,
    to_timestamp(epoch(passed.run_at)) AS target_updated_at
FROM outcomes run
ASOF LEFT JOIN (FROM outcomes WHERE n_failures = 0) passed ON run.run_at >= passed.run_at
