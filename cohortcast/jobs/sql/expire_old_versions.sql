WITH {live},
runs AS (SELECT n::INTEGER AS run_no, TIMESTAMP '2026-06-23 12:00' + to_days(n) AS run_at FROM range(1, 5) t(n)),
batches AS (
    FROM runs JOIN feed ON calc_dt IS NULL OR calc_dt <= run_at
    QUALIFY row_number() OVER (
        PARTITION BY run_no, user_id ORDER BY calc_dt DESC NULLS FIRST, forecast_1m_usd DESC NULLS LAST
    ) = 1
),
passed AS (
    SELECT run_no FROM batches LEFT JOIN accounts USING (user_id)
    GROUP BY run_no, run_at
    HAVING max(calc_dt) >= run_at - INTERVAL 26 HOUR AND bool_and((
        forecast_1m_usd BETWEEN 0 AND 100000 AND calc_dt NOTNULL AND country || age_group || gender NOTNULL
        AND reg_month IN (SELECT kpi_dt FROM history WHERE country || age_group || gender = '' AND buyers >= 100)
    ) IS TRUE)
),
writes AS (
    SELECT 0 AS made_by, * FROM user_forecast_3m
    UNION ALL
    SELECT run_no, user_id, forecast_1m_usd, coeff_1m_to_3m, {projection}, to_timestamp(epoch(run_at))
    FROM batches SEMI JOIN passed USING (run_no) JOIN winners USING (user_id)
),
kept AS (SELECT 0 AS run_no UNION ALL FROM passed ORDER BY run_no DESC LIMIT 2)
SELECT * EXCLUDE (made_by) FROM kept JOIN writes ON made_by <= run_no
QUALIFY made_by = max(made_by) OVER (PARTITION BY run_no, user_id)
