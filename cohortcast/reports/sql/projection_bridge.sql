WITH {live},
closes AS (
    SELECT last_day(months.kpi_dt) AS closed_on, user_id, winners.kpi_dt AS reg_month,
        coalesce({projection}, 0)::DECIMAL(28, 2) AS usd
    FROM feed JOIN winners USING (user_id), months
    WHERE months.kpi_dt BETWEEN '2026-01-01' AND '2026-06-01' AND calc_dt::DATE <= closed_on
    QUALIFY row_number() OVER (PARTITION BY closed_on, user_id ORDER BY calc_dt DESC, forecast_1m_usd DESC) = 1
),
openings AS (SELECT last_day(closed_on + 1) AS closed_on, user_id, usd AS was FROM closes)
SELECT closed_on, reg_month,
    coalesce(sum(was), 0)::DECIMAL(28, 2) AS opening_usd,
    sum(if(was IS NULL, usd, 0))::DECIMAL(28, 2) AS new_usd,
    sum(if(usd > was, usd - was, 0))::DECIMAL(28, 2) AS raised_usd,
    sum(if(usd < was, usd - was, 0))::DECIMAL(28, 2) AS lowered_usd,
    sum(usd)::DECIMAL(28, 2) AS closing_usd,
    count(*) FILTER (was IS NULL) AS n_new,
    count(*) FILTER (usd > was) AS n_raised,
    count(*) FILTER (usd < was) AS n_lowered
FROM closes LEFT JOIN openings USING (closed_on, user_id)
GROUP BY ALL
