WITH {live}
SELECT last_day(months.kpi_dt) AS closed_on, user_id, forecast_1m_usd, coeff_1m_to_3m,
    {projection} AS forecast_3m_usd, calc_dt
FROM feed JOIN winners USING (user_id), months
WHERE months.kpi_dt BETWEEN '2026-01-01' AND '2026-06-01' AND calc_dt::DATE <= closed_on
QUALIFY row_number() OVER (PARTITION BY closed_on, user_id ORDER BY calc_dt DESC, forecast_1m_usd DESC) = 1
