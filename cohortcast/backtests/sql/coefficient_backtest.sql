WITH {fitting}, feed AS (FROM forecast_1m), history AS (FROM fits), {scoring},
predictions AS (
    SELECT reg_month, rev_3m, round(rev_1m * (1 + coeff_1m_to_3m), 2) AS predicted
    FROM revenue LEFT JOIN winners USING (user_id)
    WHERE rev_1m > 0 AND reg_month BETWEEN '2025-11-01' AND '2026-03-01'
)
SELECT reg_month AS kpi_dt, count(*) AS buyers, count(predicted) AS n_scored,
    coalesce(sum(predicted), 0)::DECIMAL(28, 2) AS predicted_usd,
    sum(if(predicted IS NULL, 0, rev_3m))::DECIMAL(28, 2) AS actual_usd,
    coalesce(sum(abs(predicted - rev_3m)), 0)::DECIMAL(28, 2) AS abs_error_usd
FROM predictions
GROUP BY ALL
