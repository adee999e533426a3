WITH checked AS (
    SELECT *, TRY_CAST(forecast_1m_usd::VARCHAR AS DECIMAL(18, 6)) AS exact_usd, [
        CASE WHEN user_id NOT IN (SELECT user_id FROM users) THEN 'unknown_user' END,
        CASE WHEN NOT EXISTS (FROM forecast_1m WHERE user_id = row.user_id) THEN 'left_feed' END,
        CASE WHEN EXISTS (
            FROM forecast_1m WHERE user_id = row.user_id AND epoch_us(calc_dt) > epoch_us(updated_at)
        ) THEN 'outdated' END,
        CASE WHEN forecast_3m_usd IS NULL THEN 'null_projection' END,
        CASE WHEN forecast_3m_usd IS NOT NULL AND exact_usd IS NOT NULL AND coeff_1m_to_3m IS NOT NULL
            AND forecast_3m_usd IS DISTINCT FROM {projection} THEN 'arithmetic' END,
        CASE WHEN forecast_3m_usd < round(exact_usd, 2) THEN 'below_input' END
    ] AS findings
    FROM user_forecast_3m row
)
SELECT user_id, finding, forecast_3m_usd, updated_at
FROM checked, unnest(findings) t(finding)
WHERE finding IS NOT NULL
