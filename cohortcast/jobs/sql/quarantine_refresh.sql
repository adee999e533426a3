WITH {staged}, {gate},
sorted AS (
    SELECT user_id, true AS in_batch,
        CASE
            WHEN reg_month IS NULL THEN 'orphans'
            WHEN forecast_1m_usd IS NULL OR calc_dt IS NULL OR country || age_group || gender IS NULL
                THEN 'required_fields'
            WHEN forecast_1m_usd < 0 THEN 'negative'
            WHEN isnan(forecast_1m_usd) OR forecast_1m_usd > 100000 THEN 'ceiling'
            WHEN state = 'missing' THEN 'month_coverage'
            WHEN state = 'no_fallback' THEN 'fallback'
        END AS reason
    FROM batch LEFT JOIN month_states ON reg_month::VARCHAR = label
),
sound AS (FROM stamped SEMI JOIN (FROM sorted WHERE reason IS NULL) USING (user_id)),
target AS (FROM sound UNION ALL FROM user_forecast_3m ANTI JOIN sound USING (user_id))
SELECT user_id,
    CASE WHEN reason IS NOT NULL THEN 'quarantined' WHEN in_batch THEN 'published' ELSE 'untouched' END AS outcome,
    reason, forecast_3m_usd, updated_at
FROM sorted FULL JOIN target USING (user_id)
