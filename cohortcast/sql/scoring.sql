-- From the revisions in `feed` and the coefficients in `history` to projections.
latest AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS n_revisions
    FROM feed
    QUALIFY row_number() OVER (
        PARTITION BY user_id ORDER BY calc_dt DESC NULLS FIRST, forecast_1m_usd DESC NULLS LAST
    ) = 1
),
batch AS (
    SELECT user_id, forecast_1m_usd, calc_dt, country, age_group, gender, reg_month
    FROM latest LEFT JOIN accounts USING (user_id)
),
candidates AS (
    SELECT user_id,
        row_number() OVER (PARTITION BY user_id ORDER BY fallback_level)::INTEGER AS match_rank,
        history.*,
        [3, 2, 2, 2, 1, 1, 1, 0][fallback_level] AS specificity,
        [7, 6, 5, 3, 4, 2, 1, 0][fallback_level] AS priority,
        fallback_level
    FROM (SELECT user_id, reg_month AS kpi_dt, fallback_level, {segment} FROM accounts, levels)
    JOIN history USING (kpi_dt, country, age_group, gender)
    WHERE buyers >= 100
),
winners AS (SELECT * FROM candidates WHERE match_rank = 1),
scores AS (
    SELECT user_id, forecast_1m_usd, coeff_1m_to_3m, {projection} AS forecast_3m_usd
    FROM latest JOIN winners USING (user_id)
),
usable_scores AS (
    SELECT * FROM scores WHERE forecast_1m_usd BETWEEN 0 AND 100000 AND forecast_3m_usd IS NOT NULL
),
stamped AS (SELECT *, TIMESTAMPTZ '2026-07-01 00:00:00+00' AS updated_at FROM scores)
