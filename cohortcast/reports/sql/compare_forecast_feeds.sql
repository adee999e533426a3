WITH in_use AS (WITH {live} SELECT user_id, forecast_3m_usd AS live FROM usable_scores),
candidate AS (WITH {staged} SELECT user_id, forecast_3m_usd AS staged FROM usable_scores)
SELECT date_trunc('month', registered_at)::DATE AS reg_month,
    count(*) - count(staged) AS only_live, count(*) - count(live) AS only_staged,
    count(live + staged) AS in_both,
    coalesce(sum(live) FILTER (staged IS NOT NULL), 0)::DECIMAL(28, 2) AS live_usd,
    coalesce(sum(staged) FILTER (live IS NOT NULL), 0)::DECIMAL(28, 2) AS staged_usd,
    coalesce(sum(abs(staged - live)), 0)::DECIMAL(28, 2) AS abs_diff_usd,
    count(*) FILTER (staged > live) AS staged_higher
FROM in_use FULL JOIN candidate USING (user_id) JOIN users USING (user_id)
GROUP BY ALL
