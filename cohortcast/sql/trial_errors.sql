-- The figures of one trial of a tuning, over its rows of `predictions`.
count(predicted) AS n_scored, count(*) FILTER (fallback_level = 1) AS n_full_match,
coalesce(sum(predicted), 0)::DECIMAL(28, 2) AS predicted_usd,
coalesce(sum(rev_3m), 0)::DECIMAL(28, 2) AS actual_usd,
coalesce(sum(abs(predicted - rev_3m)), 0)::DECIMAL(28, 2) AS abs_error_usd,
sqrt(avg(pow(predicted - rev_3m, 2))) AS rmse
