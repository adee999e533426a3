WITH {fitting},
sorted AS (
    SELECT country, age_group, gender, count(*) AS buyers, list(rev_3m ORDER BY rev_3m) AS usd
    FROM (SELECT rev_3m, {segment} FROM revenue, levels WHERE rev_1m > 0 AND reg_date < '2026-04-01')
    WHERE country || age_group || gender IS NOT NULL
    GROUP BY ALL
)
SELECT country, age_group, gender, buyers, usd[ceil(buyers * 0.5)::BIGINT] AS p50_usd,
    usd[ceil(buyers * 0.9)::BIGINT] AS p90_usd, usd[ceil(buyers * 0.99)::BIGINT] AS p99_usd
FROM sorted
