WITH {fitting}
SELECT payment_id, count(*) AS n_rows, count(DISTINCT event) AS n_versions,
    count(*) FILTER (status = 'completed') AS n_completed,
    CASE
        WHEN n_versions = 1 THEN 'exact_copy'
        WHEN count(DISTINCT event) FILTER (status = 'completed') > 1 THEN 'conflict'
        ELSE 'other_state'
    END AS kind,
    (coalesce(sum(event.amount) FILTER (status = 'completed'), 0)
        - coalesce(max(counted.amount), 0))::DECIMAL(28, 2) AS overcount_usd
FROM payments event LEFT JOIN counted USING (payment_id)
WHERE payment_id IS NOT NULL
GROUP BY payment_id
HAVING n_rows > 1
