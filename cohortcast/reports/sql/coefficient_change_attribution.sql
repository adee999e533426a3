WITH {fitting},
figures AS (
    SELECT kpi_dt, [country] AS label, sum(rev_3m) / sum(rev_1m) - 1 AS growth,
        sum(rev_1m) / sum(sum(rev_1m)) OVER (PARTITION BY kpi_dt) AS part
    FROM cohort_buyers
    GROUP BY kpi_dt, country
),
earlier AS (SELECT * REPLACE ((kpi_dt + INTERVAL 1 MONTH)::DATE AS kpi_dt) FROM figures)
SELECT kpi_dt, label[1] AS country,
    coalesce(earlier.part, 0) AS old_share, coalesce(figures.part, 0) AS new_share,
    coalesce(earlier.growth, figures.growth) AS old_growth,
    coalesce(figures.growth, earlier.growth) AS new_growth,
    (new_share - old_share) * (old_growth + new_growth) / 2 AS mix_effect,
    (new_growth - old_growth) * (old_share + new_share) / 2 AS rate_effect
FROM figures FULL JOIN earlier USING (kpi_dt, label)
WHERE kpi_dt BETWEEN '2025-12-01' AND '2026-06-01'
    AND kpi_dt IN (SELECT kpi_dt FROM figures INTERSECT SELECT kpi_dt FROM earlier)
