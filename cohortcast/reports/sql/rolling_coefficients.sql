WITH {fitting},
windows AS (
    SELECT reg_date + age::INTEGER AS as_of_date, label,
        count(*) AS buyers, sum(rev_1m) AS rev_1m, sum(rev_3m) AS rev_3m
    FROM revenue, range(90, 150) t(age), unnest(['', nullif(country, '')]) u(label)
    WHERE revenue.rev_1m > 0 AND label IS NOT NULL AND as_of_date BETWEEN '2025-11-01' AND '2026-07-01'
    GROUP BY ALL
)
SELECT as_of_date, label AS country, {coefficient} AS coeff_1m_to_3m, buyers FROM windows
