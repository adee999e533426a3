WITH {fitting},
cutoffs AS (
    SELECT country, age_group, gender, count(*) AS buyers,
        list(rev_3m ORDER BY rev_3m)[(99 * buyers + 99) // 100]::DECIMAL(18, 2) AS cutoff_usd
    FROM june_members
    GROUP BY country, age_group, gender
    HAVING buyers >= 100
),
kept AS (
    SELECT country, age_group, gender, buyers, cutoff_usd,
        count(*) AS kept_buyers, sum(rev_1m) AS rev_1m, sum(rev_3m) AS rev_3m
    FROM cutoffs JOIN june_members USING (country, age_group, gender)
    WHERE june_members.rev_3m <= cutoff_usd
    GROUP BY ALL
)
SELECT * EXCLUDE (rev_1m, rev_3m), {coefficient} AS trimmed_coeff FROM kept
