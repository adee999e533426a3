WITH {fitting}
SELECT country, age_group, gender, buyers, total.rev_3m / total.rev_1m - 1 AS growth,
    sqrt(buyers / (buyers - 1) * sum(pow(member.rev_3m - total.rev_3m / total.rev_1m * member.rev_1m, 2)))
        / total.rev_1m AS std_error
FROM june_segments total JOIN june_members member USING (country, age_group, gender)
WHERE buyers >= 30
GROUP BY country, age_group, gender, buyers, total.rev_1m, total.rev_3m
