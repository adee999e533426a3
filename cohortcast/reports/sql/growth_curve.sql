WITH {fitting},
daily AS (
    SELECT member.country, member.age_group, member.gender, day_offset AS day, sum(amount) AS usd
    FROM june_members member JOIN paid USING (user_id)
    WHERE day_offset >= 0
    GROUP BY ALL
),
curves AS (
    SELECT country, age_group, gender, day_offset::INTEGER AS day_offset, rev_1m,
        coalesce(sum(usd) FILTER (day <= day_offset), 0)::DECIMAL(28, 2) AS rev_3m
    FROM june_segments JOIN daily USING (country, age_group, gender), range(90) t(day_offset)
    WHERE buyers >= 100
    GROUP BY ALL
)
SELECT country, age_group, gender, day_offset, rev_3m AS cumulative_usd, {coefficient} AS growth FROM curves
