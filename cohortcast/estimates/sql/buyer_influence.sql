WITH {fitting},
removals AS (
    SELECT country, age_group, gender, user_id, member.rev_1m AS own_1m, member.rev_3m AS own_3m,
        total.rev_1m - own_1m AS rest_1m, total.rev_3m - own_3m AS rest_3m
    FROM june_segments total JOIN june_members member USING (country, age_group, gender)
    WHERE buyers >= 100
    QUALIFY row_number() OVER (
        PARTITION BY country, age_group, gender
        ORDER BY abs(rest_3m / rest_1m - total.rev_3m / total.rev_1m) DESC, user_id
    ) = 1
)
SELECT country, age_group, gender, user_id, own_1m AS rev_1m, own_3m AS rev_3m, coeff_1m_to_3m AS coeff_with,
    (SELECT {coefficient} FROM (SELECT rest_1m AS rev_1m, rest_3m AS rev_3m)) AS coeff_without
FROM removals JOIN june_fit USING (country, age_group, gender)
