WITH {fitting}
SELECT country, age_group, gender, rev_1m::DECIMAL(28, 2) AS rev_1m, rev_3m::DECIMAL(28, 2) AS rev_3m,
    {coefficient} AS coeff_1m_to_3m
FROM june_segments
