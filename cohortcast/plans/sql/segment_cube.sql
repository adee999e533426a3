WITH {fitting}
SELECT country, age_group, gender, buyers FROM june_segments
