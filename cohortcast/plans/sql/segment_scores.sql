WITH {fitting}
SELECT country, age_group, gender, buyers, [7, 6, 5, 3, 4, 2, 1, 0][fallback_level] AS priority,
    [3, 2, 2, 2, 1, 1, 1, 0][fallback_level] AS specificity, fallback_level
FROM june_segments
JOIN levels ON [by_country, by_age, by_gender] = [label <> '' FOR label IN [country, age_group, gender]]
