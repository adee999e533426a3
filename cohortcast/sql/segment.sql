-- The segment labels of a row that is joined with `levels`; null where it lacks a named attribute.
CASE WHEN by_country THEN nullif(country, '') ELSE '' END AS country,
CASE WHEN by_age THEN nullif(age_group, '') ELSE '' END AS age_group,
CASE WHEN by_gender THEN nullif(gender, '') ELSE '' END AS gender
