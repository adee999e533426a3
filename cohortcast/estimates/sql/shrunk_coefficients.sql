WITH RECURSIVE raw AS (
    WITH {fitting}
    SELECT [country, age_group, gender] AS labels, buyers, rev_3m / rev_1m - 1 AS raw_coeff FROM june_segments
),
links AS (
    SELECT raw.*, [if(place = rolled, '', labels[place]) FOR place IN [1, 2, 3]] AS parent
    FROM raw, range(1, 4) t(rolled)
    WHERE labels[rolled] <> ''
),
blended AS (
    SELECT *, raw_coeff AS shrunk_coeff FROM raw WHERE labels = ['', '', '']
    UNION ALL
    SELECT links.labels, links.buyers, links.raw_coeff,
        (links.buyers * links.raw_coeff + 100 * avg(shrunk_coeff)) / (links.buyers + 100)
    FROM links JOIN blended ON parent = blended.labels
    GROUP BY 1, 2, 3
)
SELECT labels[1] AS country, labels[2] AS age_group, labels[3] AS gender, * EXCLUDE (labels) FROM blended
