-- The checks at the close of June 2026, and the rows that they let through.
clock AS (SELECT TIMESTAMP '2026-07-01'),
{checks},
published AS (SELECT * FROM stamped WHERE NOT EXISTS (FROM failures))
