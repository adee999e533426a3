WITH {fitting}
SELECT payment_id, day_offset, day_offset BETWEEN 0 AND 30 AS in_1m, day_offset BETWEEN 0 AND 89 AS in_3m
FROM paid
WHERE reg_month IN ('2026-01-01', '2026-02-01')
