WITH {fitting}
SELECT * EXCLUDE (registered_at, reg_month), coalesce(rev_1m > 0, false) AS is_buyer
FROM revenue
WHERE reg_month IN ('2026-01-01', '2026-02-01')
