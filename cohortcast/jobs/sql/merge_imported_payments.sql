WITH {delivery},
kept AS (WITH {fitting} SELECT * EXCLUDE (created_at), true AS present FROM counted),
merged AS (
    WITH payments AS (FROM all_payments), {fitting}
    SELECT * EXCLUDE (created_at), true AS present FROM counted
)
SELECT merged.* EXCLUDE (present),
    CASE
        WHEN kept.present IS NULL THEN 'inserted'
        WHEN merged IS DISTINCT FROM kept THEN 'updated'
        ELSE 'unchanged'
    END AS outcome
FROM merged LEFT JOIN kept ON merged.payment_id IS NOT DISTINCT FROM kept.payment_id
