WITH {delivery}
SELECT merged.*,
    CASE
        WHEN users.user_id IS NULL THEN 'inserted'
        WHEN merged IS DISTINCT FROM users THEN 'updated'
        ELSE 'unchanged'
    END AS outcome
FROM all_users merged LEFT JOIN users ON merged.user_id = users.user_id
