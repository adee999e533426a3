WITH {delivery}
SELECT * FROM (
    WITH users AS (FROM all_users), payments AS (FROM all_payments), {fitting},
    feed AS (FROM all_revisions), history AS (FROM june_fit), {scoring}
    SELECT * FROM scores
)
