WITH {delivery}
SELECT line_id, line, moment AS registered_at, moment::DATE AS reg_date
FROM records
WHERE feed_name = 'users' AND reject_reason IS NULL
