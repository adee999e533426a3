WITH {staged}
SELECT count(*) AS users_to_forecast, max(calc_dt) AS newest_calc_dt FROM batch
