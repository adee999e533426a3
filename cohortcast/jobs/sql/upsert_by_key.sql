WITH {staged}
FROM stamped UNION ALL FROM user_forecast_3m ANTI JOIN stamped USING (user_id)
