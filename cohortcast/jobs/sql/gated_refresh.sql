WITH {live}, {gate}
FROM published UNION ALL FROM user_forecast_3m ANTI JOIN published USING (user_id)
