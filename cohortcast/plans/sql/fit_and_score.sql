WITH {fitting}, feed AS (FROM forecast_1m), history AS (FROM june_fit), {scoring}
SELECT * FROM scores
