-- The live feed, scored with the stored history.
{fitting}, feed AS (FROM forecast_1m), history AS (FROM coefficients), {scoring}
