-- The candidate model's feed, scored with the stored history.
{fitting}, feed AS (FROM forecast_1m_staged), history AS (FROM coefficients), {scoring}
