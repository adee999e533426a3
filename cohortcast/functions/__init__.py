"""Column expressions for times, money, forecasts and segments."""
