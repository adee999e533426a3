"""Reports on cohorts, coefficient trends and revenue projections."""
