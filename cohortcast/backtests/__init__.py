"""Backtests that evaluate coefficients and projections against actual revenue."""
