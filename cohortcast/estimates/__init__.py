"""Uncertainty estimates for the coefficients, plus robust and longer-horizon estimators."""
