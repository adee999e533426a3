"""Audits that detect data quality issues in the inputs and measure their impact on the results."""
