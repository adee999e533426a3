"""User spending models, fitted with Spark MLlib or from aggregated counts."""
