"""Cohort revenue growth and per-user revenue projections on Apache Spark."""

from cohortcast.operators.coefficients import fit
from cohortcast.operators.scoring import score
from cohortcast.rules import Limits, Rules

__all__ = ["Limits", "Rules", "fit", "score"]
