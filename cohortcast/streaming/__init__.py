"""Structured Streaming jobs whose results converge to exactly those of their batch counterparts.

Payments and revisions may arrive arbitrarily late, so no job sets a watermark or evicts state.
"""
