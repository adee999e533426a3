"""A small synthetic dataset whose coefficients and projections can be verified by hand.

The June cohort's buyers and their (1-month, 3-month) revenue in USD are ann (120, 160),
bob (50, 50) and cat (30, 45).
"""

from datetime import date, datetime

from cohortcast import Rules

JUNE = date(2026, 6, 1)
RUN_AT = datetime(2026, 6, 3, 12)
RULES = Rules(min_buyers=2)

USERS = [
    ("ann", "US", "25-34", "F", "2026-01-01 12:00"),
    ("bob", "US", "25-34", "M", "2026-02-28 23:59:59"),
    ("cat", "DE", "18-24", "F", "2026-01-10 00:00"),
    ("late", "DE", "18-24", "M", "2026-01-15 09:00"),
    ("old", "US", "25-34", "F", "2025-12-31 23:59:59"),
    ("young", "US", "25-34", "F", "2026-03-01 00:00"),
    ("new1", "US", "25-34", "F", "2026-06-02 08:00"),
    ("new2", "DE", "18-24", "F", "2026-06-02 08:00"),
    ("new3", "FR", "55+", "X", "2026-06-02 08:00"),
]
PAYMENTS = [
    # A duplicated payment, made on the registration date but before the registration time.
    ("p1", "ann", "100.00", "completed", "2026-01-01 08:00"),
    ("p1", "ann", "100.00", "completed", "2026-01-01 08:00"),
    # Boundary cases: day offsets 30, 31, 89, 90 and -1.
    ("p2", "ann", "20.00", "completed", "2026-01-31 23:59"),
    ("p3", "ann", "30.00", "completed", "2026-02-01 00:00"),
    ("p4", "ann", "10.00", "completed", "2026-03-31 23:59"),
    ("p5", "ann", "999.00", "completed", "2026-04-01 00:00"),
    ("p6", "ann", "999.00", "completed", "2025-12-31 23:59"),
    ("p7", "bob", "50.00", "completed", "2026-03-05 10:00"),
    ("p8", "bob", "999.00", "refunded", "2026-03-06 10:00"),
    ("p9", "cat", "30.00", "completed", "2026-01-11 01:00"),
    ("p10", "cat", "15.00", "completed", "2026-03-01 08:00"),
    ("p11", "late", "999.00", "completed", "2026-03-01 08:00"),
    ("p12", "old", "999.00", "completed", "2026-01-02 08:00"),
    ("p13", "young", "999.00", "completed", "2026-03-02 08:00"),
]
REVISIONS = [
    ("new1", 90.0, "2026-06-02 10:00"),
    ("new1", 40.0, "2026-06-03 10:00"),
    ("new2", 20.0, "2026-06-03 10:00"),
    ("new3", 8.2, "2026-06-03 10:00"),
]
# The matched segments are US aged 25-34, women, and all users. The last is a rounding tie: 10.455.
EXPECTED_SCORES = [
    ("new1", 40.0, "0.2353", "49.41"),
    ("new2", 20.0, "0.3667", "27.33"),
    ("new3", 8.2, "0.2750", "10.46"),
]
# A coefficient history row that applies 50% revenue growth to all users registered in June.
JUNE_FALLBACK_COEFFICIENT = ("2026-06-01", "", "", "", "0.5", 100)
