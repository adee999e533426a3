"""Small, deterministic synthetic versions of all tables, with edge cases and dirty data."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from cohortcast import schemas
from cohortcast.periods import month_range
from tests.rows import INFINITY, NAN

SCHEMAS = {
    "users": schemas.USERS_SCHEMA,
    "payments": schemas.PAYMENTS_SCHEMA,
    "forecast_1m": schemas.REVISIONS_SCHEMA,
    "forecast_1m_staged": schemas.REVISIONS_SCHEMA,
    "coefficients": schemas.COEFFICIENTS_SCHEMA,
    "user_forecast_3m": schemas.PROJECTIONS_SCHEMA,
    "users_csv": schemas.LINES_SCHEMA,
    "payments_csv": schemas.LINES_SCHEMA,
    "forecast_1m_csv": schemas.LINES_SCHEMA,
}
START = datetime(2025, 7, 1)
END = datetime(2026, 7, 1)
# Skewed key: this user accounts for a third of the payments and revisions.
HIGH_ACTIVITY_USER = ("busy", "US", "25-34", "F", datetime(2026, 1, 12, 9))

# The last two strings sort differently in code point order and UTF-16 order.
EDGE_CASE_TEXTS = [
    "",
    " ",
    "us",
    "US ",
    'a,"b"',
    "é",
    "é",
    "x" * 300,
    "￮",
    "\U0001f600",
]
EDGE_CASE_TIMESTAMPS = [
    datetime(1950, 1, 1),
    datetime(2026, 3, 1),
    END,
    datetime(2100, 1, 1),
]
EDGE_CASE_AMOUNTS = [
    Decimal(text) for text in ("0.00", "-4.99", "-300.00", "0.01", "2500.00")
]
EDGE_CASE_FORECASTS = [
    NAN,
    INFINITY,
    -INFINITY,
    -1.0,
    0.0,
    1e-7,
    0.0049995,
    1e5,
    100000.01,
    1e12,
    9e11,
]
PRICES = [Decimal(text) for text in ("0.99", "4.99", "10.00", "24.50")]
TYPICAL_ATTRIBUTES = (["US", "US", "DE"], ["18-24", "25-34", "25-34"], ["F", "M"])


class RandomDataGenerator(random.Random):
    def mostly(self, typical, edge_cases=(), probability=0.04):
        """Return null or one of `edge_cases` with the given probability, otherwise `typical`."""
        return (
            self.choice([None, *edge_cases]) if self.random() < probability else typical
        )

    def after(self, start, mean_days):
        """Return `start` plus an exponential delay, minus one day so it can precede `start`."""
        return start + timedelta(
            seconds=int((self.expovariate(1 / mean_days) - 1) * 86_400)
        )

    def with_copies(self, rows):
        """Return `rows` plus about 5% exact duplicates, in random order."""
        rows = rows + self.choices(rows, k=len(rows) // 20)
        return self.sample(rows, len(rows))


def _generate_users(rng):
    user_ids = (
        [f"u{index}" for index in range(3000)]
        + [f"u{text}" for text in EDGE_CASE_TEXTS]
        + ["U7", ""]
    )
    users = [HIGH_ACTIVITY_USER]
    for user_id in user_ids:
        day_offset = rng.uniform(*rng.choice([(0, 368), (0, 368), (184, 243)]))
        registered_at = rng.mostly(
            START + timedelta(days=day_offset), EDGE_CASE_TIMESTAMPS, 0.02
        )
        attributes = [
            rng.mostly(rng.choice(options), EDGE_CASE_TEXTS)
            for options in TYPICAL_ATTRIBUTES
        ]
        users.append((user_id, *attributes, registered_at))
    return users


def _payments(rng, users):
    payers = [user for user in users for _ in range(rng.choice([0, 1, 2, 3, 6]))]
    events = [(user[0], rng.after(user[-1] or START, 30)) for user in payers]
    midnight = datetime(2026, 2, 1)
    events += [
        (HIGH_ACTIVITY_USER[0], rng.after(midnight, 1)) for _ in range(len(events) // 2)
    ]
    rows = []
    for index, (user_id, created_at) in enumerate(events):
        rows.append(
            (
                rng.mostly(f"p{index}", ["", f"p{index - 1}", f"p{index // 2}"], 0.1),
                rng.mostly(user_id, ["nobody", user_id.upper(), f" {user_id} "]),
                rng.mostly(rng.choice(PRICES), EDGE_CASE_AMOUNTS),
                rng.mostly(
                    "completed", ["refunded", "failed", "Completed", "completed "], 0.15
                ),
                rng.mostly(created_at, EDGE_CASE_TIMESTAMPS),
            )
        )
    return rng.with_copies(rows)


def _generate_revisions(rng, users):
    forecast_users = [
        user for user in users for _ in range(rng.choice([0, 0, 1, 2, 4]))
    ]
    rows = []
    for user_id, *_, registered_at in forecast_users + [HIGH_ACTIVITY_USER] * (
        len(forecast_users) // 2
    ):
        calc_dt = rng.after(registered_at or START, 6)
        calc_dt = calc_dt.replace(
            minute=rng.choice([0, 0, 10, 20, 59]), second=0, microsecond=0
        )
        forecast = rng.choice([5.0, 5.0, 12.345, round(rng.uniform(0, 80), 7)])
        rows.append(
            (
                rng.mostly(user_id, ["nobody", user_id.upper()]),
                rng.mostly(forecast, EDGE_CASE_FORECASTS, 0.1),
                rng.mostly(calc_dt, EDGE_CASE_TIMESTAMPS),
            )
        )
    return rng.with_copies(rows)


def _generate_coefficient(rng):
    edge_cases = [Decimal("-1.5"), Decimal("-1"), Decimal("99999999.9999")]
    return rng.mostly(Decimal(rng.randrange(9000)) / 10_000, edge_cases, 0.1)


def _generate_coefficient_rows(rng):
    months = rng.sample(month_range(START, date(2026, 6, 1)), 11)
    segments = product(["", "US", "DE", "US "], ["", "18-24", "25-34"], ["", "F", "M"])
    return [
        (
            month,
            *segment,
            _generate_coefficient(rng),
            rng.choice([None, 0, 99, 100, 100, 5000]),
        )
        for month, segment in product(months, segments)
        if rng.random() < 0.8
    ]


def _generate_projections(rng, users):
    return [
        (
            user_id,
            rng.mostly(10.0, EDGE_CASE_FORECASTS, 0.3),
            rng.choice([Decimal("0.5"), _generate_coefficient(rng)]),
            rng.mostly(Decimal("15.00"), [Decimal("9.99")], 0.2),
            rng.after(START, 200),
        )
        for user_id in ["gone", *(user[0] for user in rng.sample(users, 500))]
    ]


def _format_csv_field(rng, value):
    if value is None:
        return ""
    text = str(value).replace("nan", "NaN").replace("inf", "Infinity")
    if isinstance(value, datetime):
        text = rng.choice(
            [text, f"{value.isoformat()}Z", f"{text}-05:00", str(value.date())]
        )
    needs_quotes = text == "" or "," in text or '"' in text
    return (
        '"' + text.replace('"', '""') + '"'
        if needs_quotes or rng.random() < 0.1
        else text
    )


def _generate_csv_lines(rng, records, schema):
    """Serialize a sample of `records` as CSV lines, deliberately corrupting some."""
    rows = []
    for line_id, record in enumerate(rng.sample(records, 900)):
        line = ",".join(_format_csv_field(rng, value) for value in record)
        offset = rng.randrange(len(line))
        corrupted = line[:offset] + rng.choice('",9 \\\t\r٣') + line[offset:]
        malformed_lines = [
            "",
            ",".join(schema.names),
            line[:offset],
            corrupted,
            corrupted,
            f"{line},",
        ]
        file_name = rng.choice(["a.csv", "b c%.csv", ""])
        rows.append((line_id, file_name, rng.mostly(line, malformed_lines, 0.3)))
    return rows


def generate_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate rows for every table, keyed by table name."""
    rng = RandomDataGenerator(seed)
    users = _generate_users(rng)
    incoming_users = [
        (rng.mostly(user_id, [f"new_{user_id}", "u1"], 0.5), *profile)
        for user_id, *profile in _generate_users(rng)
    ]
    known_users = [user for user in users + incoming_users if user[0]]
    return {
        "users": users,
        "payments": _payments(rng, users),
        "forecast_1m": _generate_revisions(rng, users),
        "forecast_1m_staged": _generate_revisions(rng, users),
        "coefficients": _generate_coefficient_rows(rng),
        "user_forecast_3m": _generate_projections(rng, users),
        "users_csv": _generate_csv_lines(
            rng, users + incoming_users, schemas.USERS_SCHEMA
        ),
        "payments_csv": _generate_csv_lines(
            rng, _payments(rng, known_users), schemas.PAYMENTS_SCHEMA
        ),
        "forecast_1m_csv": _generate_csv_lines(
            rng, _generate_revisions(rng, known_users), schemas.REVISIONS_SCHEMA
        ),
    }


def write(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write `tables` to `output_dir` as Parquet. Omitted tables are written with no rows."""
    for name, schema in SCHEMAS.items():
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        table = pa.Table.from_pylist(records, to_arrow_schema(schema))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)
