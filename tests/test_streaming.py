"""Tests for the streaming jobs, covering late and conflicting rows and mid-batch failures."""

from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from cohortcast import fit, schemas
from cohortcast.jobs.imports import FeedStore
from cohortcast.sinks.table import Table
from cohortcast.sources.csv_files import read_lines_stream
from cohortcast.streaming.imports import FileImport
from cohortcast.streaming.revenue import (
    AccountRevenue,
    DailyCohortRevenue,
    LiveCoefficients,
)
from tests.example import JUNE, PAYMENTS, REVISIONS, USERS
from tests.query_runs import sum_operator_metric
from tests.rows import values

BULK_USER_IDS = [f"user{i}" for i in range(1000)]


@pytest.fixture
def run(stop_before_commit):
    """Return a helper that runs a job on the available data after injecting commit failures."""

    def run_job(job, stream_df, fail_before_writes=()):
        for write_number in fail_before_writes:
            with stop_before_commit(write_number), pytest.raises(
                StreamingQueryException
            ):
                job.start(stream_df).awaitTermination()
        job.start(stream_df).awaitTermination()

    return run_job


@pytest.fixture
def shuffled_per_payment(spark, make, setting, monkeypatch):
    """Return a helper that measures the shuffle records written per payment.

    It processes two batches of payments for `BULK_USER_IDS` and measures only the second.
    """
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    dataframe_cls = type(spark.range(0))
    shuffle_counts = []
    original_write_getter = dataframe_cls.write.fget

    def get_instrumented_writer(df):
        shuffle_counts.append(
            sum_operator_metric(df, "Exchange", "shuffleRecordsWritten")
        )
        return original_write_getter(df)

    def build_payment_rows(day):
        return [
            (f"{user_id} {day}", user_id, "1.00", "completed", day)
            for user_id in BULK_USER_IDS
        ]

    def measure_shuffle(job, users_df=None):
        # Reassign user0's first payment to user1.
        reassigned_payment = (
            "user0 2026-01-05",
            "user1",
            "1.00",
            "completed",
            "2026-01-04",
        )
        first_batch_df = make.payments(*build_payment_rows("2026-01-05"))
        second_batch_df = make.payments(
            *build_payment_rows("2026-03-01"), reassigned_payment
        )
        if users_df is not None:
            first_batch_df = job.events(first_batch_df, users_df)
            second_batch_df = job.events(second_batch_df, users_df.limit(0))
        job.process(first_batch_df, 0)
        monkeypatch.setattr(dataframe_cls, "write", property(get_instrumented_writer))
        job.process(second_batch_df, 1)
        return sum(shuffle_counts) / len(BULK_USER_IDS)

    return measure_shuffle


def test_landed_files_are_loaded_exactly_once(spark, run, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    store = FeedStore(spark, tmp_path / "store", schemas.PAYMENTS_SCHEMA)
    for name in ("a", "b"):
        (landing_dir / name).write_text(
            f"{name},ann,1.50,completed,2026-06-01\ndeliberately broken\n"
        )
        run(
            FileImport(store),
            read_lines_stream(spark, str(landing_dir)),
            fail_before_writes=[3],
        )
    assert values(store.records(), "payment_id") == [("a",), ("b",)]
    assert values(store.files(), "n_rejected", "accepted_usd") == [(1, "1.50")] * 2
    assert store.quarantine.read().count() == 2


def test_daily_revenue_bounds_shuffle_for_large_batch(
    make, shuffled_per_payment, tmp_path
):
    job = DailyCohortRevenue(
        lambda: make.similar_users("2026-01-01", *BULK_USER_IDS), tmp_path
    )
    assert 0 < shuffled_per_payment(job) < 10
    assert values(job.daily.read()) == [
        ("2026-01-04", "2026-01-01", 1, 1, "1.00", "0.00", "0.00"),
        ("2026-01-05", "2026-01-01", 999, 999, "999.00", "0.00", "0.00"),
        ("2026-03-01", "2026-01-01", 1000, 1000, "0.00", "1000.00", "0.00"),
    ]


def test_coefficients_bound_shuffle_for_large_batch(
    make, shuffled_per_payment, tmp_path
):
    job = LiveCoefficients(
        lambda: make.similar_users("2026-01-01", *BULK_USER_IDS), [JUNE], tmp_path
    )
    assert 0 < shuffled_per_payment(job) < 11
    assert set(values(job.history.read(), "coeff_1m_to_3m", "buyers")) == {
        ("0.9990", 999)
    }


def test_coefficients_shuffle_each_payment_once_per_step(
    make, shuffled_per_payment, tmp_path
):
    job = LiveCoefficients(
        lambda: make.similar_users("2026-01-01", *BULK_USER_IDS), [JUNE], tmp_path
    )
    assert 0 < shuffled_per_payment(job) < 9


def test_account_revenue_bounds_shuffle_for_large_batch(
    make, shuffled_per_payment, tmp_path
):
    job = AccountRevenue(make.spark, tmp_path)
    assert (
        0
        < shuffled_per_payment(job, make.similar_users("2026-01-01", *BULK_USER_IDS))
        < 9
    )
    assert values(job.revenue.read(), "user_id", "n_payments", "rev_1m", "rev_3m") == [
        ("user0", 1, "0.00", "1.00"),
        ("user1", 3, "2.00", "3.00"),
        *[(user_id, 2, "1.00", "2.00") for user_id in sorted(BULK_USER_IDS[2:])],
    ]
