"""Scalability tests: predicate pushdown, data skew handling and fault tolerance."""

import random
import re
from datetime import datetime, timedelta
from itertools import groupby
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from cohortcast import Rules, fit, frames, score, workspace
from cohortcast.audits.queries import fit_rule_impact
from cohortcast.models import spending
from cohortcast.operators import joins, ordering, scoring, timelines
from cohortcast.operators.payments import counted_payments
from cohortcast.plans.fitting import fit_coefficients
from tests.example import (
    JUNE_FALLBACK_COEFFICIENT,
    JUNE,
    PAYMENTS,
    REVISIONS,
    RULES,
    USERS,
)
from tests.query_runs import sum_operator_metric, get_physical_plan
from tests.rows import NAN, values

N_ROWS = 60_000


def count_shuffled_rows(df) -> int:
    """Execute `df` and return the total number of shuffle records written."""
    return sum_operator_metric(df, "Exchange", "shuffleRecordsWritten")


def test_fit_pushes_down_filters_and_reads_only_ids_of_old_payments(
    spark, sample_dir, setting
):
    setting("spark.sql.maxMetadataStringLength", "1000")
    plan = get_physical_plan(fit_coefficients(spark, sample_dir))
    scans = re.findall(r"PushedFilters: .*", plan)
    (history_scan,) = [
        scan for scan in scans if "LessThan(created_at,2026-01-01" in scan
    ]
    assert (
        len(scans) == 3
        and "amount" not in history_scan
        and "user_id" not in history_scan
    )
    assert plan.count("hashpartitioning(id_hash") == 2
    for predicate in (
        "EqualTo(status,completed)",
        "GreaterThanOrEqual(created_at,2026-01-01",
        "LessThan(created_at,2026-05-29",
        "GreaterThanOrEqual(registered_at,2026-01-01",
        "LessThan(registered_at,2026-03-01",
    ):
        assert predicate in " ".join(scans)


def test_rule_audit_scans_each_table_once_without_checkpointing(spark, sample_dir):
    plan = get_physical_plan(fit_rule_impact(spark, sample_dir))
    assert (plan.count("FileScan"), plan.count("ExistingRDD")) == (2, 0)


def test_fit_prunes_unused_user_columns(make):
    wide_users = make.users(*USERS).withColumns(
        {"platform": F.lit("web"), "biography": F.lit("long")}
    )
    with workspace.frozen(wide_users) as users:
        fitted = fit(
            users, make.payments(*PAYMENTS), JUNE, Rules(attributes=("platform",))
        )
        (scanned_columns,) = re.findall(
            r"FileScan parquet \[(.*?)\]", get_physical_plan(fitted)
        )
    assert re.findall(r"(\w+)#", scanned_columns) == [
        "user_id",
        "registered_at",
        "platform",
    ]


@pytest.mark.parametrize(
    ("payment_id", "most_shuffled"), [("'copy'", 100), ("id", N_ROWS + 1000)]
)
def test_skewed_user_or_payment_key_is_preaggregated_before_shuffle(
    spark, make, setting, payment_id, most_shuffled
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    payments = spark.range(N_ROWS).selectExpr(
        f"string({payment_id}) AS payment_id",
        "'ann' AS user_id",
        "1.00 AS amount",
        "'completed' AS status",
        "timestamp_ntz'2026-01-01' + make_dt_interval(0, 0, int(id)) AS created_at",
    )
    fitted = fit(make.similar_users("2026-01-01", "ann"), payments, JUNE)
    assert 0 < count_shuffled_rows(fitted) < most_shuffled


def test_fit_on_counted_payments_skips_shuffle_by_payment_id(make):
    users = make.users(*USERS)
    payments = make.payments(*PAYMENTS)
    with workspace.frozen(counted_payments(payments)) as counted:
        fitted = fit(users, counted, JUNE)
        assert values(fitted) == values(fit(users, payments, JUNE))
    assert "payment_id" not in get_physical_plan(fitted)


def test_skewed_revisions_are_preaggregated_before_shuffle(spark, make, monkeypatch):
    monkeypatch.setattr(scoring, "checkpoint", lambda df: df)
    revisions = spark.range(N_ROWS).selectExpr(
        "'ann' AS user_id",
        "double(id) AS forecast_1m_usd",
        "timestamp_ntz'2026-06-01' AS calc_dt",
    )
    users = make.similar_users("2026-06-01", "ann")
    history = make.coefficients(JUNE_FALLBACK_COEFFICIENT)
    assert 0 < count_shuffled_rows(score(revisions, users, history)) < 100


def test_feature_aggregation_partitions_scale_with_payment_count(
    spark, make, monkeypatch
):
    monkeypatch.setattr(frames, "ROWS_PER_TASK", 100, raising=False)
    users = make.similar_users("2026-01-01", *map(str, range(200)))
    events = [
        (f"p{n}", str(n % 200), "1.00", "completed", "2026-01-02") for n in range(4000)
    ]
    for n_payments, n_partitions in [(1000, 12), (4000, 42)]:
        snapshot = spending._snapshot_at_age(
            users, make.payments(*events[:n_payments]), JUNE, 30, {}, RULES
        )
        assert snapshot.rdd.getNumPartitions() == n_partitions
        assert values(snapshot, "seen_usd") == [(n_payments / 200,)] * 200


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_too_large_to_broadcast_uses_salted_join(
    spark, setting, monkeypatch, how
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1_000)
    skewed_df = spark.range(N_ROWS).selectExpr(
        "id", "IF(id % 2 = 0, 0, nullif(id % 1000, 1)) AS key"
    )
    lookup_df = spark.range(900).selectExpr("id AS key", "id * 2 AS found")

    joined = joins.join_lookup(skewed_df, lookup_df, ["key"], how, spread_by="id")
    assert values(joined) == values(skewed_df.join(lookup_df, "key", how))
    partition_sizes = [
        size for _, size in values(joined.groupBy(F.spark_partition_id()).count())
    ]
    assert max(partition_sizes) < N_ROWS / 4


@pytest.fixture(scope="module")
def log(make):
    """Return skewed revisions with few distinct values, mostly for one user within one second."""
    rng = random.Random(2)
    start, rows = datetime(2026, 6, 1), []
    for user_id, count, range_micros in [
        ("busy", 900, 10**6),
        ("steady", 60, 10**12),
        ("once", 1, 9),
    ]:
        for offset in rng.sample(range(range_micros), count):
            forecast = rng.choice([1.0] * 9 + [2.0, None, NAN])
            rows.append((user_id, forecast, start + timedelta(microseconds=offset)))
    return make.revisions(*rows)


def group_log_by_key(log):
    rows = values(log, "user_id", "calc_dt", "forecast_1m_usd")
    return [list(history) for _, history in groupby(rows, key=lambda row: row[0])]


def test_skewed_history_is_split_into_small_spans(log):
    assert max(
        values(timelines.build_timeline(log).groupBy("span").count(), "count")
    ) < (60,)


def test_previous_revision_is_found_across_spans(log):
    result = timelines.with_previous_revision(timelines.build_timeline(log))
    assert values(
        result.select("user_id", "calc_dt", F.col("previous.calc_dt").alias("was"))
    ) == [
        (*row[:2], history[i - 1][1] if i else None)
        for history in group_log_by_key(log)
        for i, row in enumerate(history)
    ]


def test_validity_intervals_match_python_reference(log):
    expected = []
    for history in group_log_by_key(log):
        changes = [next(run) for _, run in groupby(history, key=lambda row: row[2])]
        ends = [row[1] for row in changes[1:]] + [None]
        expected += [(*row, end) for row, end in zip(changes, ends, strict=True)]
    result = timelines.to_validity_intervals(timelines.build_timeline(log))
    assert (
        values(result, "user_id", "calc_dt", "forecast_1m_usd", "valid_to") == expected
    )


def test_positions_are_consecutive_across_partitions(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    ranked = ordering.with_position(spark.range(500).repartition(7), F.desc("id"))
    assert ranked.rdd.getNumPartitions() > 1
    actual = sorted(values(ranked, "id", "position", "n_positions"))
    assert actual == [(i, 500 - i, 500) for i in range(500)]


def test_intermediate_results_are_stored_in_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    workspace.checkpoint(spark.range(3))
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()
    with workspace.frozen(spark.range(3)) as df:
        files = [Path(file.removeprefix("file://")) for file in df.inputFiles()]
        assert all(
            file.is_relative_to(checkpoint_dir) and file.exists() for file in files
        )
    assert files and not any(file.exists() for file in files)


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
