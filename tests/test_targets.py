"""Tests that writes to Parquet and database sinks are validated and atomic."""

from dataclasses import replace
from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest

from cohortcast import schemas
from cohortcast.files import FileSystemClient
from cohortcast.jobs.tables import overwrite_if_valid
from cohortcast.sinks.log import AppendLog
from cohortcast.sinks.table import Table
from cohortcast.sinks.versions import VersionStore
from cohortcast.sources.folder import read_table
from tests.example import JUNE
from tests.rows import values

MAY = date(2026, 5, 1)
MAY_ROW = ("2026-05-01", "", "", "", "0.1000", 100)
JUNE_ROW = ("2026-06-01", "US", "", "", "0.2000", 100)
NEW_JUNE_ROW = ("2026-06-01", "DE", "", "", None, None)
ANN_PROJECTION = ("ann", 10.0, "0.5000", "15.00", "2026-06-01 00:00Z")
BOB_PROJECTION = ("bob", 20.0, "0.5000", "30.00", "2026-06-01 00:00Z")


@pytest.fixture
def history(spark, make, tmp_path):
    table = Table(spark, tmp_path / "history", schemas.HISTORY_TABLE)
    table.overwrite(make.coefficients(MAY_ROW, JUNE_ROW))
    return table


def test_interrupted_write_preserves_existing_partition(
    history, make, stop_before_commit
):
    with stop_before_commit(), pytest.raises(OSError):
        history.replace_partitions(make.coefficients(NEW_JUNE_ROW), [JUNE])
    assert values(history.read()) == [MAY_ROW, JUNE_ROW]
    history.replace_partitions(make.coefficients(NEW_JUNE_ROW), [JUNE])
    assert values(history.read()) == [MAY_ROW, NEW_JUNE_ROW]


def test_reader_keeps_snapshot_after_overwrite(history, make):
    snapshot_df = history.read()
    history.overwrite(make.coefficients(NEW_JUNE_ROW))
    assert values(snapshot_df) == [MAY_ROW, JUNE_ROW]


def test_reading_one_month_prunes_other_partitions(history):
    june_df = history.read([JUNE])
    assert values(june_df) == [JUNE_ROW]
    assert [Path(file).parent.name for file in june_df.inputFiles()] == [
        "part=2026-06-01"
    ]


def test_rejects_rows_outside_replaced_partitions(history, make):
    with pytest.raises(ValueError, match="2026-05-01"):
        history.replace_partitions(make.coefficients(MAY_ROW, NEW_JUNE_ROW), [JUNE])
    assert values(history.read()) == [MAY_ROW, JUNE_ROW]


def test_superseded_lists_partitions_until_whole_directory_is_unreferenced(
    history, make
):
    (initial_data_dir,) = Path(history.path, "data").iterdir()
    history.replace_partitions(make.coefficients(NEW_JUNE_ROW), [JUNE])
    superseded_names = [Path(path).name for path in history.versions.superseded()]
    assert superseded_names == ["000000000001.json", "part=2026-06-01"]
    history.replace_partitions(make.coefficients(MAY_ROW), [MAY])
    assert [
        path for path in map(Path, history.versions.superseded()) if path.is_dir()
    ] == [initial_data_dir]


def list_parquet_files(table):
    return set(Path(table.path).rglob("*.parquet"))


def test_expiry_deletes_files_referenced_only_by_expired_versions(history, make):
    unrelated_file = Path(history.path, "data", "notes.txt")
    unrelated_file.touch()
    for buyers in range(3):
        history.replace_partitions(make.coefficients((*JUNE_ROW[:-1], buyers)), [JUNE])
    for _ in range(2):
        history.expire(keep=2)
        retained_snapshots = {
            version: history.read_version(version)
            for version in history.versions.numbers()
        }
        assert {
            version: values(df, "buyers") for version, df in retained_snapshots.items()
        } == {
            4: [(100,), (2,)],
            3: [(1,), (100,)],
        }
        referenced_files = {
            file for df in retained_snapshots.values() for file in df.inputFiles()
        }
        assert {
            f"file://{file}" for file in list_parquet_files(history)
        } == referenced_files and unrelated_file.exists()
    with pytest.raises(ValueError, match="at least one"):
        history.expire(keep=0)


def test_interrupted_expiry_completes_on_retry(history, make, monkeypatch):
    initial_files = list_parquet_files(history)
    history.overwrite(make.coefficients(NEW_JUNE_ROW))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(
            VersionStore, "_unused", Mock(side_effect=OSError("stopped by the test"))
        )
        history.expire(keep=1)
    assert list(history.versions.numbers()) == [
        2
    ] and initial_files < list_parquet_files(history)
    history.expire(keep=1)
    assert values(history.read()) == [
        NEW_JUNE_ROW
    ] and not initial_files & list_parquet_files(history)


def test_automatic_expiry_retains_versions_from_earlier_runs(spark, history, make):
    reopened_table = Table(spark, history.path, schemas.HISTORY_TABLE, keep_versions=1)
    for _ in range(3):
        reopened_table.overwrite(make.coefficients(NEW_JUNE_ROW))
    assert list(reopened_table.versions.numbers()) == [4, 1]
    assert values(reopened_table.read_version(1)) == [MAY_ROW, JUNE_ROW]
    assert len(reopened_table.versions.superseded()) == 2


def test_view_exposes_latest_commit_to_plain_sql_readers(
    spark, history, make, stop_before_commit
):
    history.serve_as("default.served_history")
    reader_session = spark.newSession()
    reopened_table = Table(spark, history.path, schemas.HISTORY_TABLE)

    def read_view():
        view_df = reader_session.sql("SELECT * FROM served_history")
        assert (
            view_df.schema.simpleString() == schemas.COEFFICIENTS_SCHEMA.simpleString()
        )
        return values(view_df)

    with stop_before_commit(), pytest.raises(OSError):
        reopened_table.replace_partitions(make.coefficients(NEW_JUNE_ROW), [JUNE])
    assert read_view() == [MAY_ROW, JUNE_ROW]
    reopened_table.replace_partitions(make.coefficients(NEW_JUNE_ROW), [JUNE])
    assert read_view() == [MAY_ROW, NEW_JUNE_ROW]
    reopened_table.overwrite(make.coefficients())
    assert read_view() == []


def test_unbucketed_table_is_bucketed_on_next_upsert(spark, make, tmp_path):
    Table(spark, tmp_path, schemas.PROJECTION_TABLE).overwrite(
        make.projections(ANN_PROJECTION, BOB_PROJECTION)
    )
    bucketed_table = Table(
        spark, tmp_path, replace(schemas.PROJECTION_TABLE, bucket_by="user_id")
    )
    bucketed_table.upsert(make.projections(("ann", 1.0, *ANN_PROJECTION[2:])))
    assert values(bucketed_table.read(), "user_id", "forecast_1m_usd") == [
        ("ann", 1.0),
        ("bob", 20.0),
    ]


def test_log_append_is_idempotent_per_label(spark, make, tmp_path):
    log = AppendLog(spark, tmp_path / "log", schemas.PROJECTIONS_SCHEMA)
    for label, row in [(0, ANN_PROJECTION), (0, BOB_PROJECTION), (1, ANN_PROJECTION)]:
        log.append(make.projections(row), label)
    assert values(log.read(), "user_id") == [("ann",), ("ann",)]


def test_rejects_second_write_of_same_version(spark, tmp_path):
    fs = FileSystemClient(spark, str(tmp_path))
    fs.create_text(str(tmp_path), "1.json", "first")
    with pytest.raises(FileExistsError):
        fs.create_text(str(tmp_path), "1.json", "second")
    assert fs.read_text(f"{tmp_path}/1.json") == "first"


def test_rejects_table_creation_over_plain_parquet(spark, make, tmp_path):
    path = str(tmp_path / "plain")
    make.coefficients(MAY_ROW).write.parquet(path)
    with pytest.raises(FileExistsError, match="holds other files"):
        Table(spark, path, schemas.HISTORY_TABLE).create_if_absent()
    assert values(read_table(spark, path, schemas.COEFFICIENTS_SCHEMA)) == [MAY_ROW]


def test_load_reports_all_violations_and_writes_only_if_valid(spark, make, tmp_path):
    spec = schemas.TableSpec(
        schemas.REVISIONS_SCHEMA, ("user_id", "calc_dt"), ("forecast_1m_usd",)
    )
    table = Table(spark, tmp_path / "revisions", spec)
    valid_row = ("a", 1.0, "2026-06-01")
    null_key_row = (None, 1.0, "2026-06-01")
    invalid_df = make.revisions(
        valid_row, ("a", None, "2026-06-01"), null_key_row, null_key_row
    )
    assert values(
        overwrite_if_valid(invalid_df, table), "user_id", "violation", "n_rows"
    ) == [
        ("a", "null_forecast_1m_usd", 1),
        ("a", "repeated_key", 2),
        (None, "null_user_id", 2),
    ]
    assert not table.exists()
    assert overwrite_if_valid(make.revisions(valid_row), table).isEmpty()
    assert table.read().count() == 1
