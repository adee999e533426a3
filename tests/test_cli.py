"""End-to-end CLI tests covering arguments, output tables and exit codes."""

import csv
import io
import json
import re
import shlex
from pathlib import Path

import pytest

from cohortcast import cli
from cohortcast.catalog import named_queries
from cohortcast.jobs import alerts
from cohortcast.sources.folder import DataFolder, read_table
from tests.example import (
    JUNE_FALLBACK_COEFFICIENT,
    PAYMENTS,
    REVISIONS,
    EXPECTED_SCORES,
    USERS,
)
from tests.rows import values

README = Path(__file__).parents[1] / "README.md"


@pytest.fixture(scope="module")
def data_dir(make, tmp_path_factory):
    example_dir = tmp_path_factory.mktemp("example")
    tables = {
        "users": make.users(*USERS),
        "payments": make.payments(*PAYMENTS),
        "forecast_1m": make.revisions(*REVISIONS),
        "forecast_1m_staged": make.revisions(("new1", -1.0, "2026-07-01")),
        "coefficients": make.coefficients(JUNE_FALLBACK_COEFFICIENT),
        "user_forecast_3m": make.projections(),
    }
    for name, df in tables.items():
        df.coalesce(1).write.parquet(f"{example_dir}/{name}.parquet")
    return example_dir


@pytest.fixture
def job(data_dir, tmp_path):
    """Return a CLI runner that reads the example inputs and stores tables in `tmp_path`."""
    dir_args = ["--data-dir", str(data_dir), "--tables-dir", str(tmp_path)]
    return lambda command: cli.main(command.split() + dir_args)


@pytest.fixture
def seeded(data_dir, tmp_path):
    assert (
        cli.main(["setup", "--tables-dir", str(tmp_path), "--seed-dir", str(data_dir)])
        == 0
    )


@pytest.fixture
def posted(monkeypatch):
    """Capture the messages posted to a mock alert webhook."""
    messages = []

    def fake_urlopen(request, timeout):
        messages.append(json.loads(request.data)["text"])
        return io.BytesIO()

    monkeypatch.setenv(cli.WEBHOOK_ENV_VAR, "https://chat.invalid/hook")
    monkeypatch.setattr(alerts.request, "urlopen", fake_urlopen)
    return messages


def test_refresh_is_blocked_until_month_is_published(
    spark, job, posted, tmp_path, capsys
):
    assert job("refresh --run-at 2026-06-03T11:00 --min-buyers 2") == cli.EXIT_BLOCKED
    assert job("publish --kpi-dt 2026-06-17") == 0
    assert job("refresh --run-at 2026-06-03T14:00+02:00 --min-buyers 2") == 0

    assert capsys.readouterr().out == "published 3 users\n"
    published = values(DataFolder(spark, tmp_path).projections)
    assert published == [(*row, "2026-06-03 12:00") for row in EXPECTED_SCORES]
    (alert,) = posted
    assert "hourly_refresh" in alert and "month_coverage" in alert
    assert cli.main(["show", "--table-dir", f"{tmp_path}/run_log/failures"]) == 0
    assert "month_coverage" in capsys.readouterr().out


def test_missing_input_fails_and_sends_alert(spark, posted, tmp_path):
    args = ["publish", "--data-dir", str(tmp_path), "--tables-dir", str(tmp_path)]
    assert cli.main(args) == cli.EXIT_FAILED
    (alert,) = posted
    assert "users.parquet" in alert


def test_query_accepts_parameters_and_writes_output_directory(data_dir, tmp_path):
    command = f"query fit_and_score --data-dir {data_dir} --min-buyers 3 --format csv"
    assert cli.main([*command.split(), "--out", str(tmp_path / "out")]) == 0
    (csv_path,) = (tmp_path / "out").glob("*.csv")
    header, first_row, *_ = csv_path.read_text().splitlines()
    assert header == "user_id,forecast_1m_usd,coeff_1m_to_3m,forecast_3m_usd"
    assert first_row == "new1,40.0,0.2750,51.00"


def test_array_columns_are_exported_to_csv_as_json(data_dir, tmp_path):
    command = (
        f"query quality_report --data-dir {data_dir} --format csv --out {tmp_path}/out"
    )
    assert cli.main(command.split()) == 0
    (csv_path,) = (tmp_path / "out").glob("*.csv")
    (failure,) = csv.DictReader(csv_path.read_text().splitlines())
    assert json.loads(failure["sample"]) == ["new1"]


@pytest.mark.parametrize(
    ("command", "shown", "written"),
    [
        (
            "backfill --first-month 2026-05-01 --last-month 2026-06-01",
            "",
            "**/part=2026-05-01",
        ),
        (
            "restate --first-month 2026-06-01 --last-month 2026-06-01",
            "0.2750",
            "**/*002.json",
        ),
        ("catch-up --run-times 2026-06-02T12:00", "135.00", "run_log/runs"),
        ("refresh-sound --max-usd 30", "ceiling", "quarantined_users"),
        ("refresh-changed", "inserted", "scores"),
        ("close --days 2026-06-02", "", "closes/**/part=2026-06-02"),
        ("compact", "", "current_revisions"),
        (
            "stream-refresh --stale-hours inf",
            "",
            "user_forecast_3m.parquet/**/*002.json",
        ),
        (
            "stream-coefficients --first-month 2026-06-01 --last-month 2026-06-01",
            "0.2750",
            "str*",
        ),
        ("stream-revenue", "2026-03-05", "streams/revenue"),
        ("stream-accounts", "160.00", "streams/accounts"),
        ("stream-health", "90.0", "streams/health"),
        ("stream-overruns", "paid_1m_usd", "streams/overruns"),
    ],
)
def test_job_commands_print_and_write_results(
    job, seeded, tmp_path, capsys, command, shown, written
):
    assert job(command) == 0
    assert shown in capsys.readouterr().out
    assert any(tmp_path.glob(written))


def test_incremental_scores_reflect_loaded_and_redelivered_revisions(
    spark, job, seeded, tmp_path
):
    (tmp_path / "files").mkdir()
    load_command = (
        f"load --feed forecast_1m --files-dir {tmp_path}/files --tables-dir {tmp_path}"
    )

    def load_and_refresh(csv_text):
        (tmp_path / "files" / "1.csv").write_text(csv_text)
        assert cli.main(load_command.split()) == job("refresh-changed") == 0
        return dict(
            values(
                read_table(spark, f"{tmp_path}/scores"), "user_id", "forecast_1m_usd"
            )
        )

    initial_csv = "new1,500,2026-06-04\nnew2,600,2026-06-05\nnew3,700,2026-06-01\n"
    assert load_and_refresh(initial_csv) == {"new1": 500.0, "new2": 600.0, "new3": 8.2}
    assert load_and_refresh("new2,60,2026-06-04\n") == {
        "new1": 40.0,
        "new2": 60.0,
        "new3": 8.2,
    }


def test_delivered_files_are_scored_and_can_then_be_merged(
    spark, job, tmp_path, capsys
):
    csv_by_feed = {
        "users": "new4,US,25-34,M,2026-06-04\ndeliberately broken\n",
        "payments": "late,bob,25.00,completed,2026-05-01\n",
        "forecast_1m": "new4,100,2026-06-04T10:00:00Z\n",
    }
    for feed, csv_text in csv_by_feed.items():
        (tmp_path / "files" / feed).mkdir(parents=True)
        (tmp_path / "files" / feed / "1.csv").write_text(csv_text)
    assert (
        job(f"deliver --files-dir {tmp_path}/files --kpi-dt 2026-06-01 --min-buyers 3")
        == 0
    )
    assert re.search(r"new4.*0\.4000.*140\.00", capsys.readouterr().out)

    for command in ("load", "stream-load"):
        args = (
            f"--feed users --files-dir {tmp_path}/files/users --tables-dir {tmp_path}"
        )
        assert cli.main([command, *args.split()]) == 0
        assert re.search(r"\| +2\| +0\| +1\| +1\|", capsys.readouterr().out)
    assert job("merge --feed users") == job("merge --feed payments") == 0
    assert capsys.readouterr().out.count("inserted") == 2
    assert DataFolder(spark, tmp_path).users.count() == len(USERS) + 1
    assert job("publish --kpi-dt 2026-06-01 --payments counted") == 0
    assert values(DataFolder(spark, tmp_path).coefficients)[0][-2:] == ("0.4000", 3)
    assert cli.main(["superseded", "--table-dir", f"{tmp_path}/users.parquet"]) == 0
    assert Path(capsys.readouterr().out.splitlines()[0]).name == "000000000001.json"


def test_invalid_revision_blocks_refresh_until_source_file_is_corrected(
    spark, job, seeded, tmp_path
):
    files_dir = tmp_path / "files"
    run_at_arg = "--run-at 2026-06-03T12:00"
    for feed in ("forecast_1m", "users"):
        (files_dir / feed).mkdir(parents=True)
    (files_dir / "forecast_1m/1.csv").write_text("new2,-1,2026-06-03 11:00:00\n")
    load_command = f"load --feed forecast_1m --files-dir {files_dir}/forecast_1m --tables-dir {tmp_path}"
    assert cli.main(load_command.split()) == 0
    assert job(f"refresh {run_at_arg}") == cli.EXIT_BLOCKED

    (files_dir / "forecast_1m/1.csv").write_text(
        "new2,2,2026-06-03 10:30:00\nnew4,4,2026-06-03\n"
    )
    (files_dir / "users/1.csv").write_text("new4,US,25-34,M,2026-06-02\n")
    assert (
        job(f"refresh-delivered --files-dir {files_dir} {run_at_arg}")
        == job(f"refresh {run_at_arg}")
        == 0
    )
    published = values(DataFolder(spark, tmp_path).projections, "forecast_3m_usd")
    assert published == [("12.30",), ("3.00",), ("6.00",), ("60.00",)]


def test_readme_lists_every_query_and_example_commands_parse():
    text = README.read_text()
    assert [name for name in named_queries() if f"`{name}`" not in text] == []
    examples = re.findall(
        r"^python -m cohortcast (?!.*--help)(.*)", text.replace("\\\n", ""), re.M
    )
    assert examples
    for example in examples:
        cli.build_parser().parse_args(shlex.split(example, comments=True))
