"""Tests for reading, parsing, loading and merging CSV files. The malformed lines are synthetic."""

import pytest

from cohortcast import schemas
from cohortcast.jobs import merges
from cohortcast.jobs.alerts import JobFailed
from cohortcast.jobs.imports import ChangedFileError, FeedStore
from cohortcast.jobs.tables import working_copy
from cohortcast.operators.payments import counted_payments
from cohortcast.sources.csv_files import LINE_IDS_PER_FILE, read_lines
from cohortcast.sources.csv_records import parse_lines
from tests.rows import INFINITY, collect_in_order, values

PAYMENT_HEADER = "payment_id,user_id,amount,status,created_at"


@pytest.fixture
def landing(tmp_path):
    folder = tmp_path / "landing"
    folder.mkdir()
    return folder


def test_parsing_preserves_field_values(make):
    long_text = 'a""' * 20_000
    records = {
        'u1,"a,b","say ""hi""", F ,': ("u1", "a,b", 'say "hi"', " F ", None),
        ',"",,"""",2026-03-05': (None, "", None, '"', "2026-03-05 00:00"),
        'NULL,\\,#,;,"2026-01-31T23:30:00-05:00"': (
            "NULL",
            "\\",
            "#",
            ";",
            "2026-01-31 23:30",
        ),
        "u,,,,2024-02-29 01:02:03.5Z": (
            "u",
            None,
            None,
            None,
            "2024-02-29 01:02:03.500000",
        ),
        f'"{long_text}",,,,': ('a"' * 20_000, None, None, None, None),
    }
    parsed = parse_lines(make.lines("users.csv", *records), schemas.USERS_SCHEMA)
    assert collect_in_order(parsed, *schemas.USERS_SCHEMA.names) == list(
        records.values()
    )


def test_malformed_lines_get_first_matching_reject_reason(make):
    shapes = [
        "p,u,1,s",
        "p,u,1,s,,",
        "p;u;1;s;",
        'p,u"x,1,s,',
        '"p"x,u,1,s,',
        'p,u,x,s,"',
        " ",
    ]
    numbers = [
        '"4,99"',
        "$4.99",
        "4.999",
        "4.",
        ".5",
        "+4",
        "1e3",
        " 4",
        '""',
        "٤",
        "1" * 17,
    ]
    times = [
        "2026-02-29",
        "05.03.2026",
        "2026-3-5",
        "2026-03-05Z",
        "2026-03-05 24:00:00",
        '""',
    ]
    times += [
        "2026-03-05 14:07",
        "2026-03-05 14:07:09.1234567",
        "2026-03-05 14:07:09+0100",
    ]
    reasons = {
        **dict.fromkeys(shapes, "shape"),
        **{f"p,u,{number},s,never": "number" for number in numbers},
        **{f"p,u,-1.5,s,{time}": "time" for time in times},
    }
    parsed = parse_lines(make.lines("payments.csv", *reasons), schemas.PAYMENTS_SCHEMA)
    assert collect_in_order(parsed, "line", "reject_reason") == list(reasons.items())
    assert set(values(parsed, *schemas.PAYMENTS_SCHEMA.names)) == {(None,) * 5}


def test_parsing_defers_out_of_range_forecasts_to_validation(make):
    raw_values = ["NaN", "-Infinity", "-0.5", "9" * 400, "nan", "inf", "1e5"]
    parsed = parse_lines(
        make.lines("f.csv", *[f"u,{raw}," for raw in raw_values]),
        schemas.REVISIONS_SCHEMA,
    )
    accepted = [(value, None) for value in ("NaN", -INFINITY, -0.5, INFINITY)]
    assert (
        collect_in_order(parsed, "forecast_1m_usd", "reject_reason")
        == accepted + [(None, "number")] * 3
    )


def test_line_ids_follow_file_name_and_line_order_across_splits(
    spark, landing, setting
):
    setting("spark.sql.files.maxPartitionBytes", "500")
    for name in "ba":
        (landing / name).write_text("".join(f"{name}{n}\r\n" for n in range(1, 301)))
    assert sorted(values(read_lines(spark, str(landing)), "line_id", "line")) == [
        (file_no * LINE_IDS_PER_FILE + n, f"{name}{n}")
        for file_no, name in enumerate("ab")
        for n in range(1, 301)
    ]


def test_files_are_loaded_exactly_once_across_reruns_and_failures(
    spark, landing, stop_before_commit
):
    store = FeedStore(spark, landing.parent / "store", schemas.PAYMENTS_SCHEMA)
    valid_line = "p1,ann,4.99,completed,2026-03-05"
    (landing / "a.csv").write_text(
        "\n".join([PAYMENT_HEADER, valid_line, "", "p2,ann,4.99", valid_line])
    )
    store.load(read_lines(spark, str(landing)))

    (landing / "b.csv").write_text("p3,bob,1.00,failed,2026-03-06\n")
    with stop_before_commit(3), pytest.raises(JobFailed):
        store.load(read_lines(spark, str(landing)))
    assert values(store.records(), "payment_id") == [("p1",), ("p1",)]
    for _ in range(2):
        store.load(read_lines(spark, str(landing)))

    assert store.n_loads() == 2
    assert values(store.records(), "payment_id") == [("p1",), ("p1",), ("p3",)]
    assert values(store.rejected()) == [(4, "a.csv", "p2,ann,4.99", "shape")]
    assert [row[1:] for row in values(store.files())] == [
        (5, 2, 1, 2, "9.98", "2026-03-05 00:00"),
        (1, 0, 0, 1, "1.00", "2026-03-06 00:00"),
    ]


@pytest.fixture
def deliver(spark, tmp_path_factory):
    """Return a function that writes files to a new directory and reads their lines."""

    def write_and_read(files):
        folder = tmp_path_factory.mktemp("sent from here") / "a+b"
        for name, text in files.items():
            (folder / name).parent.mkdir(parents=True, exist_ok=True)
            (folder / name).write_text(text)
        return read_lines(spark, str(folder))

    return write_and_read


def test_resent_file_is_skipped_and_changed_file_replaces_its_rows(
    spark, deliver, tmp_path
):
    store = merges.feed_store(spark, tmp_path, "forecast_1m")
    name = "june/é 1+1%.csv"
    store.load(deliver({name: "ann,1,\nbob,2,\nbroken\n"}))
    store.load(deliver({"earlier.csv": "cat,3,\n", name: "ann,1,\nbob,2,\nbroken\n"}))
    assert values(store.records(), "user_id") == [("ann",), ("bob",), ("cat",)]
    assert values(store.quarantine.read(), "file_name", "load_no") == [(name, 0)]

    store.load(deliver({name: "ann,9,\n"}))
    assert values(store.records()) == [("ann", 9.0, None), ("cat", 3.0, None)]
    assert values(store.files(), "file_name", "n_lines") == [
        ("earlier.csv", 1),
        (name, 1),
    ]
    assert store.rejected().isEmpty()


def test_changed_payment_file_is_rejected_even_if_only_reordered(
    spark, deliver, tmp_path
):
    store = merges.feed_store(spark, tmp_path, "payments")
    store.load(deliver({"1.csv": "p,ann,1,,\nq,bob,2,,\n"}))
    with pytest.raises(ChangedFileError, match="1.csv"):
        store.load(deliver({"1.csv": "q,bob,2,,\np,ann,1,,\n"}))
    assert store.n_loads() == 1


def test_merging_one_user_rewrites_only_one_file(spark, make, tmp_path):
    initial_users = make.similar_users("2026-01-01", *[f"u{i}" for i in range(200)])
    users = working_copy(initial_users, schemas.USER_TABLE)
    files_before = set(users.read().inputFiles())
    store = merges.feed_store(spark, tmp_path, "users").load(
        make.lines("1.csv", "u7,DE,,,")
    )
    merges.merge_users(store, users)
    assert len(files_before - set(users.read().inputFiles())) == 1 < len(files_before)
    assert values(users.read().groupBy("country").count()) == [("DE", 1), ("US", 199)]


def test_merge_users_upserts_last_delivered_record_per_user(spark, make, landing):
    users = working_copy(
        make.similar_users("2026-01-01", "ann", "bob"), schemas.USER_TABLE
    )
    (landing / "1.csv").write_text("bob,US,25-34,F,2026-01-01\n,FR,,,\nann,FR,,,\n")
    (landing / "2.csv").write_text("ann,DE,,,\ncat,US,,,\n")
    store = FeedStore(spark, landing.parent / "store", *merges.FEEDS["users"])
    store.load(read_lines(spark, str(landing)))

    changes = merges.merge_users(store, users)
    assert values(changes, "user_id", "outcome") == [
        ("ann", "updated"),
        ("cat", "inserted"),
    ]
    assert values(users.read())[0] == ("ann", "DE", None, None, None)
    assert values(store.quarantine.read(), "line", "reject_reason") == [
        (",FR,,,", "key")
    ]
    merged_version = users.versions.current()
    assert merges.merge_users(store, users).isEmpty()
    assert users.versions.current() == merged_version


def test_incoming_payment_replaces_existing_row_only_if_earlier(
    spark, make, tmp_path, stop_before_commit
):
    existing = make.payments(
        ("moved", "ann", "5.00", "completed", "2026-03-01"),
        ("kept", "ann", "5.00", "completed", "2026-01-10"),
        (None, "ann", "5.00", "completed", None),
    )
    target = working_copy(counted_payments(existing), merges.COUNTED_TABLE)
    january_partition = target.versions.current().parts["2026-01-01"]
    incoming = make.lines(
        "payments.csv",
        "moved,bob,6.00,completed,2026-02-28",
        "kept,ann,5.00,completed,2026-01-11",
        "kept,ann,5.00,refunded,2026-01-01",
        ",bob,7.00,completed,2026-02-01",
        "new,bob,8.00,completed,2026-02-01",
    )
    store = FeedStore(spark, tmp_path, schemas.PAYMENTS_SCHEMA).load(incoming)
    with stop_before_commit(), pytest.raises(JobFailed):
        merges.merge_payments(store, target)

    outcomes = values(merges.merge_payments(store, target), "payment_id", "outcome")
    assert outcomes == [("moved", "updated"), ("new", "inserted"), (None, "updated")]
    assert values(target.read().drop("pay_month")) == [
        ("kept", "ann", "5.00", "2026-01-10"),
        ("moved", "bob", "6.00", "2026-02-28"),
        ("new", "bob", "8.00", "2026-02-01"),
        (None, "bob", "7.00", "2026-02-01"),
    ]
    assert target.versions.current().parts["2026-01-01"] == january_partition
