"""End-to-end query tests on small inputs with hand-computed results, including side outputs.

All rows are synthetic, and some are intentionally malformed.
"""

import json
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from changeflow.queries.inputs import RecordedDataset
from changeflow.queries.registry import all_queries
from tests.helpers import (
    START,
    assert_rows_equal,
    time_at,
    to_epoch_seconds,
    make_df,
    make_member_change,
    make_change_record,
    upsert,
)


def table(qualified_name, seq=10, run=1):
    return (qualified_name, *qualified_name.split("."), run, seq, START)


def make_flat_message(msg_id, op, image, qualified_name="depot.scans"):
    database, table_name = qualified_name.split(".")
    image_field = "before" if op == "d" else "after"
    return (
        msg_id,
        START,
        json.dumps(
            {"database": database, "table": table_name, "op": op, image_field: image}
        ),
    )


@pytest.fixture
def query(spark, tmp_path, monkeypatch):
    """Return a function that runs a query on the given tables, writing under ``tmp_path``."""
    monkeypatch.setattr(
        RecordedDataset, "path", lambda _self, name: str(tmp_path / name)
    )

    def run(query_name, **tables):
        for table_name, rows in tables.items():
            make_df(spark, table_name, rows).write.parquet(
                f"{tmp_path}/data/{table_name}.parquet"
            )
        return all_queries()[query_name](spark, f"{tmp_path}/data")

    return run


@pytest.fixture
def quarantined(spark, tmp_path):
    return lambda *columns: spark.read.parquet(str(tmp_path / "quarantine")).select(
        *columns
    )


def test_state_as_of_uses_log_position_as_cutoff(query):
    earlier_ts = datetime(2024, 11, 4)
    later_ts = datetime(2024, 11, 5)
    records = [
        make_member_change(9, "d", (1, None), changed=earlier_ts),
        make_member_change(11, "u", (2, "b"), (3, "moved"), changed=later_ts),
        make_member_change(12, "c", after=(4, "clock ran back"), changed=earlier_ts),
        make_member_change(13, "d", (1, None), changed=later_ts),
    ]
    tables = dict(source_tables=[table("campus.members")], members=[(1, "a"), (2, "b")])
    result_df = query("state_as_of", member_changes=records, **tables)
    assert_rows_equal(
        result_df, [(1, "a", 10), (3, "moved", 11), (4, "clock ran back", 12)]
    )


REPLICA_ROWS = [(1, "a", 10), (2, "B", 10), (4, "x", 10), (4, "y", None), (5, None, 10)]
MEMBER_ROWS = [(1, "a"), (2, "b"), (3, "c"), (4, "x")]


def test_replica_reconcile_distinguishes_drift_from_lag(query):
    result_df = query(
        "replica_reconcile",
        source_tables=[table("campus.members")],
        members=MEMBER_ROWS,
        member_changes=[make_member_change(11, "c", after=(6, "new"))],
        member_replica=REPLICA_ROWS,
    )
    drifted_rows = [
        (2, "different", 1, "b"),
        (3, "missing", 0, "c"),
        (4, "repeated", 2, "x"),
    ]
    expected = [(*row, False) for row in [*drifted_rows, (5, "extra", 1, None)]]
    assert_rows_equal(result_df, [*expected, (6, "missing", 0, "new", True)])


def test_snapshot_diff_changes_resyncs_replica(query):
    result_df = query(
        "snapshot_diff_changes", members=MEMBER_ROWS, member_replica=REPLICA_ROWS
    )
    assert_rows_equal(
        result_df, [(2, "u", "B", "b"), (3, "c", None, "c"), (5, "d", None, None)]
    )


def test_delivery_disorder_report(query):
    start_ts = to_epoch_seconds(START)
    records = [
        make_change_record(1, ts=start_ts, read=time_at(600)),
        *[make_change_record(2, ts=start_ts, read=time_at(seconds=1))] * 3,
    ]
    result_df = query(
        "delivery_disorder_report",
        change_records=[*records, make_change_record(3, 2, ts=None)],
    )
    assert_rows_equal(
        result_df, [("shop", "items", date(2024, 1, 1), 3, 2, 1, 1, 36_000_000)]
    )


def test_hot_rows_deduplicates_changes_and_breaks_ties_by_id(query):
    records = [
        make_change_record(1, 7, after="é"),
        make_change_record(1, 7, after="é"),
        make_change_record(2, 7, before="abc"),
    ]
    result_df = query(
        "hot_rows",
        change_records=[*records, make_change_record(3, 9), make_change_record(4, 8)],
    )
    assert_rows_equal(
        result_df.drop("db_name", "table_name"),
        [(1, 7, 2, 0.5, 5), (2, 8, 1, 0.25, 0), (3, 9, 1, 0.25, 0)],
    )


def test_table_change_totals_reads_only_top_level_fields(query):
    messages = [
        make_flat_message(1, "c", {"table": "no"}),
        make_flat_message(2, "read", {}, "old.scans"),
        make_flat_message(3, "x", {}),
    ]
    result_df = query(
        "table_change_totals", flat_messages=[*messages, (4, START, '{"table":"scans"')]
    )
    assert_rows_equal(result_df, [("scans", 3, 1, 0, 0, 1)])


def test_window_collect_changes_orders_by_position(query):
    records = [
        make_change_record(5, op="Delete"),
        make_change_record(2, op="INSERT", read=time_at(9)),
        make_change_record(3, read=time_at(10)),
    ]
    result_df = query("window_collect_changes", change_records=[*records, records[0]])
    label_template = "窗口[ 2024-01-01 08:{}0:00,2024-01-01 08:{}0:00 ) "
    assert_rows_equal(
        result_df.select("label", "seqs", "ops"),
        [
            (label_template.format(0, 1), [2, 5], ["c", "d"]),
            (label_template.format(1, 2), [3], ["u"]),
        ],
    )


def test_snapshot_typed_table(query):
    column_types = dict(
        due_days="date", start_micros="TIME", created_at="Timestamp", legacy_day="DATE"
    )
    booking = (
        1,
        None,
        -1,
        86_400_000_000,
        None,
        time_at(microseconds=120_000),
        "soon",
        None,
        True,
        None,
    )
    result_df = query(
        "snapshot_typed_table",
        source_tables=[table("campus.bookings")],
        source_columns=[
            ("campus", "bookings", name, 1, sql_type)
            for name, sql_type in column_types.items()
        ],
        bookings=[booking],
    )
    assert_rows_equal(
        result_df.select("op", "seq", "n_fields", *column_types),
        [("r", 10, 5, "1969-12-31", None, "2024-01-01 08:00:00.12", "soon")],
    )


def test_new_table_backfill_includes_only_added_tables(query):
    result_df = query(
        "new_table_backfill",
        source_tables=[
            table("shop.old"),
            table("shop.items", 20, run=2),
            table("a.b", run=None),
        ],
        snapshot_rows=[
            (1, "shop", "items", "{}"),
            (1, "shop", "old", "{}"),
            (1, "a", "b", "{}"),
        ],
        change_records=[
            make_change_record(20),
            make_change_record(21),
            make_change_record(21),
            make_change_record(22, table="shop.old"),
        ],
    )
    assert_rows_equal(
        result_df.select("table_name", "seq", "op"),
        [("items", 20, "read"), ("items", 21, "u")],
    )


def test_change_record_validation_quarantines_invalid_records(query, quarantined):
    records = [
        make_change_record(1, before={}, after={}),
        make_change_record(2, None),
        make_change_record(2, None),
        make_change_record(3, table=""),
    ]
    result_df = query(
        "change_record_validation",
        source_tables=[table("shop.items")],
        change_records=records,
    )
    assert_rows_equal(result_df.filter("status = 'ok'").select("seq"), [(1,)])
    assert_rows_equal(quarantined("seq", "topic"), [(2, "srv.shop.items"), (3, "srv.")])


UPSERT_RECORDS = [
    upsert(n, n % 50, {"user_name": str(n)}, n % 2) for n in reversed(range(200))
]
INVALID_UPSERT_RECORDS = [upsert(200, "{", {}), upsert(201, 1, "null", 1)]


def test_upsert_materialize_quarantines_invalid_records(query, quarantined):
    result_df = query(
        "upsert_materialize", upsert_records=UPSERT_RECORDS + INVALID_UPSERT_RECORDS
    )
    assert_rows_equal(result_df, [(n % 50, str(n), n) for n in range(150, 200)])
    assert_rows_equal(quarantined("*"), INVALID_UPSERT_RECORDS)


def test_topic_compaction_writes_files_in_offset_order(query, quarantined, tmp_path):
    query("topic_compaction", upsert_records=UPSERT_RECORDS + INVALID_UPSERT_RECORDS)
    for partition in (0, 1):
        files = sorted(
            (tmp_path / "topic" / f"partition_no={partition}").glob("*.parquet")
        )
        offsets = [
            offset
            for file in files
            for offset in pq.ParquetFile(file).read()["msg_offset"].to_pylist()
        ]
        assert offsets == [*range(150 + partition, 200, 2)]
    assert_rows_equal(quarantined("*"), INVALID_UPSERT_RECORDS)


def test_status_transitions(query):
    def make_task_change(seq, ts, after, row_id=1, op="UPDATE"):
        return make_change_record(
            seq, row_id, op, after=after, table="plan.tasks", ts=ts
        )

    new_image = {"status": "new"}
    done_image = {"status": "done"}
    records = [
        make_task_change(1, 100, new_image),
        make_task_change(2, 110, new_image),
        make_task_change(3, 120, "{"),
        make_task_change(4, 130, done_image),
    ]
    records += [
        make_task_change(5, 125, None, op="delete"),
        make_task_change(6, 140, {}),
        records[0],
    ]
    records += [
        make_task_change(7, None, new_image, 2),
        make_task_change(8, 150, done_image, 2),
    ]
    assert_rows_equal(
        query("status_transitions", change_records=records),
        [
            ("new", "moved", "done", 2, 2, 1, 30.0, 30),
            ("done", "deleted", None, 1, 1, 1, 0.0, 0),
            ("done", "open", None, 1, 1, 0, None, None),
            (None, "open", None, 1, 1, 0, None, None),
        ],
    )
