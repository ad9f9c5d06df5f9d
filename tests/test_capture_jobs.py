import json
from dataclasses import replace
from datetime import date, timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from changeflow.functions.temporal_text import TemporalFormat
from changeflow.jobs.archive import archive_records, read_archive
from changeflow.jobs.capture import (
    capture_to_folder,
    capture_to_topic,
    capture_window_counts,
)
from changeflow.jobs.database_capture import CapturedTables, capture_databases
from changeflow.jobs.relay import relay_lines, relay_records
from changeflow.operators.filters import Subscription
from changeflow.sinks.topics import FolderTopic
from changeflow.sources.catalog import TableKeys, snapshot_positions
from changeflow.sources.databases import CaptureSource
from changeflow.streaming import runner
from changeflow.streaming.runner import JobOptions, Stream, run_streams
from tests.helpers import (
    Inbox,
    assert_rows_equal,
    time_at,
    make_catalog,
    crash_after_each_write,
    declared,
    make_df,
    make_envelope_line,
    make_change_record,
    running,
    snapshot,
    wait_until,
)

ITEMS, CARTS = "shop.items", "shop.carts"


@pytest.fixture
def inbox(spark, tmp_path):
    return Inbox(spark, tmp_path, "change_records")


@pytest.fixture
def source(spark, inbox):
    snapshot_df = snapshot(
        spark, (ITEMS, 1, {"id": 1}), (ITEMS, 2, {"id": 2}), (CARTS, 1, {"id": 1})
    )
    return CaptureSource.stored(
        make_catalog(spark, {ITEMS: 10, CARTS: 20}),
        declared(spark, opens="TIME"),
        snapshot_df,
        inbox.log,
    )


def test_capture_is_exactly_once_across_crashes(
    spark, inbox, source, tmp_path, options, monkeypatch
):
    options = crash_after_each_write(monkeypatch, options)
    first_batch = [
        make_change_record(10),
        make_change_record(20),
        make_change_record(20),
        make_change_record(21, table="other.items"),
        make_change_record(22, row_id=None),
    ]
    for batch in (
        first_batch,
        [
            make_change_record(20),
            make_change_record(11),
            make_change_record(23, table=CARTS),
        ],
    ):
        inbox.deliver(*batch)
        output = capture_to_folder(
            source, [ITEMS, CARTS], str(tmp_path / "out"), options
        )
    assert_rows_equal(
        output.read().select("table_name", "seq"),
        [
            ("items", 10),
            ("items", 10),
            ("carts", 20),
            ("items", 20),
            ("items", 11),
            ("carts", 23),
        ],
    )
    assert_rows_equal(options.quarantine_folder(spark).read().select("seq"), [(22,)])


def test_added_tables_are_snapshotted_and_backfilled(
    spark, inbox, source, tmp_path, options
):
    def run_capture(source, tables):
        return capture_to_folder(source, tables, str(tmp_path / "out"), options)

    inbox.deliver(
        make_change_record(30),
        make_change_record(31, table=CARTS),
        make_change_record(19, table=CARTS),
    )
    assert_rows_equal(
        run_capture(source, [ITEMS]).read().select("seq"), [(10,), (10,), (30,)]
    )

    # The catalog position has advanced, but shop.items keeps its original snapshot position.
    updated_catalog_df = make_catalog(spark, {ITEMS: 99, CARTS: 20})
    updated_source = replace(
        source, positions=partial(snapshot_positions, updated_catalog_df)
    )
    inbox.deliver(make_change_record(12), make_change_record(32, table=CARTS))
    output = run_capture(updated_source, [ITEMS, CARTS])
    assert_rows_equal(
        output.read().select("seq"), [(10,), (10,), (30,), (12,), (20,), (31,), (32,)]
    )

    batches = output.batches()
    assert run_capture(updated_source, [CARTS, ITEMS]).batches() == batches


def test_re_added_table_is_backfilled_without_new_snapshot(
    inbox, source, tmp_path, options
):
    for seq, tables in ((30, [ITEMS, CARTS]), (31, [CARTS]), (32, [ITEMS, CARTS])):
        inbox.deliver(make_change_record(seq, read=time_at(7)))
        counts = capture_window_counts(
            source,
            tables,
            str(tmp_path / "out"),
            options,
            timedelta(minutes=10),
            timedelta(minutes=5),
        )
    item_counts_df = (
        counts.read().filter("table_name = 'items'").select("window_start", "n")
    )
    assert_rows_equal(
        item_counts_df, [(time_at(-5), 2), (time_at(0), 5), (time_at(5), 3)]
    )


def test_capture_writes_unkeyed_envelopes_to_topic_and_console(
    spark, inbox, source, tmp_path, options, printed
):
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    inbox.deliver(make_change_record(11, op="INSERT", after={"opens": 1_500_000}, ts=5))
    capture_to_topic(source, [ITEMS], topic, replace(options, console=True))
    message = topic.read().filter("seq = 11").first()
    assert message.msg_key is None
    assert json.loads(message.msg_value) == {
        "database": "shop",
        "table": "items",
        "before": {},
        "after": {"opens": "00:00:01.5"},
        "op": "c",
        "ts": 5,
    }
    assert message.msg_value in printed()


def test_strict_capture_fails_on_out_of_range_time(inbox, source, tmp_path, options):
    inbox.deliver(make_change_record(11, after={"opens": -1}))
    with pytest.raises(StreamingQueryException, match="TIME outside one day"):
        capture_to_folder(
            source,
            [ITEMS],
            str(tmp_path / "out"),
            replace(options, max_restarts=0),
            TemporalFormat(strict=True),
        )


def test_capture_rejects_unknown_table(source, tmp_path, options):
    with pytest.raises(ValueError, match="not in the catalog: shop.Items"):
        capture_to_folder(source, ["shop.Items"], str(tmp_path / "out"), options)


def test_relay_outputs_are_consistent_after_crashes_and_duplicates(
    inbox, tmp_path, options, monkeypatch
):
    options = crash_after_each_write(monkeypatch, options)
    for batch in (
        [make_change_record(5), make_change_record(5), make_change_record(6)],
        [make_change_record(5), make_change_record(1)],
    ):
        inbox.deliver(*batch)
        output, counts = relay_records(
            inbox.log, str(tmp_path / "out"), str(tmp_path / "n"), options
        )
    assert_rows_equal(output.read().select("seq"), [(1,), (5,), (6,)])
    assert_rows_equal(counts.read(), [("shop", "items", 3)])


def test_relay_ignores_invalid_lines_when_deduplicating_by_position(
    spark, tmp_path, options
):
    line_inbox = Inbox(spark, tmp_path, "envelope_lines")
    first_batch = [
        make_envelope_line(1, 50, op="x", after={}),
        make_envelope_line(2, 60, after={"id": 1}),
    ]
    for batch in (
        first_batch,
        [
            make_envelope_line(3, 60, after={"id": 2}),
            make_envelope_line(4, 50, after={"id": 1}),
        ],
    ):
        line_inbox.deliver(*batch)
        output = relay_lines(line_inbox.log, str(tmp_path / "out"), options)
    assert_rows_equal(output.read().select("line_id", "log_pos"), [(2, 60), (4, 50)])


def test_failing_job_restarts_twice_with_five_second_delay(
    inbox, tmp_path, monkeypatch
):
    events = []
    monkeypatch.setattr(runner, "sleep", events.append)

    def fail_batch(batch_df, batch):
        events.append("attempt")
        raise RuntimeError("broken sink")

    inbox.deliver(make_change_record(1))
    with pytest.raises(StreamingQueryException, match="broken sink"):
        run_streams(
            JobOptions(str(tmp_path / "checkpoint"), drain=True),
            Stream("log", inbox.log.stream(), fail_batch),
        )
    assert events == ["attempt", 5, "attempt", 5, "attempt"]


def test_job_processes_new_records_until_stopped(spark, inbox, options):
    processed_seqs = []
    stream = Stream(
        "log",
        inbox.log.stream(),
        lambda batch_df, batch: processed_seqs.append(batch_df.first().seq),
    )
    with running(spark, lambda: run_streams(replace(options, drain=False), stream)):
        inbox.deliver(make_change_record(1))
        wait_until(lambda: processed_seqs == [1])
        inbox.deliver(make_change_record(2))
        wait_until(lambda: processed_seqs == [1, 2])


def test_archive_deduplicates_overlapping_and_repeated_loads(spark, tmp_path):
    first_batch = [
        make_change_record(1, ts=0),
        make_change_record(1, ts=0),
        make_change_record(2, ts=None),
        make_change_record(3, op=None),
    ]
    second_batch = [
        make_change_record(2, ts=None),
        make_change_record(4, ts=-1),
        make_change_record(5, ts=0, table="Shop.007"),
    ]
    for batch in (first_batch, second_batch, second_batch, []):
        archive_records(make_df(spark, "change_records", batch), str(tmp_path))
    assert_rows_equal(
        read_archive(spark, str(tmp_path)).select(
            "seq", "db_name", "table_name", "change_day"
        ),
        [
            (1, "shop", "items", date(1970, 1, 1)),
            (2, "shop", "items", date(2024, 1, 1)),
            (4, "shop", "items", date(1969, 12, 31)),
            (5, "Shop", "007", date(1970, 1, 1)),
        ],
    )


def test_backfill_respects_max_batch_bytes(inbox, source, tmp_path, options):
    for seq in (31, 32, 33):
        inbox.deliver(make_change_record(seq, table=CARTS))
    capture_to_folder(source, [ITEMS], str(tmp_path / "out"), options)
    rate_limited_source = replace(source, log=replace(inbox.log, max_batch_bytes=1))
    output = capture_to_folder(
        rate_limited_source, [ITEMS, CARTS], str(tmp_path / "out"), options
    )
    assert_rows_equal(
        output.read().filter("seq > 30").groupBy("batch").count().drop("batch"),
        [(1,)] * 3,
    )


def test_database_capture_handles_single_composite_and_missing_keys(
    spark, tmp_path, options, monkeypatch, printed
):
    options = replace(crash_after_each_write(monkeypatch, options), console=True)
    column_types = dict(
        d="date",
        t="TIME",
        ms="DATETIME",
        us="DATETIME(6)",
        z="TIMESTAMP",
        odd="TIMESTAMP",
    )
    keys = TableKeys(
        {"shop.users": ["mail"], "shop.lines": ["order", "no"]}, default=[]
    )
    tables = CapturedTables(
        Subscription(["shop"]), keys, {"shop[.]notes": column_types}
    )
    raw_values = dict(
        d=1,
        t=1500,
        ms=1500,
        us=1500,
        z="1970-01-01T01:00:00.50+01:00",
        odd="1970-01-01",
    )
    first_batch = [
        make_envelope_line(1, 1, after={"mail": "a@b"}),
        make_envelope_line(2, 2, "d", before={"no": 1.5}, table="shop.lines"),
    ]
    second_batch = [
        make_envelope_line(3, 1, after={"mail": "resend"}),
        make_envelope_line(4, 3, after={"mail": "a@b"}, file=""),
        make_envelope_line(5, 4, after=raw_values, table="shop.notes"),
        make_envelope_line(6, 5, after={}, table="other.users"),
    ]
    line_inbox = Inbox(spark, tmp_path, "envelope_lines")
    topic = FolderTopic(spark, f"{tmp_path}/topic")
    for batch in (first_batch, second_batch):
        line_inbox.deliver(*batch)
        output = capture_databases(
            line_inbox.log, tables, topic, str(tmp_path / "out"), options
        )
    assert_rows_equal(
        output.read().select("line_id", "row_key"),
        [(1, ["a@b"]), (2, [None, "1.5"]), (4, ["a@b"]), (5, [])],
    )
    assert_rows_equal(topic.read().select("msg_value"), [(text,) for text in printed()])
    assert json.loads(topic.read().filter("seq = 5").first().msg_value)["after"] == {
        "d": "1970-01-02",
        "t": "00:00:00.0015",
        "ms": "1970-01-01 00:00:01.5",
        "us": "1970-01-01 00:00:00.0015",
        "z": "1970-01-01 08:00:00.5",
        "odd": "1970-01-01",
    }
