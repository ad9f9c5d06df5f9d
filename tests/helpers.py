"""Test data builders and order-independent result assertions."""

import json
import threading
import time
from collections import Counter
from contextlib import contextmanager
from dataclasses import replace
from datetime import UTC, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from changeflow.plans.frames import as_schema
from changeflow.sources.change_records import get_valid_changes
from changeflow.sources.dataset import SCHEMAS
from changeflow.sources.logs import FolderLog
from changeflow.storage.paths import SharedFolder
from changeflow.streaming import runner

START = datetime(2024, 1, 1)


def time_at(minutes=0, **kwargs):
    """Return the naive UTC datetime at the given offset from the start of 2024."""
    return START + timedelta(minutes=minutes, **kwargs)


def to_epoch_seconds(timestamp):
    return int(timestamp.replace(tzinfo=UTC).timestamp())


def _to_arrow_table(schema, rows):
    column_names = as_schema(schema).names
    records = [dict(zip(column_names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(as_schema(schema)))


def make_df(spark, schema, rows):
    """Create a DataFrame from tuples; ``schema`` is a DDL string or a dataset table name."""
    schema = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def as_dicts(df):
    """Collect a DataFrame as dicts, converting timestamps to naive UTC datetimes."""
    return [
        {name: _normalize_value(value) for name, value in row.items()}
        for row in df.toArrow().to_pylist()
    ]


def _to_hashable(value):
    if isinstance(value, dict):
        return tuple(map(_to_hashable, value.values()))
    if isinstance(value, list | tuple):
        return tuple(map(_to_hashable, value))
    return round(value, 9) if isinstance(value, float) else value


def to_multiset(rows):
    """Convert tuple or dict rows to a multiset of tuples."""
    return Counter(map(_to_hashable, rows))


def assert_rows_equal(actual_df, expected_rows):
    actual = to_multiset(as_dicts(actual_df))
    expected = to_multiset(expected_rows)
    assert (
        actual == expected
    ), f"unexpected: {list(actual - expected)}, missing: {list(expected - actual)}"


def parse_json_lossless(text):
    """Parse a JSON object without losing numeric precision; return None for any other input."""
    try:
        value = json.loads(text, parse_float=Decimal)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def drop_null_fields(image):
    return {name: value for name, value in (image or {}).items() if value is not None}


def _image(value):
    return json.dumps(value) if isinstance(value, dict) else value


def make_change_record(
    seq,
    row_id=1,
    op="UPDATE",
    before=None,
    after=None,
    table="shop.items",
    ts=0,
    read=START,
):
    """Build a raw change record; row images may be dicts, strings or None."""
    return (seq, f"srv.{table}", row_id, op, ts, _image(before), _image(after), read)


def changes(spark, *records):
    return get_valid_changes(make_df(spark, "change_records", records))


def make_catalog(spark, positions):
    """Build a catalog DataFrame from a mapping of ``db.table`` to snapshot position."""
    rows = [(name, *name.split("."), 1, seq, START) for name, seq in positions.items()]
    return make_df(spark, "source_tables", rows)


def declared(spark, table="shop.items", **sql_types):
    rows = [
        (*table.split("."), name, i, dtype)
        for i, (name, dtype) in enumerate(sql_types.items(), 1)
    ]
    return make_df(spark, "source_columns", rows)


def snapshot(spark, *rows):
    """Build a snapshot DataFrame from ``(db.table, row_id, image)`` tuples."""
    rows = [(row_id, *table.split("."), _image(image)) for table, row_id, image in rows]
    return make_df(spark, "snapshot_rows", rows)


def make_envelope_line(
    line_id,
    pos,
    op="c",
    before=None,
    after=None,
    table="shop.users",
    arrived=START,
    **source,
):
    """Build a numbered input line containing a standard CDC envelope."""
    db_name, table_name = table.split(".")
    source = {
        "db": db_name,
        "table": table_name,
        "file": "log.1",
        "pos": pos,
        "row": 0,
        **source,
    }
    return (
        line_id,
        arrived,
        json.dumps({"before": before, "after": after, "source": source, "op": op}),
    )


def make_member_change(seq, op, before=(None, None), after=(None, None), changed=START):
    return (seq, op, *before, *after, changed, START)


def upsert(offset, key, value, partition=0, sent=START):
    """Build a topic record, JSON-encoding integer keys and dict values; others pass through."""
    key = json.dumps({"user_id": key}) if isinstance(key, int) else key
    return (offset, partition, "users", key, _image(value), sent)


class Inbox:
    """A test input directory, written one file at a time, and the ``FolderLog`` that reads it."""

    def __init__(self, spark, base_dir, table):
        self._folder = base_dir / table
        self._folder.mkdir()
        self.log = FolderLog(spark, str(self._folder), SCHEMAS[table])

    def deliver(self, *rows):
        filename = f"{len(list(self._folder.iterdir()))}.parquet"
        pq.write_table(
            _to_arrow_table(self.log.schema, rows), self._folder / f"_{filename}"
        )
        # File streams order files by modification time in milliseconds, so each must be unique.
        time.sleep(0.01)
        (self._folder / f"_{filename}").rename(self._folder / filename)


def crash_before_commit(monkeypatch):
    """Make streams fail once per batch, after processing it but before committing its offsets."""
    original_start = runner._start
    failed_batches = set()

    def start_with_failure(stream, options):
        def handle(df, batch_id):
            stream.handle(df, batch_id)
            if (stream.name, batch_id) not in failed_batches:
                failed_batches.add((stream.name, batch_id))
                raise RuntimeError("crash before commit")

        return original_start(replace(stream, handle=handle), options)

    monkeypatch.setattr(runner, "_start", start_with_failure)


def crash_after_each_write(monkeypatch, options):
    """Make streams fail after every table write; return options with a higher restart limit."""
    original_publish = SharedFolder.publish

    def publish_and_crash(folder, pending, name):
        original_publish(folder, pending, name)
        if (
            name.startswith("batch")
            and threading.current_thread() is not threading.main_thread()
        ):
            raise RuntimeError(f"crash after writing {folder.path(name)}")

    monkeypatch.setattr(SharedFolder, "publish", publish_and_crash)
    return replace(options, max_restarts=20)


@contextmanager
def running(spark, job):
    """Run a job in a background thread; on exit, stop its queries and assert that it terminates."""
    thread = threading.Thread(target=job, daemon=True)
    thread.start()
    try:
        yield
    finally:
        queries = spark.streams.active
        for query in queries:
            query.processAllAvailable()
        for query in queries:
            query.stop()
        thread.join(60)
    assert not thread.is_alive()


def wait_until(condition, timeout_seconds=180):
    deadline = time.monotonic() + timeout_seconds
    while not condition():
        assert time.monotonic() < deadline, "timed out"
        time.sleep(0.2)


def count_rows_read(spark, action, log_dir):
    """Count the rows that ``action`` reads from files, using a Spark event log in ``log_dir``."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    log_dir.mkdir()
    spark_conf = jvm.SparkConf(False).set("spark.eventLog.compress", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "action",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        spark_conf,
    )
    listener.start()
    context.listenerBus().waitUntilEmpty(60_000)
    context.listenerBus().addToEventLogQueue(listener)
    try:
        action()
        context.listenerBus().waitUntilEmpty(60_000)
    finally:
        context.removeSparkListener(listener)
        listener.stop()
    lines = [
        line
        for log in log_dir.rglob("events_*")
        for line in log.read_bytes().splitlines()
    ]
    tasks = [
        json.loads(line) for line in lines if b'"Event":"SparkListenerTaskEnd"' in line
    ]
    task_metrics = [task["Task Metrics"] for task in tasks if "Task Metrics" in task]
    return sum(metrics["Input Metrics"]["Records Read"] for metrics in task_metrics)
