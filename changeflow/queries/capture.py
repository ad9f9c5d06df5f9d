"""CDC queries for the multi-table log: startup, routing, filtering, capture jobs and archiving."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnull,
    when,
)

from changeflow.functions.json_values import (
    field_count,
    number_at,
    text_at,
    parse_json_objects,
)
from changeflow.jobs.archive import PARTITION_COLUMNS, archive_records, read_archive
from changeflow.jobs.capture import (
    capture_to_folder,
    capture_to_topic,
    capture_window_counts,
)
from changeflow.jobs.relay import relay_records
from changeflow.operators import envelopes, startup
from changeflow.operators.filters import Subscription, fan_out_to_subscriptions
from changeflow.operators.temporals import normalize_temporals
from changeflow.operators.validation import validate_records
from changeflow.operators.windows import format_window_label
from changeflow.plans.lookup import broadcast_if_small
from changeflow.queries.inputs import RecordedDataset
from changeflow.sinks.topics import FolderTopic
from changeflow.sources.catalog import (
    TABLE_KEY,
    collect_declared_types,
    is_table,
    collect_table_names,
)
from changeflow.sources.change_records import ROW_KEY
from changeflow.sources.flat_messages import parse_flat_messages
from changeflow.sources.replay import Replay
from changeflow.storage.workspace import write_table

TABLES_ADDED_AT = datetime(2024, 11, 4, 2, tzinfo=UTC)
FIRST_ARCHIVE_LOAD_UNTIL = datetime(2024, 11, 4, tzinfo=UTC)
SECOND_ARCHIVE_LOAD_FROM = datetime(2024, 11, 3, tzinfo=UTC)
SUBSCRIPTIONS = {
    "all_plan": Subscription(["plan"]),
    "tasks": Subscription(["plan.*", "audit"], [".*[.]tasks"]),
    "picked": Subscription(["plan"], ["plan[.]t.*", "plan[.]tasks", "audit[.]tasks"]),
}


def _get_tables_for_run(data: RecordedDataset, run_no: int) -> list[str]:
    return collect_table_names(
        data["source_tables"].filter(col("capture_run").between(1, run_no))
    )


def capture_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture the first run's tables as flat envelopes, with dates and times as strings."""
    data = RecordedDataset(spark, data_dir)
    replay = data.replay("change_records", "read_at")
    source = data.capture_source(replay.log)
    tables = _get_tables_for_run(data, 1)
    for _ in replay.deliveries():
        output = capture_to_folder(
            source, tables, data.path("envelopes"), data.job_options()
        )
    return parse_flat_messages(output.read(), "envelope").select(
        *TABLE_KEY,
        "seq",
        "row_id",
        "op",
        "ts",
        field_count("after").alias("n_after"),
        text_at("after", "$.updated_at").alias("updated_at"),
        "envelope",
    )


def capture_to_topic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture the first run's tables to an unkeyed topic and summarise it by table and operation."""
    data = RecordedDataset(spark, data_dir)
    replay = data.replay("change_records", "read_at")
    source = data.capture_source(replay.log)
    tables = _get_tables_for_run(data, 1)
    topic = FolderTopic(spark, data.path("topic"))
    for _ in replay.deliveries():
        capture_to_topic(source, tables, topic, data.job_options())
    return (
        parse_flat_messages(topic.read(), "msg_value")
        .groupBy(*TABLE_KEY, "op")
        .agg(
            count("*").alias("n_messages"),
            count_if(field_count("before") == 0).alias("n_no_before"),
            count_if(field_count("after") == 0).alias("n_no_after"),
            count_if(isnull("ts")).alias("n_no_ts"),
            F.min("ts").alias("min_ts"),
            F.max("ts").alias("max_ts"),
        )
    )


def capture_window_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture the first run's tables and count their changes per labelled ten-minute window."""
    data = RecordedDataset(spark, data_dir)
    replay = data.replay("change_records", "read_at")
    source = data.capture_source(replay.log)
    tables = _get_tables_for_run(data, 1)
    for _ in replay.deliveries():
        counts = capture_window_counts(
            source, tables, data.path("counts"), data.job_options()
        )
    return counts.read().select(
        "window_start",
        "table_name",
        format_window_label().alias("label"),
        col("n").alias("n_changes"),
    )


def capture_add_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restart the capture job with additional tables and count output records per run and table.

    A third run has no new input; any records it wrote would appear in the second run's counts.
    """
    data = RecordedDataset(spark, data_dir)
    replay = Replay.split_at(
        data["change_records"], data.path("log"), "read_at", TABLES_ADDED_AT
    )
    source = data.capture_source(replay.log)
    last_batch_ids = []
    for delivery_index in replay.deliveries():
        tables = _get_tables_for_run(data, delivery_index + 1)
        output = capture_to_folder(
            source, tables, data.path("envelopes"), data.job_options()
        )
        last_batch_ids.append(output.batches()[-1])
    output = capture_to_folder(
        source, tables, data.path("envelopes"), data.job_options()
    )

    catalog = data["source_tables"].filter("capture_run IN (1, 2)")
    run_no = when(col("batch") <= last_batch_ids[0], 1).otherwise(2).alias("run_no")
    output_stats = (
        output.read()
        .join(broadcast_if_small(catalog), TABLE_KEY)
        .groupBy(run_no, *TABLE_KEY)
        .agg(
            expr("count_if(seq = snapshot_seq) AS n_snapshot"),
            expr("count_if(seq <> snapshot_seq) AS n_changes"),
            expr("min(nullif(seq, snapshot_seq)) AS min_seq"),
            expr("max(nullif(seq, snapshot_seq)) AS max_seq"),
        )
    )
    tables_per_run = catalog.selectExpr(
        "explode(sequence(capture_run, 2)) AS run_no", *TABLE_KEY
    )
    return tables_per_run.join(output_stats, ["run_no", *TABLE_KEY], "left").fillna(
        0, ["n_snapshot", "n_changes"]
    )


def checkpoint_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relay and count the log across a failure and a restart, then compare output with counts.

    The failure is injected after the second batch is written but before its offset is committed.
    """
    data = RecordedDataset(spark, data_dir)
    replay = data.replay("change_records", "read_at", n_deliveries=3)
    batch_ids_to_fail = {1}

    def fail_once(batch_id: int) -> None:
        if batch_id in batch_ids_to_fail:
            batch_ids_to_fail.remove(batch_id)
            raise RuntimeError(
                f"recovery drill: planned failure after writing batch {batch_id}"
            )

    for _ in replay.deliveries():
        output, counts = relay_records(
            replay.log,
            data.path("changes"),
            data.path("counts"),
            data.job_options(),
            fail_once,
        )
    output_stats = (
        output.read()
        .groupBy(*TABLE_KEY)
        .agg(
            count("*").alias("n_written"),
            count_distinct("seq").alias("n_distinct"),
            F.min("seq").alias("min_seq"),
            F.max("seq").alias("max_seq"),
        )
    )
    return output_stats.join(counts.read(), TABLE_KEY, "full").selectExpr(
        *TABLE_KEY, "n_written", "n_distinct", "n AS n_counted", "min_seq", "max_seq"
    )


def startup_initial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshot rows and deduplicated later changes for the first run's tables."""
    data = RecordedDataset(spark, data_dir)
    tables = data["source_tables"].filter("capture_run = 1")
    changes = startup.startup_initial(
        data["snapshot_rows"], data.distinct_changes(), tables
    )
    return changes.select(*ROW_KEY, "seq", "op", "before_image", "after_image")


def new_table_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the backfill records for tables added in the second capture run."""
    data = RecordedDataset(spark, data_dir)
    tables = data.captured_tables()
    backfill = startup.new_table_backfill(
        tables.filter("capture_run = 1"),
        tables,
        data["snapshot_rows"],
        data.distinct_changes(),
    )
    return backfill.select(*ROW_KEY, "seq", "op", "before_image", "after_image")


def flat_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the changes for all tables to flat envelopes, to backfill a consumer in bulk."""
    data = RecordedDataset(spark, data_dir)
    changes = data.changes().select(
        *ROW_KEY, "seq", "op", "ts_sec", "before_image", "after_image"
    )
    flat_envelopes = envelopes.flat_envelope(changes.distinct(), data["source_columns"])
    return flat_envelopes.select("seq", *ROW_KEY, "envelope")


def snapshot_typed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the bookings as snapshot changes, converted by declared type, and read them back."""
    data = RecordedDataset(spark, data_dir)
    table = "campus.bookings"
    sql_types = collect_declared_types(data["source_columns"].filter(is_table(table)))[
        table
    ]
    bookings = normalize_temporals(data["bookings"], sql_types)
    changes = startup.table_to_snapshot_changes(
        bookings, "booking_id", data.snapshot_position(table)
    )
    text_fields = (
        "booked_on",
        "due_days",
        "start_micros",
        "local_at",
        "created_at",
        "legacy_day",
    )
    return parse_json_objects(
        write_table(changes, data.path("snapshot")), image="after_image"
    ).select(
        col("row_id").alias("booking_id"),
        "op",
        "seq",
        field_count("image").alias("n_fields"),
        *[text_at("image", f"$.{name}").alias(name) for name in text_fields],
        number_at("image", "$.fee", "decimal(27,6)").alias("fee"),
        "after_image",
    )


def change_record_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route and validate each raw record, quarantining those whose status is not ``ok``."""
    data = RecordedDataset(spark, data_dir)
    validated = validate_records(data["change_records"], data["source_tables"])
    write_table(validated.filter("status <> 'ok'").distinct(), data.path("quarantine"))
    return validated.select("seq", *TABLE_KEY, "op", "status").distinct()


def capture_filter_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan out one scan of the log to three subscriptions, each with its own filter patterns."""
    changes = (
        RecordedDataset(spark, data_dir).changes().select("seq", *ROW_KEY).distinct()
    )
    return fan_out_to_subscriptions(changes, SUBSCRIPTIONS).select(
        "subscription", "seq", *ROW_KEY
    )


def change_log_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the log in two overlapping loads and return statistics per table and day."""
    data = RecordedDataset(spark, data_dir)
    records = data["change_records"]
    archive_path = data.path("archive")
    archive_records(
        records.filter(col("read_at") < FIRST_ARCHIVE_LOAD_UNTIL), archive_path
    )
    archive_records(
        records.filter(col("read_at") >= SECOND_ARCHIVE_LOAD_FROM), archive_path
    )
    return (
        read_archive(spark, archive_path)
        .groupBy(*PARTITION_COLUMNS)
        .agg(
            count("*").alias("n_changes"),
            count_distinct("row_id").alias("n_rows"),
            F.min("seq").alias("min_seq"),
            F.max("seq").alias("max_seq"),
        )
    )
