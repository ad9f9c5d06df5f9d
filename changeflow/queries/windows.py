"""Batch and streaming queries that aggregate changes per table over time windows."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from changeflow.jobs.window_counts import (
    count_by_message_time,
    count_by_processing_time,
    count_closed_windows,
)
from changeflow.operators.windows import (
    HALF_OPEN_LABEL_FORMAT,
    TEN_MINUTES,
    count_by_window,
    collect_by_window,
    collect_by_window_in_parts,
    format_window_label,
)
from changeflow.queries.inputs import RecordedDataset
from changeflow.sources.change_records import ROW_KEY

FIVE_MINUTES = timedelta(minutes=5)
PART_SIZE = 20


def window_counts_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages per table in five-minute arrival-time windows sliding every five seconds."""
    messages = RecordedDataset(spark, data_dir).messages()
    counts = count_by_window(messages, "arrived_at", FIVE_MINUTES, timedelta(seconds=5))
    return counts.selectExpr(
        "window_start", "table_name", "window_end", "n AS n_messages"
    )


def window_counts_10ms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count changes per table name in ten-millisecond windows to reveal short bursts."""
    changes = (
        RecordedDataset(spark, data_dir)
        .changes()
        .select("seq", "table_name", "read_at")
        .distinct()
    )
    return count_by_window(changes, "read_at", timedelta(milliseconds=10)).select(
        "window_start",
        "table_name",
        format_window_label().alias("label"),
        col("n").alias("n_changes"),
    )


def window_collect_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each row's log positions and operations per ten-minute window, in log order."""
    changes = RecordedDataset(spark, data_dir).changes()
    return collect_by_window(
        changes, "read_at", TEN_MINUTES, ROW_KEY, ["seq", "op"]
    ).select(
        "window_start",
        *ROW_KEY,
        format_window_label(HALF_OPEN_LABEL_FORMAT).alias("label"),
        col("items.seq").alias("seqs"),
        col("items.op").alias("ops"),
    )


def window_collect_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each row's log positions and operations per UTC day in numbered, bounded chunks."""
    changes = RecordedDataset(spark, data_dir).changes()
    one_day = timedelta(days=1)
    parts = collect_by_window_in_parts(
        changes, "read_at", one_day, ROW_KEY, ["seq", "op"], PART_SIZE
    )
    return parts.selectExpr(
        "window_start", *ROW_KEY, "part", "items.seq AS seqs", "items.op AS ops"
    )


def stream_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running counts in ten-minute event-time windows sliding every five minutes."""
    data = RecordedDataset(spark, data_dir)
    replay = data.replay("flat_messages", "msg_id")
    for _ in replay.deliveries():
        counts = count_by_message_time(
            replay.log,
            data.path("counts"),
            data.job_options(),
            TEN_MINUTES,
            FIVE_MINUTES,
        )
    return counts.read().selectExpr(
        "window_start", "table_name", "window_end", "n AS n_messages"
    )


def stream_closed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final on-time count and late message count for each closed ten-minute window."""
    data = RecordedDataset(spark, data_dir)
    replay = data.replay("flat_messages", "arrived_at")
    for _ in replay.deliveries():
        final_counts, late_messages = count_closed_windows(
            replay.log, data.path("counts"), data.path("late"), data.job_options()
        )
    window_keys = ["window_start", "table_name"]
    late_counts = (
        late_messages.read().groupBy(*window_keys).agg(count("*").alias("n_late"))
    )
    on_time_counts = final_counts.read().selectExpr(*window_keys, "n AS n_on_time")
    return on_time_counts.join(late_counts, window_keys, "full").fillna(
        0, ["n_on_time", "n_late"]
    )


def stream_processing_time_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages in processing-time windows with console output, then aggregate per table."""
    data = RecordedDataset(spark, data_dir)
    replay = data.replay("flat_messages", "msg_id")
    options = replace(data.job_options(), console=True)
    for _ in replay.deliveries():
        counts = count_by_processing_time(replay.log, data.path("counts"), options)
    return (
        counts.read()
        .groupBy("table_name")
        .agg(
            F.sum("n").alias("n_messages"),
            count("*").alias("n_windows"),
            F.min("first_proc_time").alias("first_proc_time"),
            F.max("last_proc_time").alias("last_proc_time"),
        )
    )
