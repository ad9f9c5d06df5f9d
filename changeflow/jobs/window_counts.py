"""Windowed per-table counts of flat messages by event time, processing time and arrival time."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, unix_micros
from pyspark.sql.types import TimestampType

from changeflow.functions.clock import instant_from_seconds, timedelta_to_micros
from changeflow.operators.windows import (
    TEN_MINUTES,
    WINDOW_KEY,
    WINDOW_SCHEMA,
    with_processing_time,
    time_window,
    count_by_window,
    with_window_bounds,
)
from changeflow.plans.frames import cached
from changeflow.sources.flat_messages import parse_flat_messages
from changeflow.sources.logs import Log
from changeflow.storage.tables import BatchFolder, KeyedTable
from changeflow.streaming.arrival_clock import ArrivalClock
from changeflow.streaming.runner import JobOptions, Stream, run_streams


def count_by_message_time(
    messages: Log,
    output: str,
    options: JobOptions,
    size: timedelta = TEN_MINUTES,
    slide: timedelta | None = None,
    time_field: str = "ts",
) -> KeyedTable:
    """Upsert the count ``n`` per table and ``time_field`` window, including late messages.

    ``time_field`` is ``ts`` or a timestamp column of the log. There is no watermark, so state grows
    without bound; ``count_closed_windows`` bounds it by routing late messages to a separate output.
    """
    parsed_df = parse_flat_messages(messages.stream())
    events_df = parsed_df.select(
        "table_name", _event_time_column(parsed_df, time_field).alias("time")
    )
    return _upsert_counts(
        count_by_window(events_df, "time", size, slide), output, options
    )


def count_by_processing_time(
    messages: Log,
    output: str,
    options: JobOptions,
    size: timedelta = TEN_MINUTES,
    slide: timedelta | None = None,
    clock_slack: timedelta = timedelta(hours=1),
) -> KeyedTable:
    """Upsert the count ``n`` per table and processing-time window.

    Messages cannot be late in processing time, so a window's state is evicted ``clock_slack`` after
    it ends. The delay tolerates a restart on a machine whose clock is behind.
    """
    counts_df = (
        with_processing_time(parse_flat_messages(messages.stream()))
        .withWatermark("proc_time", f"{timedelta_to_micros(clock_slack)} microseconds")
        .groupBy(time_window("proc_time", size, slide), "table_name")
        .agg(
            count("*").alias("n"),
            F.min("proc_time").alias("first_proc_time"),
            F.max("proc_time").alias("last_proc_time"),
        )
    )
    return _upsert_counts(with_window_bounds(counts_df), output, options)


def _event_time_column(df: DataFrame, name: str) -> Column:
    is_timestamp = isinstance(df.schema[name].dataType, TimestampType)
    return col(name) if is_timestamp else instant_from_seconds(name)


def _upsert_counts(
    counts_df: DataFrame, output: str, options: JobOptions
) -> KeyedTable:
    table = KeyedTable(counts_df.sparkSession, output, counts_df.schema, WINDOW_KEY)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has(batch_id):
            # Spark saves a batch's aggregation state only if the batch is evaluated.
            batch_df.write.format("noop").mode("append").save()
        table.upsert(batch_df, batch_id)
        options.echo(table.written_by, batch_id)

    run_streams(
        options, Stream("counts", counts_df, upsert_batch, output_mode="update")
    )
    return table


def count_closed_windows(
    messages: Log,
    output: str,
    late_output: str,
    options: JobOptions,
    size: timedelta = TEN_MINUTES,
    wait: timedelta = TEN_MINUTES,
) -> tuple[BatchFolder, BatchFolder]:
    """Append each window's final count ``n`` once, and write late messages to ``late_output``.

    Windows are assigned by ``ts`` and close ``wait`` after they end, measured by ``arrived_at``. A
    watermark would track ``ts`` instead, letting one future-dated message close every window, and
    would silently drop late messages. Only open windows are kept as state between batches, and a
    run deletes its own state snapshots once they are no longer needed for replay.
    """
    spark = messages.spark
    stream_df = messages.stream()
    closed_windows = BatchFolder(spark, output, f"{WINDOW_SCHEMA}, n BIGINT")
    open_windows = BatchFolder(
        spark, options.state_path("open"), f"{WINDOW_SCHEMA}, n BIGINT"
    )
    late_messages = BatchFolder(
        spark, late_output, f"{WINDOW_SCHEMA}, {stream_df.schema.toDDL()}"
    )
    closes_at = unix_micros("window_end") + timedelta_to_micros(wait)
    arrival_clock = ArrivalClock(spark, options)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        arrival_clock.advance(batch_df, batch_id)
        arrival_time = greatest(
            unix_micros("arrived_at"), lit(arrival_clock.after(batch_id - 1))
        )
        now = arrival_clock.after(batch_id)

        window = time_window(instant_from_seconds("ts"), size)
        windowed_df = with_window_bounds(
            parse_flat_messages(batch_df).select(
                *batch_df.columns, "table_name", window
            )
        )
        with cached(windowed_df):
            late_messages.append(
                windowed_df.filter(arrival_time >= closes_at), batch_id
            )
            partial_counts_df = windowed_df.filter(arrival_time < closes_at).selectExpr(
                *WINDOW_KEY, "1L AS n"
            )
            if batch_id:
                partial_counts_df = partial_counts_df.unionByName(
                    open_windows.written_by(batch_id - 1)
                )
            with cached(
                partial_counts_df.groupBy(*WINDOW_KEY).agg(F.sum("n").alias("n"))
            ) as counts_df:
                closed_windows.append(counts_df.filter(closes_at <= now), batch_id)
                open_windows.append(counts_df.filter(closes_at > now), batch_id)
        open_windows.discard(batch_id - 2)
        options.echo(closed_windows.written_by, batch_id)

    run_streams(options, Stream("messages", stream_df, process_batch))
    return closed_windows, late_messages
