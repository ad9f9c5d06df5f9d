"""CDC jobs that snapshot a list of tables, stream their changes, and publish or count them.

Every job resumes from its checkpoint without repeating the snapshot or losing or duplicating
changes, and can be restarted with additional tables.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame

from changeflow.functions.temporal_text import DEFAULT_ZONE, TemporalFormat
from changeflow.operators.envelopes import flat_envelope
from changeflow.operators.windows import (
    TEN_MINUTES,
    WINDOW_KEY,
    WINDOW_SCHEMA,
    count_by_window,
    format_window_label,
)
from changeflow.sinks.topics import Topic, to_unkeyed_records
from changeflow.sources.change_records import ROW_KEY_SCHEMA
from changeflow.sources.databases import CaptureSource
from changeflow.storage.tables import BatchFolder, RunningTotals
from changeflow.streaming.mixed_log import consume_table_changes
from changeflow.streaming.runner import JobOptions


def capture_to_folder(
    source: CaptureSource,
    tables: Sequence[str],
    output: str,
    options: JobOptions,
    temporal_format: TemporalFormat = TemporalFormat(),
) -> BatchFolder:
    """Write each snapshot row and change as a flat ``envelope``, with its row key and ``seq``."""
    folder = BatchFolder(
        source.spark, output, f"{ROW_KEY_SCHEMA}, seq BIGINT, envelope STRING"
    )

    def write_batch(changes: DataFrame, batch_id: int) -> None:
        folder.append(flat_envelope(changes, source.columns, temporal_format), batch_id)
        options.echo(
            lambda echo_batch_id: folder.written_by(echo_batch_id).select("envelope"),
            batch_id,
        )

    consume_table_changes(source, tables, write_batch, options)
    return folder


def capture_to_topic(
    source: CaptureSource,
    tables: Sequence[str],
    topic: Topic,
    options: JobOptions,
    temporal_format: TemporalFormat = TemporalFormat(),
) -> None:
    """Publish each snapshot row and change as an unkeyed flat envelope, at least once."""

    def publish_batch(changes: DataFrame, batch_id: int) -> None:
        envelopes = flat_envelope(changes, source.columns, temporal_format)
        topic.publish(to_unkeyed_records(envelopes, "envelope"), batch_id, keyed=False)
        options.echo(lambda _batch_id: envelopes.select("envelope"), batch_id)

    consume_table_changes(source, tables, publish_batch, options)


def capture_window_counts(
    source: CaptureSource,
    tables: Sequence[str],
    output: str,
    options: JobOptions,
    window_duration: timedelta = TEN_MINUTES,
    slide_duration: timedelta | None = None,
    time_zone: str = DEFAULT_ZONE,
) -> RunningTotals:
    """Maintain a running count ``n`` of changes per table name and ``read_at`` window.

    Late data is always counted. ``time_zone`` applies to the window labels printed to the console.
    """
    counts = RunningTotals(
        source.spark, output, f"{WINDOW_SCHEMA}, n BIGINT", WINDOW_KEY
    )

    def get_labelled_counts(batch_id: int) -> DataFrame:
        label = format_window_label(zone=time_zone).alias("label")
        return counts.written_by(batch_id).select(label, "table_name", "n")

    def update_counts(changes: DataFrame, batch_id: int) -> None:
        counts.add(
            count_by_window(changes, "read_at", window_duration, slide_duration),
            batch_id,
        )
        options.echo(get_labelled_counts, batch_id)

    consume_table_changes(source, tables, update_counts, options)
    return counts
