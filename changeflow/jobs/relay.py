"""Deduplicate an at-least-once log into a folder that contains each change exactly once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from changeflow.plans.frames import as_schema
from changeflow.sources.catalog import TABLE_KEY, TABLE_SCHEMA
from changeflow.sources.change_records import (
    RECORD_SCHEMA,
    get_valid_changes,
    get_invalid_records,
)
from changeflow.sources.envelope_lines import POSITION_SCHEMA
from changeflow.sources.logs import Log
from changeflow.storage.tables import BatchFolder, RunningTotals
from changeflow.streaming.envelope_log import consume_envelopes
from changeflow.streaming.ledger import with_seq_deduplication
from changeflow.streaming.runner import JobOptions, Stream, run_streams


def relay_lines(lines: Log, output: str, options: JobOptions) -> BatchFolder:
    """Write the first valid line per log position verbatim, dropping duplicates however late."""
    schema = as_schema(f"{POSITION_SCHEMA}, line_id BIGINT, op STRING, payload STRING")
    folder = BatchFolder(lines.spark, output, schema)

    def write_batch(deduplicated_lines: DataFrame, batch_id: int) -> None:
        folder.append(deduplicated_lines, batch_id)
        options.echo(folder.written_by, batch_id)

    consume_envelopes(
        lines,
        lambda valid_lines: valid_lines.select(*schema.names),
        write_batch,
        options,
    )
    return folder


def relay_records(
    records: Log,
    changes_output: str,
    counts_output: str,
    options: JobOptions,
    after_write: Callable[[int], None] | None = None,
) -> tuple[BatchFolder, RunningTotals]:
    """Write valid records to a folder and maintain their running count ``n`` per source table.

    The two outputs are consistent after crash recovery. ``after_write`` is called with each batch
    ID after both writes and before the position is checkpointed, for example to notify a consumer.
    """
    spark = records.spark
    folder = BatchFolder(spark, changes_output, f"{TABLE_SCHEMA}, {RECORD_SCHEMA}")
    counts = RunningTotals(spark, counts_output, f"{TABLE_SCHEMA}, n BIGINT", TABLE_KEY)
    quarantine = options.quarantine_folder(spark)

    def write_batch(changes: DataFrame, batch_id: int) -> None:
        folder.append(changes, batch_id)
        counts.add(changes.selectExpr(*TABLE_KEY, "1 AS n"), batch_id)
        options.echo(counts.written_by, batch_id)
        if after_write:
            after_write(batch_id)

    write_deduplicated = with_seq_deduplication(spark, options, write_batch)

    def process_batch(raw_records: DataFrame, batch_id: int) -> None:
        quarantine.append(get_invalid_records(raw_records), batch_id)
        write_deduplicated(get_valid_changes(raw_records), batch_id)

    run_streams(options, Stream.of("log", records, process_batch))
    return folder, counts
