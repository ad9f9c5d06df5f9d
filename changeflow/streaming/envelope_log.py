"""Consume a text log of standard envelopes, processing each change exactly once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from changeflow.operators.startup import get_log_end_position
from changeflow.plans.frames import cached
from changeflow.sources.envelope_lines import (
    POSITION_COLUMNS,
    POSITION_SCHEMA,
    deduplicate_by_position,
    parse_lines,
    get_rejected_lines,
    get_valid_lines,
)
from changeflow.sources.logs import Log
from changeflow.streaming.ledger import DedupStore
from changeflow.streaming.runner import BatchHandler, JobOptions, Stream, run_streams

EnvelopeTransform = Callable[[DataFrame], DataFrame]


def build_envelope_stream(
    log: Log, transform: EnvelopeTransform, handler: BatchHandler, options: JobOptions
) -> Stream:
    """Build a stream that quarantines invalid lines and handles the first line per position.

    ``transform`` reduces the parsed lines to what the handler needs before the deduplication
    shuffle. It must preserve ``line_id`` and the position columns.
    """
    quarantine = options.quarantine_folder(log.spark)
    dedup_handler = _open_dedup_store(log.spark, options).only_new(handler)

    def process_batch(batch_df: DataFrame, batch: int) -> None:
        with cached(parse_lines(batch_df)) as parsed_df:
            quarantine.append(get_rejected_lines(parsed_df), batch)
            dedup_handler(
                deduplicate_by_position(transform(get_valid_lines(parsed_df))), batch
            )

    return Stream.of("lines", log, process_batch)


def consume_envelopes(
    log: Log, transform: EnvelopeTransform, handler: BatchHandler, options: JobOptions
) -> None:
    run_streams(options, build_envelope_stream(log, transform, handler, options))


def get_last_processed_position(
    spark: SparkSession, options: JobOptions
) -> list | None:
    """Return the highest log position processed by this checkpoint's stream, if any."""
    return get_log_end_position(
        _open_dedup_store(spark, options).read(), POSITION_COLUMNS
    )


def _open_dedup_store(spark: SparkSession, options: JobOptions) -> DedupStore:
    return DedupStore(spark, options.state_path("handled"), POSITION_SCHEMA)
