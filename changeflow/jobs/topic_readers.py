"""Streaming readers that materialize an upsert topic as a table or a changelog.

``order_by`` names the integer columns that order each key's records. Invalid records are
quarantined.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from changeflow.operators.changelog import KeyedSchema
from changeflow.operators.upserts import (
    OFFSET_ORDER,
    decode_upserts,
    split_stale_upserts,
    upserts_to_changelog,
)
from changeflow.operators.windows import with_processing_time
from changeflow.plans.frames import cached, union_all
from changeflow.sources.logs import Log
from changeflow.storage.tables import BatchFolder, KeyedTable, StateTable
from changeflow.streaming.runner import BatchHandler, JobOptions, Stream


class TopicReader(NamedTuple):
    """A stream and its output. The stream can run alone or alongside the topic's writer."""

    stream: Stream
    output: KeyedTable | BatchFolder


def build_table_reader(
    topic: Log,
    table: KeyedSchema,
    output: str,
    options: JobOptions,
    order_by: Sequence[str] = OFFSET_ORDER,
) -> TopicReader:
    """Build a reader that maintains the latest record per key, regardless of arrival order.

    Deleted keys are retained with ``is_tombstone`` set so that stale records cannot restore them.
    """
    output_table = KeyedTable(
        topic.spark, output, _build_output_schema(table, order_by), table.keys, order_by
    )

    def merge_batch(upserts: DataFrame, batch_id: int) -> None:
        output_table.upsert(upserts, batch_id)
        options.echo(output_table.touched_by, batch_id)

    return TopicReader(
        _build_stream(topic, table, order_by, merge_batch, options), output_table
    )


def build_changelog_reader(
    topic: Log,
    table: KeyedSchema,
    output: str,
    options: JobOptions,
    order_by: Sequence[str] = OFFSET_ORDER,
) -> TopicReader:
    """Build a reader that appends upserts as ``+I``, ``-U``, ``+U`` and ``-D`` changelog rows.

    Each key's latest value is kept in state across batches. Records at or below the stored position
    go to the ``stale`` quarantine.
    """
    schema = _build_output_schema(table, order_by)
    state_table = StateTable(
        topic.spark, options.state_path("held_values"), schema, table.keys, order_by
    )
    folder = BatchFolder(
        topic.spark, output, _build_output_schema(table, order_by, "row_kind STRING")
    )
    stale_quarantine = options.quarantine_folder(topic.spark, "stale")

    def emit_changelog(upserts: DataFrame, batch_id: int) -> None:
        with cached(
            state_table.lookup(upserts.select(*table.keys), before=batch_id)
        ) as previous_state:
            new_upserts, stale_upserts = split_stale_upserts(
                upserts.distinct(), previous_state, table, order_by
            )
            stale_quarantine.append(stale_upserts, batch_id)
            new_upserts = new_upserts.withColumn("_fresh", lit(True))
            # Seed each key with its stored value, but do not emit changelog rows for the seeds.
            with cached(union_all([new_upserts, previous_state])) as seeded:
                folder.append(
                    upserts_to_changelog(seeded, table, order_by).filter("_fresh"),
                    batch_id,
                )
        state_table.upsert(upserts, batch_id)
        options.echo(folder.written_by, batch_id)

    return TopicReader(
        _build_stream(topic, table, order_by, emit_changelog, options), folder
    )


def _build_output_schema(
    table: KeyedSchema,
    order_by: Sequence[str],
    change_type_ddl: str = "is_tombstone BOOLEAN",
) -> StructType:
    order_ddl = ", ".join(f"{name} BIGINT" for name in order_by)
    return table.extended(f"{order_ddl}, {change_type_ddl}, proc_time TIMESTAMP")


def _build_stream(
    topic: Log,
    table: KeyedSchema,
    order_by: Sequence[str],
    handler: BatchHandler,
    options: JobOptions,
) -> Stream:
    records = topic.stream()
    quarantine = options.quarantine_folder(topic.spark)
    schema = _build_output_schema(table, order_by)

    def process_batch(decoded: DataFrame, batch_id: int) -> None:
        with cached(decoded):
            quarantine.append(
                decoded.filter("NOT is_usable").select(*records.columns), batch_id
            )
            handler(decoded.filter("is_usable").to(schema), batch_id)

    return Stream(
        "topic", with_processing_time(decode_upserts(records, table)), process_batch
    )
