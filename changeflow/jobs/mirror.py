"""Maintain an up-to-date mirror of captured tables, stored as JSON row images.

The latest change for each row is determined by log position only, so duplicates, arrival order,
batch boundaries and restarts do not affect the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from changeflow.operators.mirror import MIRROR_SCHEMA, changes_to_row_states
from changeflow.sources.change_records import ROW_KEY
from changeflow.sources.databases import CaptureSource
from changeflow.storage.tables import KeyedTable
from changeflow.streaming.mixed_log import consume_table_changes
from changeflow.streaming.runner import JobOptions


def maintain_mirror(
    source: CaptureSource, tables: Sequence[str], output: str, options: JobOptions
) -> KeyedTable:
    """Upsert the latest row images of ``tables`` into one table; read it with ``drop_tombstones``."""
    mirror = KeyedTable(source.spark, output, MIRROR_SCHEMA, ROW_KEY, ["last_seq"])

    def merge_batch(changes: DataFrame, batch_id: int) -> None:
        mirror.upsert(changes_to_row_states(changes), batch_id)
        options.echo(mirror.touched_by, batch_id)

    consume_table_changes(source, tables, merge_batch, options, drop_copies=False)
    return mirror
