"""One-off maintenance jobs: merge a change log into a replica, and compact a topic."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame

from changeflow.operators.changelog import KeyedSchema
from changeflow.operators.replicas import newer_effects, one_row_per_key
from changeflow.operators.upserts import compact_topic, get_invalid_upserts
from changeflow.storage.tables import KeyedTable
from changeflow.storage.workspace import write_table

_OFFSET_COLUMNS = ["partition_no", "msg_offset"]


def store_replica(replica: DataFrame, table: KeyedSchema, path: str) -> KeyedTable:
    """Store a replica deduplicated by key, unless one already exists at ``path``."""
    schema = table.extended("applied_seq BIGINT, is_tombstone BOOLEAN")
    replica_table = KeyedTable(replica.sparkSession, path, schema, table.keys)
    replica_table.upsert(
        one_row_per_key(replica, table).selectExpr("*", "false AS is_tombstone"), 0
    )
    return replica_table


def merge_into_replica(
    replica_table: KeyedTable, changes: DataFrame, table: KeyedSchema
) -> None:
    """Apply typed inserts, updates and deletes, ignoring changes older than the stored row.

    The merge is atomic and idempotent: merging the same changes again writes nothing.
    """
    replica_table.upsert(
        newer_effects(replica_table.read(), changes, table), replica_table.next_batch()
    )


def write_topic(records: DataFrame, path: str) -> DataFrame:
    """Write records to one folder per topic partition, with each file sorted by offset."""
    return write_table(
        records.sortWithinPartitions(*_OFFSET_COLUMNS),
        path,
        partition_by=["partition_no"],
    )


def rewrite_compacted(
    records: DataFrame,
    table: KeyedSchema,
    output: str,
    quarantine_path: str,
    tombstone_retention: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Write an upsert topic's latest record per key to a new folder; quarantine invalid records."""
    write_table(get_invalid_upserts(records, table), quarantine_path)
    compacted = compact_topic(records, table, tombstone_retention)
    return write_topic(compacted.repartitionByRange(*_OFFSET_COLUMNS), output)
