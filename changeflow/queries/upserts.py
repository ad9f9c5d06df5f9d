"""Queries that write, read, compact and profile upsert topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changeflow.jobs.maintenance import rewrite_compacted, write_topic
from changeflow.jobs.topic_readers import build_changelog_reader, build_table_reader
from changeflow.operators import upserts
from changeflow.operators.changelog import changes_to_upserts
from changeflow.queries.inputs import RecordedDataset, users_schema
from changeflow.storage.workspace import write_table
from changeflow.streaming.runner import run_streams

TOPIC_PARTITIONS = 8


def _load_upserts(data: RecordedDataset) -> DataFrame:
    decoded = upserts.get_valid_upserts(data["upsert_records"], users_schema())
    return decoded.select("user_id", "user_name", "is_tombstone", *upserts.OFFSET_ORDER)


def upsert_topic_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write member changes to a partitioned upsert topic and return the decoded records."""
    data = RecordedDataset(spark, data_dir)
    target = users_schema()
    records = upserts.encode_upserts(
        changes_to_upserts(data.member_changes(target), target), target
    )
    with_offsets = upserts.assign_offsets(records, TOPIC_PARTITIONS)
    topic = write_topic(with_offsets, data.path("topic"))
    return upserts.decode_upserts(topic, target).select(
        "seq",
        "user_id",
        "is_tombstone",
        "user_name",
        "partition_no",
        "msg_offset",
        "msg_key",
        "msg_value",
    )


def upsert_materialize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the topic as a table of live keys and quarantine invalid records."""
    data = RecordedDataset(spark, data_dir)
    target = users_schema()
    write_table(
        upserts.get_invalid_upserts(data["upsert_records"], target),
        data.path("quarantine"),
    )
    table = upserts.upsert_materialize(_load_upserts(data), target.keys)
    return table.select("user_id", "user_name", "msg_offset")


def upsert_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild a full changelog from the topic, including previous values."""
    data = RecordedDataset(spark, data_dir)
    changelog = upserts.upserts_to_changelog(
        data.workspace.save(_load_upserts(data)), users_schema()
    )
    return changelog.select(
        "partition_no", "msg_offset", "row_kind", "user_id", "user_name"
    )


def topic_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the topic to the latest record per key, retaining the last day's tombstones."""
    data = RecordedDataset(spark, data_dir)
    compacted = rewrite_compacted(
        data["upsert_records"],
        users_schema(),
        data.path("topic"),
        data.path("quarantine"),
    )
    return compacted.select(
        "partition_no", "msg_offset", "user_id", "msg_key", "msg_value"
    )


def topic_partition_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report live, deleted and invalid counts and the most frequent key per topic partition."""
    stats = upserts.compute_partition_stats(
        RecordedDataset(spark, data_dir)["upsert_records"], users_schema()
    )
    return stats.selectExpr(
        "* EXCEPT (top_key, top_records)",
        "top_key.user_id AS top_user_id",
        "top_records",
    )


def stream_upsert_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic in send order, which is unreliable, and return the latest state per key."""
    data = RecordedDataset(spark, data_dir)
    replay = data.replay("upsert_records", "sent_at")
    options = data.job_options()
    reader = build_table_reader(replay.log, users_schema(), data.path("users"), options)
    for _ in replay.deliveries():
        run_streams(options, reader.stream)
    users = reader.output.read()
    return users.selectExpr(
        "user_id", "user_name", "is_tombstone AS is_deleted", "msg_offset"
    )


def stream_upsert_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into a changelog, preserving per-key state across restarts."""
    data = RecordedDataset(spark, data_dir)
    replay = data.replay("upsert_records", "msg_offset", 3)
    options = data.job_options()
    reader = build_changelog_reader(
        replay.log, users_schema(), data.path("changelog"), options
    )
    for _ in replay.deliveries():
        run_streams(options, reader.stream)
    return reader.output.read().selectExpr(
        "int(partition_no) AS partition_no",
        "msg_offset",
        "row_kind",
        "user_id",
        "user_name",
    )
