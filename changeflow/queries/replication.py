"""Queries that replicate the members table and reconcile and repair its replica."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json

from changeflow.jobs.maintenance import merge_into_replica, store_replica
from changeflow.jobs.replicate import replicate, replicate_envelopes, replicate_inserts
from changeflow.operators import changelog, replicas
from changeflow.operators.mirror import drop_tombstones
from changeflow.queries.inputs import (
    MEMBERS,
    RecordedDataset,
    members_schema,
    users_schema,
)
from changeflow.sinks.topics import FolderTopic

RESTORE_POINT = datetime(2024, 11, 5, tzinfo=UTC)


def replicate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate the members table through an upsert topic and return its current state."""
    data = RecordedDataset(spark, data_dir)
    replay = data.replay("member_changes", "read_at")
    source = data.members_source(replay.log)
    topic = FolderTopic(spark, data.path("topic"))
    for _ in replay.deliveries():
        users = replicate(
            source, users_schema(), topic, data.path("users"), data.job_options()
        )
    return drop_tombstones(users.read()).select("user_id", "user_name", "proc_time")


def replicate_running_result_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate the members table through an upsert topic and return every row the reader emits."""
    data = RecordedDataset(spark, data_dir)
    replay = data.replay("member_changes", "seq")
    source = data.members_source(replay.log)
    topic = FolderTopic(spark, data.path("topic"))
    output_path = data.path("running_result")
    options = data.job_options()
    for _ in replay.deliveries():
        result = replicate(
            source, users_schema(), topic, output_path, options, running_result=True
        )
    return result.read().select("seq", "user_id", "row_kind", "user_name", "proc_time")


def replicate_append_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the members snapshot and later inserts to an append-only topic and read it back."""
    data = RecordedDataset(spark, data_dir)
    target = users_schema()
    replay = data.replay("member_changes", "read_at")
    source = data.members_source(replay.log)
    topic = FolderTopic(spark, data.path("topic"))
    for _ in replay.deliveries():
        replicate_inserts(source, target, topic, data.job_options())
    return (
        topic.read()
        .withColumn("row", from_json("msg_value", target.schema))
        .select("seq", "row.*")
    )


def replicate_declared_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate baskets using a composite key and column names that collide with CDC metadata."""
    data = RecordedDataset(spark, data_dir)
    source_schema = "id BIGINT, user_id BIGINT, status STRING, amount DECIMAL(18,2), updated_at TIMESTAMP"
    target = changelog.KeyedSchema(
        "seq BIGINT, batch BIGINT, op STRING, step DECIMAL(18,2), sent_at TIMESTAMP",
        ["seq", "op"],
    )
    replay = data.replay("envelope_lines", "line_id")
    topic = FolderTopic(spark, data.path("topic"))
    for _ in replay.deliveries():
        baskets = replicate_envelopes(
            replay.log,
            "store.baskets",
            source_schema,
            target,
            topic,
            data.path("out"),
            data.job_options(),
        )
    return drop_tombstones(baskets.read()).select(*target.as_declared())


def keyed_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert member changes to insert, retract and delete rows in the target schema."""
    target = users_schema()
    changes = (
        RecordedDataset(spark, data_dir)
        .member_changes(target)
        .select("seq", "op", "before", "after")
    )
    return changelog.build_keyed_changelog(changes.distinct(), target.keys)


def state_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the members table as of ``RESTORE_POINT``."""
    data = RecordedDataset(spark, data_dir)
    target = members_schema()
    changes = replicas.changes_until(data.member_changes(target), RESTORE_POINT)
    snapshot_seq = data.snapshot_position(MEMBERS).seq
    restored = replicas.apply_changes(data["members"], snapshot_seq, changes, target)
    return restored.withColumnRenamed("seq", "last_seq")


def replica_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stale replica, merge the full log into it, and return its live rows."""
    data = RecordedDataset(spark, data_dir)
    target = users_schema()
    replica = store_replica(data["member_replica"], target, data.path("replica"))
    merge_into_replica(replica, data.member_changes(target), target)
    return drop_tombstones(replica.read())


def replica_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the replica with the current members table, flagging mismatches caused by lag."""
    data = RecordedDataset(spark, data_dir)
    target = users_schema()
    snapshot = changelog.insert_select(data["members"], target.schema)
    changes = data.member_changes(target)
    source = replicas.apply_changes(
        snapshot, data.snapshot_position(MEMBERS).seq, changes, target
    )
    return replicas.reconcile_replica(
        source, data["member_replica"], changes, target
    ).selectExpr(
        "user_id",
        "finding",
        "n_replica_rows",
        "source_row.user_name AS source_name",
        "pending",
    )


def snapshot_diff_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the inserts, updates and deletes that reset the replica to the members snapshot."""
    data = RecordedDataset(spark, data_dir)
    target = users_schema()
    replica = replicas.one_row_per_key(data["member_replica"], target)
    snapshot = changelog.insert_select(data["members"], target.schema)
    return replicas.diff_tables(replica, snapshot, target).selectExpr(
        "user_id AS id",
        "op",
        "before.user_name AS before_name",
        "after.user_name AS after_name",
    )
