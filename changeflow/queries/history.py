"""Row history queries: SCD Type 2 versions, net changes, as-of lookups, recovery and lineage."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from changeflow.functions.clock import EPOCH
from changeflow.jobs.views import maintain_history
from changeflow.operators import stays
from changeflow.operators.history import (
    compute_daily_net_changes,
    enrich_as_of,
    build_scd2_history,
)
from changeflow.operators.lineage import (
    find_cascade_deleted_rows,
    trace_key_changes,
    group_dependent_statements,
)
from changeflow.operators.mirror import get_current_state, drop_tombstones
from changeflow.operators.recovery import find_recoverable_rows, build_rollback_changes
from changeflow.operators.startup import filter_after_snapshot, get_snapshot_changes
from changeflow.queries.inputs import (
    MEMBERS,
    TASK_PROJECT_FK,
    TASKS,
    RecordedDataset,
    members_schema,
)
from changeflow.sources.catalog import TABLE_KEY, is_table
from changeflow.storage.workspace import write_table

INCIDENT_START = datetime(2024, 11, 6, 2, 0, tzinfo=UTC)
INCIDENT_END = datetime(2024, 11, 6, 2, 30, tzinfo=UTC)


def row_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD Type 2 history of every source row, with validity ranges as log positions."""
    data = RecordedDataset(spark, data_dir)
    versions = build_scd2_history(data.snapshot_and_changes(data["source_tables"]))
    return write_table(versions, data.path("history"))


def stream_row_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each member's version history from a stream with late-arriving changes."""
    data = RecordedDataset(spark, data_dir)
    replay = data.replay("member_changes", "read_at")
    source = data.members_source(replay.log)
    snapshot_at = EPOCH + timedelta(
        microseconds=data.snapshot_position(MEMBERS).epoch_micros
    )
    for _ in replay.deliveries():
        history = maintain_history(
            source,
            members_schema(),
            snapshot_at,
            data.path("history"),
            data.job_options(),
        )
    return drop_tombstones(history.read()).selectExpr(
        "id", "seq AS from_seq", "name", "valid_from", "to_seq", "valid_to"
    )


def net_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one net change per row and day, for a daily warehouse load."""
    return compute_daily_net_changes(RecordedDataset(spark, data_dir).changes())


def enrich_changes_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each task change with its project's state as of the same log position."""
    data = RecordedDataset(spark, data_dir)
    tables = data.linked_tables(TASK_PROJECT_FK)
    enriched = enrich_as_of(
        get_snapshot_changes(data["snapshot_rows"], tables),
        filter_after_snapshot(data.changes(), tables),
        TASK_PROJECT_FK,
        ["title", "stage"],
        data.workspace,
    )
    return enriched.selectExpr(
        "seq",
        "row_id",
        "project_id",
        "parent.seq AS project_seq",
        "parent.title AS project_title",
        "parent.stage AS project_stage",
    )


def deleted_row_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that remain deleted, each with the best available image for restoring it."""
    data = RecordedDataset(spark, data_dir)
    return find_recoverable_rows(data.changes(), data["snapshot_rows"], data.workspace)


def undo_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the compensating changes that roll back a faulty bulk edit of the tasks table."""
    task_changes = RecordedDataset(spark, data_dir).changes().filter(is_table(TASKS))
    return build_rollback_changes(task_changes, INCIDENT_START, INCIDENT_END).drop(
        *TABLE_KEY
    )


def key_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each change of a member's primary key back to the original id."""
    data = RecordedDataset(spark, data_dir)
    return trace_key_changes(
        data.member_changes(members_schema()), "id", data.workspace
    )


def cascade_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mirrored tasks orphaned by a missing project or parent task, and their descendants."""
    data = RecordedDataset(spark, data_dir)
    current_state = get_current_state(
        data.snapshot_and_changes(data.linked_tables(TASK_PROJECT_FK))
    )
    return find_cascade_deleted_rows(
        current_state, TASK_PROJECT_FK, "parent_id", data.workspace
    ).selectExpr(
        "row_id",
        "root_id",
        "depth",
        "if(broken_field = 'project_id', 'project', 'parent') AS cause",
    )


def replay_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group dependent statements. Groups share no rows, so they can be replayed in parallel."""
    data = RecordedDataset(spark, data_dir)
    return group_dependent_statements(data.envelopes(), data.workspace)


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute task status transition counts and the time spent in each status."""
    data = RecordedDataset(spark, data_dir)
    return stays.status_transitions(
        data.changes().filter(is_table(TASKS)), "status", data.workspace
    )
