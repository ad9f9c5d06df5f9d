"""Batch and streaming queries that build source table mirrors and materialized views."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from changeflow.jobs.mirror import maintain_mirror
from changeflow.jobs.typed_mirror import TypedMirror, maintain_typed_mirror
from changeflow.jobs.views import maintain_joined_view, maintain_totals
from changeflow.operators.mirror import (
    get_current_state,
    compute_daily_row_counts,
    drop_tombstones,
)
from changeflow.plans.frames import as_schema
from changeflow.queries.inputs import TASK_PROJECT_FK, TASKS, RecordedDataset
from changeflow.sources.catalog import TABLE_KEY, collect_table_names
from changeflow.storage.workspace import write_table

LAST_SIZE_DAY = date(2024, 11, 10)
TASK_COLUMNS = (
    "row_id BIGINT, project_id BIGINT, parent_id BIGINT, title STRING, status STRING, "
    "cost DECIMAL(27,6), due_on DATE, updated_at TIMESTAMP, priority STRING"
)


def mirror_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the current state of every source table, partitioned by database and table."""
    data = RecordedDataset(spark, data_dir)
    mirror = get_current_state(data.snapshot_and_changes(data["source_tables"]))
    return write_table(mirror, data.path("mirror"), partition_by=TABLE_KEY)


def mirror_typed_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a typed mirror of every captured table and return the tasks table."""
    data = RecordedDataset(spark, data_dir)
    mirror = TypedMirror(data.path("mirror"), data["source_columns"])
    mirror.merge(data.snapshot_and_changes(data.captured_tables()), batch=0)
    return mirror.read(TASKS).to(as_schema(TASK_COLUMNS))


def daily_table_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute end-of-day row counts for each captured table."""
    data = RecordedDataset(spark, data_dir)
    tables = data.captured_tables()
    return compute_daily_row_counts(
        data.snapshot_and_changes(tables), tables, LAST_SIZE_DAY
    )


def stream_mirror_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a stream of out-of-order changes into a mirror of the captured tables."""
    data = RecordedDataset(spark, data_dir)
    replay = data.replay("change_records", "read_at")
    source = data.capture_source(replay.log)
    tables = collect_table_names(data.captured_tables())
    for _ in replay.deliveries():
        mirror = maintain_mirror(
            source, tables, data.path("mirror"), data.job_options()
        )
    return drop_tombstones(mirror.read())


def stream_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log into typed tables with schema evolution and report column usage.

    Added columns have the origin ``added``, and columns whose type changed get a ``rescue`` column.
    A dropped column's ``last_value_seq`` lags far behind the other columns in its table.
    """
    data = RecordedDataset(spark, data_dir)
    replay = data.replay("change_records", "read_at")
    source = data.capture_source(replay.log)
    tables = collect_table_names(data.captured_tables())
    for _ in replay.deliveries():
        mirror = maintain_typed_mirror(
            source, tables, data.path("mirror"), data.job_options()
        )
    return mirror.column_usage(tables)


def stream_retracting_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain task count and total cost per status, with retractions for updates and deletes."""
    data = RecordedDataset(spark, data_dir)
    replay = data.replay("change_records", "read_at")
    source = data.capture_source(replay.log)
    for _ in replay.deliveries():
        totals = maintain_totals(
            source, TASKS, "status", "cost", data.path("totals"), data.job_options()
        )
    return totals.read().filter("n_rows > 0").toDF("status", "n_tasks", "total_cost")


def stream_joined_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a view joining tasks to their project's title and stage as both tables change."""
    data = RecordedDataset(spark, data_dir)
    replay = data.replay("change_records", "read_at")
    source = data.capture_source(replay.log)
    for _ in replay.deliveries():
        view = maintain_joined_view(
            source,
            TASK_PROJECT_FK,
            ["status"],
            ["title", "stage"],
            data.path("view"),
            data.job_options(),
        )
    return drop_tombstones(view.read()).selectExpr(
        "row_id",
        "status",
        "project_id",
        "has_parent AS has_project",
        "parent_title AS project_title",
        "parent_stage AS project_stage",
    )
