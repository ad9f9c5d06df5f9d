"""Shared query inputs: recorded tables in the formats that operators and jobs expect."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import expr, greatest, min_by

from changeflow.operators.changelog import KeyedSchema, to_typed_changes
from changeflow.operators.history import ForeignKey
from changeflow.operators.startup import startup_initial
from changeflow.sources.catalog import SnapshotPosition, is_table, snapshot_positions
from changeflow.sources.change_records import get_valid_changes
from changeflow.sources.databases import CaptureSource, KeyedSource
from changeflow.sources.dataset import SCHEMAS, load
from changeflow.sources.envelope_lines import (
    POSITION_COLUMNS,
    parse_lines,
    get_valid_lines,
)
from changeflow.sources.flat_messages import parse_flat_messages
from changeflow.sources.logs import Log
from changeflow.sources.replay import Replay
from changeflow.storage.workspace import Workspace
from changeflow.streaming.runner import JobOptions

MEMBERS = "campus.members"
TASKS = "plan.tasks"
TASK_PROJECT_FK = ForeignKey(child=TASKS, field="project_id", parent="plan.projects")


def members_schema() -> KeyedSchema:
    return KeyedSchema(SCHEMAS["members"], ["id"])


def users_schema() -> KeyedSchema:
    """Return the target schema for replicating the members table."""
    return KeyedSchema("user_id BIGINT, user_name STRING", ["user_id"])


class RecordedDataset:
    """A recorded dataset with a fresh workspace for a single query."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self._data_dir = data_dir

    def __getitem__(self, table: str) -> DataFrame:
        return load(self.spark, self._data_dir, table)

    @cached_property
    def workspace(self) -> Workspace:
        return Workspace(self.spark, "query")

    def path(self, name: str) -> str:
        return self.workspace.path(name)

    def job_options(self) -> JobOptions:
        """Return options that make a job process all available input and then stop."""
        return JobOptions(
            self.path("checkpoint"), drain=True, quarantine=self.path("quarantine")
        )

    def replay(
        self,
        table: str,
        order_by: str,
        n_deliveries: int = 2,
        file_format: str = "parquet",
    ) -> Replay:
        return Replay.in_order(
            self[table], self.path("log"), order_by, n_deliveries, file_format
        )

    def replay_lines_by_arrival(self) -> Replay:
        """Replay envelope lines by ``arrived_at``, never delivering a duplicate before its original."""
        lines = self["envelope_lines"]
        change_window = Window.partitionBy(
            *POSITION_COLUMNS, expr("if(reason IS NULL, NULL, line_id)")
        )
        original_arrived_at = min_by("arrived_at", "line_id").over(change_window)
        released_at = greatest("arrived_at", original_arrived_at).alias("released_at")
        scheduled_lines = self.workspace.save(
            parse_lines(lines).select(*lines.columns, released_at)
        )
        return Replay.in_order(scheduled_lines, self.path("log"), "released_at")

    def changes(self) -> DataFrame:
        return get_valid_changes(self["change_records"])

    def distinct_changes(self) -> DataFrame:
        return get_valid_changes(self["change_records"].distinct())

    def envelopes(self) -> DataFrame:
        return get_valid_lines(parse_lines(self["envelope_lines"]))

    def messages(self) -> DataFrame:
        return parse_flat_messages(self["flat_messages"])

    def member_changes(self, target_schema: KeyedSchema) -> DataFrame:
        return to_typed_changes(
            self["member_changes"], SCHEMAS["members"], target_schema
        )

    def captured_tables(self) -> DataFrame:
        return self["source_tables"].filter("capture_run IS NOT NULL")

    def linked_tables(self, foreign_key: ForeignKey) -> DataFrame:
        return self["source_tables"].filter(
            is_table(foreign_key.child) | is_table(foreign_key.parent)
        )

    def snapshot_position(self, table: str) -> SnapshotPosition:
        return snapshot_positions(self["source_tables"], [table])[0]

    def snapshot_and_changes(self, tables: DataFrame) -> DataFrame:
        return startup_initial(self["snapshot_rows"], self.changes(), tables)

    def capture_source(self, log: Log) -> CaptureSource:
        return CaptureSource.stored(
            self["source_tables"], self["source_columns"], self["snapshot_rows"], log
        )

    def members_source(self, log: Log) -> KeyedSource:
        return KeyedSource.stored(
            self["members"], self.snapshot_position(MEMBERS).seq, log
        )
