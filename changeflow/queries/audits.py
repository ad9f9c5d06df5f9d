"""Audit queries for the multi-table change log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changeflow.operators import audits
from changeflow.operators.startup import filter_up_to_snapshot
from changeflow.queries.inputs import RecordedDataset
from changeflow.sources.change_records import ROW_KEY


def field_change_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the old and new value of each field changed by an update."""
    field_changes = audits.find_field_changes(
        RecordedDataset(spark, data_dir).changes()
    )
    return field_changes.select("seq", "field_name", *ROW_KEY, "old_text", "new_text")


def lost_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect gaps in the log that indicate a missing change."""
    return audits.detect_change_gaps(RecordedDataset(spark, data_dir).changes())


def snapshot_log_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each snapshot against the changes up to its log position."""
    data = RecordedDataset(spark, data_dir)
    pre_snapshot_changes = filter_up_to_snapshot(data.changes(), data["source_tables"])
    return audits.reconcile_snapshot(data["snapshot_rows"], pre_snapshot_changes)


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the fields and JSON types in each table's row images with its declared schema."""
    data = RecordedDataset(spark, data_dir)
    return audits.detect_schema_changes(
        data.changes(), data["source_columns"], data.workspace
    )
