"""Load a recorded dataset: a directory with one Parquet table per input and explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changeflow.sources.catalog import COLUMN_SCHEMA
from changeflow.sources.change_records import RECORD_SCHEMA

SCHEMAS = {
    "change_records": RECORD_SCHEMA,
    "snapshot_rows": "row_id BIGINT, db_name STRING, table_name STRING, row_image STRING",
    "source_tables": (
        "full_name STRING, db_name STRING, table_name STRING, capture_run INT, "
        "snapshot_seq BIGINT, snapshot_at TIMESTAMP"
    ),
    "source_columns": COLUMN_SCHEMA,
    "envelope_lines": "line_id BIGINT, arrived_at TIMESTAMP, payload STRING",
    "flat_messages": "msg_id BIGINT, arrived_at TIMESTAMP, payload STRING",
    "members": "id BIGINT, name STRING",
    "member_changes": (
        "seq BIGINT, op STRING, before_id BIGINT, before_name STRING, after_id BIGINT, "
        "after_name STRING, changed_at TIMESTAMP, read_at TIMESTAMP"
    ),
    "member_replica": "user_id BIGINT, user_name STRING, applied_seq BIGINT",
    "upsert_records": (
        "msg_offset BIGINT, partition_no INT, topic STRING, msg_key STRING, msg_value STRING, "
        "sent_at TIMESTAMP"
    ),
    "bookings": (
        "booking_id BIGINT, booked_on DATE, due_days INT, start_micros BIGINT, "
        "local_at TIMESTAMP_NTZ, created_at TIMESTAMP, legacy_day STRING, fee DECIMAL(27,6), "
        "paid BOOLEAN, note STRING"
    ),
    "documents": "doc_id BIGINT, text STRING",
}


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet`` (a file or directory) with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(f"{data_dir}/{table}.parquet")
