"""Archive a log partitioned by database, table and day. Loads are idempotent and may overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from changeflow.functions.clock import instant_from_seconds, utc_day
from changeflow.sources.catalog import TABLE_KEY, TABLE_SCHEMA
from changeflow.sources.change_records import RECORD_SCHEMA, get_valid_changes
from changeflow.storage.paths import SharedFolder

PARTITION_COLUMNS = [*TABLE_KEY, "change_day"]


def archive_records(records_df: DataFrame, path: str) -> None:
    """Append valid records that are not yet archived to the partition for their UTC event date.

    The archive is append-only. New records are found by an anti-join against the archive itself,
    so rerunning a partially failed load completes it. Do not run loads concurrently.
    """
    spark = records_df.sparkSession
    change_day = utc_day(coalesce(instant_from_seconds("ts_sec"), "read_at")).alias(
        "change_day"
    )
    incoming_df = get_valid_changes(records_df.dropDuplicates(["seq"])).select(
        *records_df.columns, *TABLE_KEY, change_day
    )
    if SharedFolder(spark, path).names():
        min_day, max_day, min_seq, max_seq = incoming_df.agg(
            F.min("change_day"), F.max("change_day"), F.min("seq"), F.max("seq")
        ).first()
        in_load_range = col("change_day").between(min_day, max_day) & col(
            "seq"
        ).between(min_seq, max_seq)
        archived_df = read_archive(spark, path).filter(in_load_range)
        incoming_df = incoming_df.join(archived_df.select("seq"), "seq", "left_anti")
    # Range partitioning writes one file for a low-volume day and splits a large day across tasks by seq.
    sorted_df = incoming_df.repartitionByRange(
        *PARTITION_COLUMNS, "seq"
    ).sortWithinPartitions(*PARTITION_COLUMNS, "seq")
    sorted_df.write.mode("append").partitionBy(*PARTITION_COLUMNS).parquet(path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read the archived records, including the database, table and day partition columns."""
    schema = f"{RECORD_SCHEMA}, {TABLE_SCHEMA}, change_day DATE"
    return spark.read.schema(schema).parquet(path)
