"""Queries that normalize date and time values to strings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from changeflow.functions.temporal_text import is_time_out_of_range
from changeflow.operators import temporals
from changeflow.queries.inputs import RecordedDataset
from changeflow.sources.catalog import TABLE_KEY


def normalize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the bookings DATE columns, which arrive as dates, epoch days and free text."""
    dates = RecordedDataset(spark, data_dir)["bookings"].selectExpr(
        "booking_id",
        "booked_on AS booked_text",
        "due_days AS due_text",
        "legacy_day AS legacy_text",
    )
    return temporals.normalize_date(dates, ["booked_text", "due_text", "legacy_text"])


def normalize_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the bookings TIME column and flag values outside the 24-hour range."""
    times = RecordedDataset(spark, data_dir)["bookings"].select(
        "booking_id",
        col("start_micros").alias("start_text"),
        is_time_out_of_range(col("start_micros")).alias("out_of_range"),
    )
    return temporals.normalize_time(times, ["start_text"], strict=False)


def normalize_datetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the bookings local datetime column without time zone conversion."""
    bookings = RecordedDataset(spark, data_dir)["bookings"]
    return temporals.normalize_datetime(
        bookings.selectExpr("booking_id", "local_at AS local_text"), ["local_text"]
    )


def normalize_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each booking's creation timestamp as local time in two server time zones."""
    timestamps = RecordedDataset(spark, data_dir)["bookings"].selectExpr(
        "booking_id", "created_at AS shanghai_text", "created_at AS los_angeles_text"
    )
    with_shanghai_time = temporals.normalize_timestamp(
        timestamps, ["shanghai_text"], "Asia/Shanghai"
    )
    return temporals.normalize_timestamp(
        with_shanghai_time, ["los_angeles_text"], "America/Los_Angeles"
    )


def normalize_image_temporals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize every date and time field in the row images using its declared column type."""
    data = RecordedDataset(spark, data_dir)
    changes = (
        data.changes()
        .select("seq", *TABLE_KEY, "before_image", "after_image")
        .distinct()
    )
    return temporals.temporal_fields(changes, data["source_columns"])
