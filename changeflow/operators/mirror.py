"""Reconstruct source tables from a change DataFrame that starts with their snapshots."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_sub,
    explode,
    expr,
    greatest,
    lag,
    lit,
    max_by,
    sequence,
    when,
)

from changeflow.functions.clock import utc_day
from changeflow.plans.frames import latest_per_key
from changeflow.plans.lookup import broadcast_if_small
from changeflow.sources.catalog import TABLE_KEY
from changeflow.sources.change_records import ROW_KEY, ROW_KEY_SCHEMA

MIRROR_SCHEMA = (
    f"{ROW_KEY_SCHEMA}, last_seq BIGINT, is_tombstone BOOLEAN, row_image STRING"
)


def changes_to_row_states(changes: DataFrame) -> DataFrame:
    """Map each change to the resulting row state: a tombstone for deletes, else the after image."""
    return changes.selectExpr(
        *ROW_KEY,
        "seq AS last_seq",
        "action = 'delete' AS is_tombstone",
        "if(action = 'delete', NULL, after_image) AS row_image",
    )


def get_latest_states(changes: DataFrame) -> DataFrame:
    """Return the latest state of each row by log position, including tombstones."""
    return latest_per_key(changes_to_row_states(changes), ROW_KEY, ["last_seq"])


def drop_tombstones(states: DataFrame) -> DataFrame:
    """Drop the tombstones from a table of latest states."""
    return states.filter("NOT is_tombstone").drop("is_tombstone")


def get_current_state(changes: DataFrame) -> DataFrame:
    """Return the rows that exist after all changes, with their ``last_seq`` and raw ``row_image``."""
    return drop_tombstones(get_latest_states(changes))


def compute_daily_row_counts(
    changes: DataFrame, tables: DataFrame, last_day: date
) -> DataFrame:
    """Compute each table's ``n_rows`` and ``growth`` at the end of each UTC day since its snapshot.

    Each day includes the changes read by the end of that day. Counts are a running sum of per-row
    insert and delete deltas, which avoids rebuilding the table for every day.
    """
    # Assign the snapshot to the day before it was taken so that it is not counted as growth.
    snapshots = tables.select(
        *TABLE_KEY, "snapshot_seq", utc_day("snapshot_at").alias("first_day")
    )
    size_day = when(expr("seq = snapshot_seq"), date_sub("first_day", 1)).otherwise(
        greatest(utc_day("read_at"), "first_day")
    )
    daily_states = (
        changes.join(broadcast_if_small(snapshots), TABLE_KEY)
        .groupBy(*ROW_KEY, size_day.alias("size_day"))
        .agg(
            expr("max(seq) AS seq"),
            expr("max_by(int(action <> 'delete'), seq) AS present"),
        )
    )
    # Window skew is bounded: even a hot key has at most one record per day here.
    row_window = Window.partitionBy(*ROW_KEY).orderBy("size_day")
    deltas = daily_states.withColumn(
        "present", max_by("present", "seq").over(row_window)
    ).select(
        *TABLE_KEY,
        "size_day",
        (col("present") - lag("present", 1, 0).over(row_window)).alias("flip"),
    )
    days = explode(sequence(date_sub("first_day", 1), lit(last_day)))
    date_spine = snapshots.filter(col("first_day") <= last_day).withColumn(
        "size_day", days
    )
    growth = deltas.groupBy(*TABLE_KEY, "size_day").agg(F.sum("flip").alias("growth"))
    return (
        date_spine.join(growth, [*TABLE_KEY, "size_day"], "left")
        .fillna({"growth": 0})
        .withColumn(
            "n_rows",
            F.sum("growth").over(Window.partitionBy(*TABLE_KEY).orderBy("size_day")),
        )
        .filter("size_day >= first_day")
        .select(*TABLE_KEY, "size_day", "n_rows", "growth")
    )
