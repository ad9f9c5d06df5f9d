"""Exact traffic metrics for a change feed: volume, gaps, out-of-order delivery and hot rows."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count,
    desc,
    expr,
    lead,
    lit,
    row_number,
    struct,
)

from changeflow.functions.clock import period_index, period_start, utc_day
from changeflow.plans.ordered import min_before, with_window_measures, sum_before
from changeflow.sources.catalog import TABLE_KEY
from changeflow.sources.change_records import LAG_MS, ROW_KEY
from changeflow.storage.workspace import Workspace


def count_operations(messages: DataFrame) -> DataFrame:
    """Count parsed flat envelopes per ``table_name``, in total and by operation."""
    return messages.groupBy("table_name").agg(
        expr("count(*) AS n_messages"),
        expr("count_if(op = 'c') AS n_creates"),
        expr("count_if(op = 'u') AS n_updates"),
        expr("count_if(op = 'd') AS n_deletes"),
        expr("count_if(op = 'read') AS n_reads"),
    )


def find_inactivity_gaps(
    messages: DataFrame, window_size: timedelta, min_windows: int, workspace: Workspace
) -> DataFrame:
    """Find gaps of at least ``min_windows`` consecutive windows with no messages from a table.

    A gap may extend to the end of the feed. ``n_other`` counts messages from other tables during
    the gap, which distinguishes an idle table from a stalled feed. Empty windows are never
    materialized: a gap lies between two non-empty windows, and its message count is the difference
    of two running totals.
    """
    window_index = period_index("arrived_at", window_size).alias("number")
    table_counts = workspace.save(messages.groupBy("table_name", window_index).count())
    feed_counts = table_counts.groupBy("number").agg(
        F.sum("count").alias("n"), lit(0).alias("feed")
    )
    running_totals = with_window_measures(
        feed_counts, ["feed"], ["number"], n_before=sum_before("n")
    )
    end_of_feed = table_counts.selectExpr(
        "(max(number) + 1 AS number, sum(count) AS n_before)"
    ).scalar()
    # Each table has at most one row per window here, regardless of its message volume.
    next_active_window = lead(struct("number", "n_before")).over(
        Window.partitionBy("table_name").orderBy("number")
    )
    return (
        table_counts.join(running_totals, "number")
        .withColumn("resumed", coalesce(next_active_window, end_of_feed))
        .select(
            "table_name",
            period_start(expr("number + 1"), window_size).alias("silent_from"),
            period_start(col("resumed.number"), window_size).alias("silent_until"),
            expr("resumed.number - number - 1 AS n_windows"),
            expr("resumed.n_before - n_before - n AS n_other"),
        )
        .filter(col("n_windows") >= min_windows)
    )


def compute_delivery_metrics(
    changes: DataFrame, late_threshold: timedelta
) -> DataFrame:
    """Count duplicate, out-of-order and late changes per table and UTC read date.

    A change is out of order (``n_overtaken``) if a later change to the same row was read strictly
    before it.
    """
    # Order each row's changes by descending seq to get the earliest read time of any later change.
    with_reversed_seq = changes.withColumn("reversed", bitwise_not("seq"))
    deduplicated = with_reversed_seq.groupBy(
        *ROW_KEY, "reversed", "ts_sec", "read_at"
    ).count()
    with_later_read = with_window_measures(
        deduplicated,
        ROW_KEY,
        ["reversed"],
        profile=with_reversed_seq,
        first_later_read=min_before("read_at"),
    )
    return with_later_read.groupBy(
        *TABLE_KEY, utc_day("read_at").alias("read_day")
    ).agg(
        expr("count(*) AS n_changes"),
        expr("sum(count - 1) AS n_copies"),
        expr("count_if(first_later_read < read_at) AS n_overtaken"),
        expr(
            f"count_if({LAG_MS} > {late_threshold // timedelta(milliseconds=1)}) AS n_late"
        ),
        expr(f"max({LAG_MS}) AS max_lag_ms"),
    )


def get_most_changed_rows(changes: DataFrame, top: int) -> DataFrame:
    """Return each table's ``top`` most changed rows, with their change share and image bytes."""
    size_expr = (
        "zeroifnull(octet_length(before_image)) + zeroifnull(octet_length(after_image))"
    )
    deduplicated = changes.selectExpr(
        *ROW_KEY, "seq", f"{size_expr} AS size"
    ).distinct()
    row_stats = deduplicated.groupBy(*ROW_KEY).agg(
        count("*").alias("n_changes"), F.sum("size").alias("image_bytes")
    )
    table_counts = deduplicated.groupBy(*TABLE_KEY).count()
    # Spark applies the rank limit in each task before the shuffle, so no task gets a whole table.
    rank = row_number().over(
        Window.partitionBy(*TABLE_KEY).orderBy(desc("n_changes"), "row_id")
    )
    return (
        row_stats.withColumn("rank_no", rank)
        .filter(col("rank_no") <= top)
        .join(table_counts, TABLE_KEY)
        .selectExpr(
            *TABLE_KEY,
            "rank_no",
            "row_id",
            "n_changes",
            "n_changes / count AS share",
            "image_bytes",
        )
    )
