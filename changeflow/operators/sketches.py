"""Approximate aggregations over change data using fixed-size, mergeable sketches."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    lit,
    percentile_approx,
    sequence,
)

from changeflow.functions.clock import utc_day
from changeflow.plans.skew import group_for_sketch_merge
from changeflow.sources.catalog import TABLE_KEY
from changeflow.sources.change_records import LAG_MS, ROW_KEY

# 2^14 registers give a standard error of 0.8% on distinct counts.
_HLL_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def estimate_distinct_changed_rows(
    changes: DataFrame, trailing_days: int = 7
) -> DataFrame:
    """Estimate distinct changed rows per table for each UTC day and the trailing window ending on it.

    The log is scanned once; trailing counts come from merging the daily HyperLogLog sketches.
    """
    daily_sketches = changes.groupBy(*TABLE_KEY, utc_day("read_at").alias("day")).agg(
        hll_sketch_agg("row_id", _HLL_BITS).alias("sketch")
    )
    window_end_days = explode(sequence("day", date_add("day", trailing_days - 1)))
    return (
        daily_sketches.withColumn("read_day", window_end_days)
        .groupBy(*TABLE_KEY, "read_day")
        .agg(
            expr(
                "max(if(day = read_day, hll_sketch_estimate(sketch), NULL)) AS rows_day"
            ),
            expr("hll_sketch_estimate(hll_union_agg(sketch)) AS rows_trailing"),
        )
        .filter("rows_day IS NOT NULL")
    )


def estimate_lag_quantiles(changes: DataFrame) -> DataFrame:
    """Estimate each table's p50, p95 and p99 lag from statement to capture, in milliseconds."""
    lags = changes.filter("ts_sec IS NOT NULL").selectExpr(
        *TABLE_KEY, "seq", f"{LAG_MS} AS lag_ms"
    )
    summary = (
        lags.distinct()
        .groupBy(*TABLE_KEY)
        .agg(
            count("*").alias("n_changes"),
            percentile_approx("lag_ms", [0.5, 0.95, 0.99], _QUANTILE_ACCURACY).alias(
                "q"
            ),
            F.max("lag_ms").alias("max_ms"),
        )
    )
    return summary.selectExpr(
        *TABLE_KEY,
        "n_changes",
        "q[0] AS p50_ms",
        "q[1] AS p95_ms",
        "q[2] AS p99_ms",
        "max_ms",
    )


def find_heavy_hitters(changes: DataFrame, share: float) -> DataFrame:
    """Return every row key with more than ``share`` of all records, and none below ``share / 2``.

    A single pass builds a frequent-items sketch with an error of about ``share / 10``. The
    threshold is midway between the two bounds.
    """
    # Dots are a safe delimiter: database and table names are segments of a dot-separated topic name.
    keys = changes.select(concat_ws(".", *ROW_KEY).alias("key"))
    max_items_tracked = math.ceil(24 / share)
    partial_sketches = group_for_sketch_merge(keys).agg(
        expr("count(*) AS n"),
        expr(f"approx_top_k_accumulate(key, {max_items_tracked}) AS sketch"),
    )
    merged_sketch_sql = f"approx_top_k_combine(sketch, {max_items_tracked})"
    top_k = expr(
        f"approx_top_k_estimate({merged_sketch_sql}, {math.ceil(2 / share)}) AS top"
    )
    # Spark cannot combine zero sketches, so group by a constant: an empty log then has no groups.
    summary = partial_sketches.groupBy(lit("all")).agg(
        F.sum("n").alias("n_total"), top_k
    )
    return (
        summary.selectExpr("n_total", "inline(top)")
        .filter(col("count") >= col("n_total") * (0.75 * share))
        .selectExpr(
            "split_part(item, '.', 1) AS db_name",
            "split_part(item, '.', 2) AS table_name",
            "bigint(split_part(item, '.', 3)) AS row_id",
            "count AS est_records",
            "n_total",
        )
    )
