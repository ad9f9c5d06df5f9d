"""Skew-aware window functions that distribute a hot key's rows across multiple tasks.

A plain ``Window.partitionBy(key)`` sorts all of a key's rows in one task. Here, a hot key's rows
are range-partitioned into slices by position. The window is evaluated per slice and combined with
one-row aggregates of the other slices. The result is identical to that of the plain window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnotnull,
    lag,
    last,
    lead,
    least,
    max_by,
    min_by,
    struct,
    when,
    zeroifnull,
)

from changeflow.plans.skew import SkewProfile

_SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class WindowMeasure:
    """A single-column window function that can be computed from per-slice partial results.

    ``over`` evaluates it over rows or slice aggregates. ``summarize`` aggregates a slice's
    values, given their sort key. ``combine`` merges the within-slice and cross-slice results.
    """

    column: str
    over: Callable[[str, WindowSpec], Column]
    summarize: Callable[[str, Column], Column]
    combine: Callable[[str, str], Column] = coalesce
    counts_copies: bool = False


def lag_value(column: str) -> WindowMeasure:
    """Build a measure for the previous row's value. The column must be non-null; use a struct."""
    return WindowMeasure(column, lambda value, window: lag(value).over(window), max_by)


def lead_value(column: str) -> WindowMeasure:
    """Build a measure for the next row's value. The column must be non-null; use a struct."""
    return WindowMeasure(column, lambda value, window: lead(value).over(window), min_by)


def last_non_null_before(column: str) -> WindowMeasure:
    """Build a measure for the last non-null value in the key's preceding rows (an as-of lookup)."""
    return WindowMeasure(
        column,
        lambda value, window: last(value, ignorenulls=True).over(
            _preceding_rows_window(window)
        ),
        lambda value, order: max_by(value, when(isnotnull(value), order)),
    )


def min_before(column: str) -> WindowMeasure:
    """Build a measure for the minimum over the key's preceding rows."""
    return WindowMeasure(
        column,
        lambda value, window: F.min(value).over(_preceding_rows_window(window)),
        lambda value, _order: F.min(value),
        least,
    )


def max_before(column: str) -> WindowMeasure:
    """Build a measure for the maximum over the key's preceding rows."""
    return WindowMeasure(
        column,
        lambda value, window: F.max(value).over(_preceding_rows_window(window)),
        lambda value, _order: F.max(value),
        greatest,
    )


def sum_before(column: str) -> WindowMeasure:
    """Build a measure for the sum over the key's preceding rows (0 for the first row)."""
    return WindowMeasure(
        column,
        lambda value, window: zeroifnull(
            F.sum(value).over(_preceding_rows_window(window))
        ),
        lambda value, _order: F.sum(value),
        lambda within_slice, cross_slice: col(within_slice) + zeroifnull(cross_slice),
        counts_copies=True,
    )


def _preceding_rows_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def with_window_measures(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    profile: DataFrame | None = None,
    drop_copies: bool = False,
    **measures: WindowMeasure,
) -> DataFrame:
    """Add one column per measure, evaluated over a window partitioned by ``keys``.

    ``order_by`` must be unique within a key and start with a non-null integer column. With
    ``drop_copies``, exact duplicate rows are allowed and are removed within the same shuffle.
    Rows with a null key are kept, but their measures are undefined. If given, ``profile`` is used
    to detect hot keys; it can be any cheaper DataFrame with a similar distribution.
    """
    skew = SkewProfile.measure(df if profile is None else profile, keys, order_by[0])

    def apply_window(input_df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(*order_by)
        unique_df = (
            input_df.repartition(*partition_cols).distinct()
            if drop_copies
            else input_df
        )
        return unique_df.withColumns(
            {name: m.over(m.column, window) for name, m in measures.items()}
        )

    if not skew.hot_hashes:
        return apply_window(df, keys)

    is_hot = skew.is_hot(keys)
    partition_cols = [*keys, _SLICE_COLUMN]
    sliced_df = df.withColumn(
        _SLICE_COLUMN, when(is_hot, skew.slice_of(order_by[0])).otherwise(-1)
    )
    required_cols = dict.fromkeys(
        [*partition_cols, *order_by, *(m.column for m in measures.values())]
    )
    hot_df = sliced_df.filter(is_hot).select(*required_cols)
    if drop_copies and any(m.counts_copies for m in measures.values()):
        hot_df = hot_df.distinct()
    cross_slice_cols = {name: f"_beyond_{name}" for name in measures}
    sort_key = struct(*order_by)
    cross_slice_window = Window.partitionBy(*keys).orderBy(_SLICE_COLUMN)
    cross_slice_df = (
        hot_df.groupBy(*partition_cols)
        .agg(
            *[
                m.summarize(m.column, sort_key).alias(name)
                for name, m in measures.items()
            ]
        )
        .select(
            *partition_cols,
            *[
                m.over(name, cross_slice_window).alias(cross_slice_cols[name])
                for name, m in measures.items()
            ],
        )
    )
    # The window output is already partitioned by the join keys, so it is not shuffled again.
    return (
        apply_window(sliced_df, partition_cols)
        .join(cross_slice_df, partition_cols, "left")
        .select(
            *df.columns,
            *[
                m.combine(name, cross_slice_cols[name]).alias(name)
                for name, m in measures.items()
            ],
        )
    )
