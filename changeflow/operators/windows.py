"""Epoch-aligned time windows over changes, with an inclusive start and an exclusive end."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    current_timestamp,
    explode,
    expr,
    format_string,
    lead,
    lit,
    sequence,
    sort_array,
    struct,
    substring,
    unix_micros,
    window,
)

from changeflow.functions.clock import floor_div, timedelta_to_micros
from changeflow.functions.temporal_text import DEFAULT_ZONE, format_timestamp
from changeflow.plans.ordered import with_window_measures, sum_before

TEN_MINUTES = timedelta(minutes=10)

# Key columns of a per-table window count.
WINDOW_KEY = ["window_start", "window_end", "table_name"]
WINDOW_SCHEMA = "window_start TIMESTAMP, window_end TIMESTAMP, table_name STRING"

# Label formats; each takes a window's start and its end.
BRACKETED_LABEL_FORMAT = "[%s-%s]"
HALF_OPEN_LABEL_FORMAT = "窗口[ %s,%s ) "

_WINDOWS_PER_BLOCK = 4096
_TIMESTAMP_LABEL_LENGTH = len("yyyy-MM-dd HH:mm:ss")


def time_window(
    time_col: Column | str, size: timedelta, slide: timedelta | None = None
) -> Column:
    """Call Spark's ``window`` with timedelta durations. Omit ``slide`` for a tumbling window."""
    return window(
        time_col,
        *(
            f"{timedelta_to_micros(duration)} microseconds"
            for duration in (size, slide or size)
        ),
    )


def with_window_bounds(windowed: DataFrame) -> DataFrame:
    """Replace the ``window`` struct with ``window_start`` and ``window_end``."""
    return windowed.selectExpr(
        "window.start AS window_start", "window.end AS window_end", "* EXCEPT (window)"
    )


def with_processing_time(df: DataFrame, time_col: Column | None = None) -> DataFrame:
    """Add ``proc_time`` from a recorded ``time_col``, defaulting to the current timestamp."""
    return df.withColumn(
        "proc_time", current_timestamp() if time_col is None else time_col
    )


def format_window_label(
    label_format: str = BRACKETED_LABEL_FORMAT, zone: str = DEFAULT_ZONE
) -> Column:
    """Format window bounds as local time to the second. Sub-second windows may share a label."""
    bounds = (
        format_timestamp(unix_micros(name), zone)
        for name in ("window_start", "window_end")
    )
    return format_string(
        label_format, *(substring(text, 1, _TIMESTAMP_LABEL_LENGTH) for text in bounds)
    )


def count_by_window(
    df: DataFrame,
    time_col: Column | str,
    size: timedelta,
    slide: timedelta | None = None,
    keys: Sequence[str] = ("table_name",),
) -> DataFrame:
    """Count the rows of a batch or streaming DataFrame as ``n`` per key and non-empty window."""
    if slide and slide < size and not df.isStreaming:
        return _count_by_sliding_window(
            df, time_col, timedelta_to_micros(size), timedelta_to_micros(slide), keys
        )
    counts = df.groupBy(time_window(time_col, size, slide), *keys).agg(
        count("*").alias("n")
    )
    return with_window_bounds(counts)


def _count_by_sliding_window(
    df: DataFrame,
    time_col: Column | str,
    size_micros: int,
    slide_micros: int,
    keys: Sequence[str],
) -> DataFrame:
    """Compute sliding window counts without replicating each row into all of its windows.

    Windows are indexed by start time. A row increments the count at its first window and
    decrements it after its last, so a running sum of these deltas gives each window's count. The
    sum restarts in each block of windows, which spreads a hot key across tasks.
    """
    micros = unix_micros(time_col)
    first_window = floor_div(micros - size_micros, slide_micros) + 1
    last_window = floor_div(micros, slide_micros)
    panes = df.groupBy(
        *keys, first_window.alias("_first"), last_window.alias("_last")
    ).count()
    block_size = max(_WINDOWS_PER_BLOCK, size_micros // slide_micros)
    blocks = sequence(
        floor_div(col("_first"), block_size), floor_div(col("_last"), block_size)
    )
    deltas = panes.withColumn("_block", explode(blocks)).selectExpr(
        *keys,
        "_block",
        f"""stack(2,
              greatest(_first, _block * {block_size}), count,
              least(_last + 1, (_block + 1) * {block_size}), -count
            ) AS (_from, _step)""",
    )
    window_spec = Window.partitionBy(*keys, "_block").orderBy("_from")
    running_counts = deltas.withColumns(
        {
            "n": F.sum("_step").over(window_spec),
            "_until": lead("_from").over(window_spec),
        }
    )
    return (
        running_counts.filter("n > 0 AND _until > _from")
        .selectExpr(*keys, "n", "explode(sequence(_from, _until - 1)) AS _number")
        .selectExpr(
            f"timestamp_micros(_number * {slide_micros}) AS window_start",
            f"timestamp_micros(_number * {slide_micros} + {size_micros}) AS window_end",
            *keys,
            "n",
        )
    )


def collect_by_window(
    df: DataFrame,
    time_col: str,
    size: timedelta,
    keys: Sequence[str],
    item_cols: Sequence[str],
) -> DataFrame:
    """Collect the distinct ``item_cols`` structs per key and window into a sorted ``items`` array.

    Each array is a single value and is never truncated, so use fine-grained keys (such as a row
    key) and narrow items (such as a position and an operation), or ``collect_by_window_in_parts``.
    """
    items = sort_array(collect_set(struct(*item_cols))).alias("items")
    return with_window_bounds(df.groupBy(time_window(time_col, size), *keys).agg(items))


def collect_by_window_in_parts(
    df: DataFrame,
    time_col: str,
    size: timedelta,
    keys: Sequence[str],
    item_cols: Sequence[str],
    part_size: int = 10_000,
) -> DataFrame:
    """Like ``collect_by_window``, but emit rows of up to ``part_size`` items, numbered by ``part``.

    No items are lost, and no task holds a hot key's entire window. Keys must not be null, and the
    first of ``item_cols`` must be a non-null integer, such as a log position.
    """
    group_cols = ["window_start", "window_end", *keys]
    items = with_window_bounds(
        df.select(time_window(time_col, size), *keys, *item_cols, lit(1).alias("_one"))
    )
    ranked = with_window_measures(
        items, group_cols, item_cols, drop_copies=True, _rank=sum_before("_one")
    )
    parts = ranked.groupBy(*group_cols, expr(f"_rank div {part_size} AS part"))
    return parts.agg(sort_array(collect_list(struct(*item_cols))).alias("items"))
