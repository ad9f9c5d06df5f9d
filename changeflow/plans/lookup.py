"""Join helpers that avoid shuffling a large table when the other side can be broadcast."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import IntegralType, StringType, TimestampType

BROADCAST_BYTES = 128 * 1024 * 1024
# Files are compressed, so file-based size estimates use a lower threshold than measured sizes.
BROADCAST_FILE_BYTES = 8 * 1024 * 1024
_ROW_OVERHEAD_BYTES = 64
# Multi-range pruning: max lookup rows, max ranges, and min table size to justify the extra job.
_MAX_LISTED_ROWS = 10_000
_MAX_RANGES = 64
_MIN_PRUNED_BYTES = 512 * 1024


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimiser's size estimate, based on files or local rows, without running a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_FILE_BYTES) -> DataFrame:
    """Add a broadcast hint if the estimated size is within ``limit``, without running a job.

    Intended for catalog tables, whose low-cardinality keys would cause a heavily skewed shuffle.
    Larger DataFrames rely on adaptive query execution to split skewed partitions.
    """
    return broadcast(df) if estimate_size_bytes(df) <= limit else df


def semi_join_with_pruning(
    stored_df: DataFrame, lookup_df: DataFrame, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Semi-join ``stored_df`` to ``lookup_df`` on all lookup columns, using null-safe equality.

    A single pass over ``lookup_df`` computes its size and the range of its first column. That
    range, or several narrower ones for a small lookup, is pushed down to skip files and pages.
    If ``lookup_df`` fits in ``broadcast_bytes``, it is broadcast to avoid shuffling ``stored_df``;
    otherwise both sides are shuffled.
    """
    join_keys = lookup_df.columns
    first_key = lookup_df.schema.fields[0]
    is_timestamp = isinstance(first_key.dataType, TimestampType)
    key_expr = f"unix_micros({first_key.name})" if is_timestamp else first_key.name
    size_bytes, row_count, min_key, max_key, has_null = lookup_df.selectExpr(
        f"sum(octet_length(cast(struct(*) AS STRING)) + {_ROW_OVERHEAD_BYTES})",
        "count(*)",
        f"min({key_expr})",
        f"max({key_expr})",
        f"any({first_key.name} IS NULL)",
    ).first()
    if size_bytes is None:
        return stored_df.limit(0)
    if not has_null and isinstance(
        first_key.dataType, IntegralType | StringType | TimestampType
    ):
        ranges = [(min_key, max_key)]
        if (
            min_key < max_key
            and row_count <= _MAX_LISTED_ROWS
            and estimate_size_bytes(stored_df) > _MIN_PRUNED_BYTES
        ):
            ranges = _compute_covering_ranges(
                sorted({row[0] for row in lookup_df.selectExpr(key_expr).collect()})
            )
        stored_df = stored_df.filter(
            _build_range_predicate(first_key.name, ranges, is_timestamp)
        )
    keys_df = lookup_df.toDF(*[f"_wanted_{key}" for key in join_keys])
    keys_df = (
        broadcast(keys_df) if size_bytes <= broadcast_bytes else keys_df.distinct()
    )
    join_condition = " AND ".join(f"{key} <=> _wanted_{key}" for key in join_keys)
    return stored_df.join(keys_df, expr(join_condition), "left_semi")


def _compute_covering_ranges(values: Sequence[int] | Sequence[str]) -> list[tuple]:
    """Group ascending values into at most ``_MAX_RANGES`` ranges, splitting at the widest gaps."""
    numeric_values = [
        (
            int.from_bytes(value.encode()[:16].ljust(16, b"\0"))
            if isinstance(value, str)
            else value
        )
        for value in values
    ]
    gap_indices = sorted(
        range(1, len(values)), key=lambda i: numeric_values[i - 1] - numeric_values[i]
    )
    starts = [0, *sorted(gap_indices[: _MAX_RANGES - 1])]
    ends = [*starts[1:], len(values)]
    return [
        (values[start], values[end - 1])
        for start, end in zip(starts, ends, strict=True)
    ]


def _build_range_predicate(
    column: str, ranges: Sequence[tuple], is_timestamp: bool
) -> str:
    """Build a SQL predicate matching any of the ranges, as a balanced OR tree to limit depth."""
    if len(ranges) > 1:
        halves = ranges[: len(ranges) // 2], ranges[len(ranges) // 2 :]
        return " OR ".join(
            f"({_build_range_predicate(column, half, is_timestamp)})" for half in halves
        )

    def to_sql_literal(value: int | str) -> str:
        if isinstance(value, str):
            return f"string(X'{value.encode().hex()}')"
        return f"timestamp_micros({value})" if is_timestamp else str(value)

    return f"{column} >= {to_sql_literal(ranges[0][0])} AND {column} <= {to_sql_literal(ranges[0][1])}"
