"""DataFrame helpers used throughout the library."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import array, inline, max_by, min_by, struct
from pyspark.sql.types import StructType


def as_schema(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def make_unique_name(candidate: str, existing_names: Iterable[str]) -> str:
    """Append underscores to ``candidate`` until it is not in ``existing_names``, ignoring case."""
    existing_names = {name.lower() for name in existing_names}
    while candidate.lower() in existing_names:
        candidate += "_"
    return candidate


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can prune joins and unions."""
    return spark.createDataFrame([], schema).limit(0)


def create_small_df(
    spark: SparkSession, schema: str, rows: Sequence[tuple]
) -> DataFrame:
    """Create a DataFrame from a few configuration rows, with a size known to the optimizer."""
    if not rows:
        return create_empty_df(spark, schema)
    struct_type = as_schema(schema)
    return spark.createDataFrame(
        pa.table(list(zip(*rows, strict=True)), struct_type.names), struct_type
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_columns_computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns that are evaluated once per row, however often they are referenced.

    Catalyst inlines a projected expression into every filter that references it. Wrapping it in a
    generator prevents this, while still allowing predicate pushdown on the other columns.
    """
    return df.select("*", inline(array(struct(*columns.values()))).alias(*columns))


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, ordered by ``order_by``.

    Partial aggregation reduces hot keys before the shuffle.
    """
    return _deduplicate_by_key(df, keys, order_by, max_by)


def earliest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the earliest row per key, ordered by ``order_by``."""
    return _deduplicate_by_key(df, keys, order_by, min_by)


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys]
    deduplicated = df.groupBy(*keys).agg(
        agg_func(struct(*value_cols), struct(*order_by)).alias("_row")
    )
    return deduplicated.select(
        *[name if name in keys else f"_row.{name}" for name in df.columns]
    )


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` within a ``with`` block. Lost partitions are recomputed from lineage."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def collect_metadata(
    df: DataFrame, description: str, limit: int = 100_000
) -> list[Row]:
    """Collect table or column metadata, raising instead of truncating above ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"more than {limit} {description}")
    return rows
