"""Parallel JDBC reads of a table in a live database."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    percentile_approx,
    struct,
    unix_date,
    unix_micros,
    xxhash64,
)
from pyspark.sql.types import DecimalType, IntegralType, StringType, StructField

from changeflow.functions.clock import wall_clock_micros
from changeflow.functions.json_values import to_json, parse_json_objects
from changeflow.sources.catalog import get_base_type, derive_row_id

# The SQL type names that differ from Spark's.
_SQL_TYPES = {
    "byte": "INT",
    "short": "INT",
    "integer": "INT",
    "long": "BIGINT",
    "float": "DOUBLE",
    "string": "VARCHAR",
    "timestamp_ntz": "DATETIME",
}
# Spark reads a TIME value as a timestamp on 1970-01-01.
_TEMPORAL_ENCODERS = {
    "DATE": unix_date,
    "TIME": wall_clock_micros,
    "DATETIME": wall_clock_micros,
    "TIMESTAMP": unix_micros,
}
_KEY_SAMPLE_SIZE = 10_000


@dataclass(frozen=True)
class JdbcTable:
    """A JDBC table whose primary ``key`` may be a single column, composite or empty.

    If the first key column is numeric or a string, the table is read over ``chunks`` connections.
    ``properties`` are Spark's JDBC options, such as ``user``, ``password`` and ``fetchsize``.
    """

    spark: SparkSession
    url: str = field(repr=False)
    table: str
    key: str | Sequence[str]
    chunks: int = 8
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)

    @property
    def key_columns(self) -> list[str]:
        return [self.key] if isinstance(self.key, str) else list(self.key)

    def read(self) -> DataFrame:
        """Read the full table, partitioned into key ranges with roughly equal row counts."""
        return self._load(self.table, predicates=self._predicates())

    def sql_types(self) -> dict[str, str]:
        """Map each column name to its catalog SQL type, in column order."""
        return {
            column.name: _get_sql_type(column)
            for column in self._load(self.table).schema
        }

    def images(self) -> DataFrame:
        """Return each ``row_id`` and ``row_image`` in log format (temporal values as integers)."""
        df = self.read()
        encoded_cols = {
            column.name: _TEMPORAL_ENCODERS[sql_type](column.name)
            for column in df.schema
            if (sql_type := get_base_type(_get_sql_type(column))) in _TEMPORAL_ENCODERS
        }
        names_by_lowercase = {name.lower(): name for name in df.columns}
        keys = [names_by_lowercase[name.lower()] for name in self.key_columns]
        image = to_json(struct("*"), keep_nulls=True).alias("row_image")
        parsed_df = parse_json_objects(
            df.withColumns(encoded_cols).select(image), _image="row_image"
        )
        return parsed_df.select(
            derive_row_id(col("_image"), keys).alias("row_id"), "row_image"
        )

    def _predicates(self) -> list[str]:
        if self.key_columns and self.chunks > 1:
            column = self.key_columns[0]
            keys = self._load(f"(SELECT {column} FROM {self.table}) q")
            if isinstance(keys.schema[0].dataType, IntegralType | DecimalType):
                return build_chunk_predicates(column, self._number_cuts(column))
            if isinstance(keys.schema[0].dataType, StringType):
                return build_string_chunk_predicates(column, self._text_cuts(keys))
        return ["1 = 1"]

    def _number_cuts(self, column: str) -> list[int]:
        """Compute quantile boundaries from a key-only scan; ID gaps skew equal-width ranges."""
        bounds_query = (
            f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {self.table}) q"
        )
        low, high = self._load(bounds_query).first()
        if low == high:
            return []
        keys = self._load(
            f"(SELECT {column} FROM {self.table}) q",
            column=column,
            lowerBound=low,
            upperBound=high,
            numPartitions=self.chunks,
        )
        percentiles = [chunk / self.chunks for chunk in range(1, self.chunks)]
        bounds = keys.agg(percentile_approx(keys[0], percentiles)).first()[0]
        return sorted({int(bound) for bound in bounds or ()})

    def _text_cuts(self, keys: DataFrame) -> list[str]:
        """Compute sample quantiles, truncated before the first character that needs quoting."""
        sample = keys.dropna().orderBy(xxhash64(keys[0])).take(_KEY_SAMPLE_SIZE)
        prefixes = sorted(re.match(r"[\w.@-]*", row[0])[0] for row in sample) or [""]
        return sorted(
            {prefixes[len(prefixes) * n // self.chunks] for n in range(1, self.chunks)}
        )

    def _load(self, relation: str, **partitioning) -> DataFrame:
        # Timezone-naive columns must not be converted using the reading machine's time zone.
        properties = {"preferTimestampNTZ": "true", **self.properties}
        return self.spark.read.jdbc(
            self.url, relation, properties=properties, **partitioning
        )


def _get_sql_type(column: StructField) -> str:
    if column.metadata.get("logical_time_type"):
        return "TIME"
    if isinstance(column.dataType, DecimalType):
        return column.dataType.simpleString().upper()
    spark_type = column.dataType.typeName()
    if spark_type == "timestamp_ntz" and column.metadata.get("scale"):
        return f"DATETIME({min(column.metadata['scale'], 6)})"
    return _SQL_TYPES.get(spark_type, spark_type.upper())


def build_chunk_predicates(key: str, bounds: Sequence[int]) -> list[str]:
    """Build predicates covering each key once, unbounded at both ends for concurrent inserts."""
    if not bounds:
        return ["1 = 1"]
    inner_ranges = [
        f"{key} >= {low} AND {key} < {high}" for low, high in pairwise(bounds)
    ]
    return [
        f"{key} < {bounds[0]} OR {key} IS NULL",
        *inner_ranges,
        f"{key} >= {bounds[-1]}",
    ]


def build_string_chunk_predicates(key: str, bounds: Sequence[str]) -> list[str]:
    """Build predicates assigning each string key to the last boundary <= it, in any collation."""
    below = [f"{key} < '{bound}'" for bound in bounds]
    ranges = [
        " AND ".join([f"{key} >= '{bound}'", *below[n:]])
        for n, bound in enumerate(bounds, 1)
    ]
    return [f"{' AND '.join(below)} OR {key} IS NULL", *ranges]
