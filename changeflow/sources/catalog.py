"""Source catalog metadata: tables, snapshot positions and declared columns."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    exists,
    isnotnull,
    lit,
    to_json,
    unix_micros,
    when,
    xxhash64,
)

from changeflow.functions.json_values import field_path, integer_at, text_at
from changeflow.plans.frames import collect_metadata, create_small_df

TABLE_KEY = ["db_name", "table_name"]
TABLE_SCHEMA = "db_name STRING, table_name STRING"
COLUMN_SCHEMA = f"{TABLE_SCHEMA}, column_name STRING, ordinal_no INT, sql_type STRING"


class SnapshotPosition(NamedTuple):
    """The log position of a snapshot taken at ``epoch_micros``, covering changes up to ``seq``."""

    db_name: str
    table_name: str
    seq: int
    epoch_micros: int

    @property
    def full_name(self) -> str:
        return f"{self.db_name}.{self.table_name}"


@dataclass(frozen=True)
class TableKeys:
    """Primary key columns per ``db.table``, with a default for other tables. A key may be empty."""

    by_table: Mapping[str, Sequence[str]] = field(default_factory=dict)
    default: Sequence[str] = ("id",)

    def of(self, table: str) -> Sequence[str]:
        return self.by_table.get(table, self.default)

    def texts(self, image: Column) -> Column:
        """Extract the primary key values from a parsed row image as strings, including nulls."""
        return self._per_table(lambda key_cols: _extract_key_strings(image, key_cols))

    def row_id(self, image: Column) -> Column:
        return self._per_table(lambda key_cols: derive_row_id(image, key_cols))

    def _per_table(self, build_expr: Callable[[Sequence[str]], Column]) -> Column:
        case_expr = when(lit(False), None)
        for name, key_cols in self.by_table.items():
            case_expr = case_expr.when(is_table(name), build_expr(key_cols))
        return case_expr.otherwise(build_expr(self.default))


def derive_row_id(image: Column, key_cols: Sequence[str]) -> Column:
    """Derive a row ID from the primary key.

    A single integer key is used as is; any other key becomes a 64-bit hash of its string values.
    If there is no key, or all key values are missing, the whole row image is hashed.
    """
    key_values = _extract_key_strings(image, key_cols)
    has_key = exists(key_values, isnotnull)
    hashed = xxhash64(when(has_key, to_json(key_values)).otherwise(to_json(image)))
    return (
        coalesce(integer_at(image, field_path(key_cols[0])), hashed)
        if len(key_cols) == 1
        else hashed
    )


def _extract_key_strings(image: Column, key_cols: Sequence[str]) -> Column:
    return array(*[text_at(image, field_path(name)) for name in key_cols]).cast(
        "array<string>"
    )


def split_table_name(full_name: str) -> tuple[str, str]:
    """Split ``db.table`` into its database and table names."""
    db_name, _, table_name = full_name.partition(".")
    return db_name, table_name


def is_table(full_name: str) -> Column:
    """Build a predicate that matches ``db_name`` and ``table_name`` against ``db.table``."""
    db_name, table_name = split_table_name(full_name)
    return (col("db_name") == db_name) & (col("table_name") == table_name)


def collect_table_names(tables: DataFrame) -> list[str]:
    """Collect the sorted ``db.table`` names from catalog rows."""
    return sorted(
        ".".join(row) for row in collect_metadata(tables.select(*TABLE_KEY), "tables")
    )


def snapshot_positions(
    tables: DataFrame, names: Sequence[str]
) -> list[SnapshotPosition]:
    """Return snapshot positions in the order of ``names``. Raise ValueError for unknown tables."""
    requested_tables = tables.filter(concat_ws(".", *TABLE_KEY).isin(list(names)))
    rows = requested_tables.select(
        *TABLE_KEY, "snapshot_seq", unix_micros("snapshot_at")
    )
    positions = [SnapshotPosition(*row) for row in collect_metadata(rows, "tables")]
    by_name = {position.full_name: position for position in positions}
    if unknown := sorted(set(names) - set(by_name)):
        raise ValueError(f"not in the catalog: {', '.join(unknown)}")
    return [by_name[name] for name in names]


def positions_to_df(
    spark: SparkSession, positions: Sequence[SnapshotPosition]
) -> DataFrame:
    """Convert snapshot positions to catalog rows with ``snapshot_seq`` and ``snapshot_at``."""
    return create_small_df(
        spark, f"{TABLE_SCHEMA}, seq BIGINT, micros BIGINT", positions
    ).selectExpr(
        *TABLE_KEY, "seq AS snapshot_seq", "timestamp_micros(micros) AS snapshot_at"
    )


def columns_to_df(
    spark: SparkSession, sql_types: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    """Build catalog rows for each table's columns; the inverse of ``collect_declared_types``."""
    columns = [
        (*split_table_name(table), name, ordinal, sql_type)
        for table, column_types in sql_types.items()
        for ordinal, (name, sql_type) in enumerate(column_types.items(), 1)
    ]
    return create_small_df(spark, COLUMN_SCHEMA, columns)


def get_base_type(sql_type: str) -> str:
    """Return the uppercase SQL type without parameters: ``datetime(6)`` becomes ``DATETIME``."""
    return sql_type.partition("(")[0].upper()


def collect_declared_types(columns: DataFrame) -> dict[str, dict[str, str]]:
    """Map each ``db.table`` to its column names and uppercase SQL types, in column order."""
    sql_types: dict[str, dict[str, str]] = defaultdict(dict)
    for row in sorted(
        collect_metadata(columns, "columns"), key=lambda row: row.ordinal_no
    ):
        sql_types[f"{row.db_name}.{row.table_name}"][
            row.column_name
        ] = row.sql_type.upper()
    return sql_types
