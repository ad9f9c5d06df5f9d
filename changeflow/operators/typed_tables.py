"""Convert a table's JSON row images to typed columns, with support for schema evolution.

Evolution is additive: a table's layout only gains columns. Existing files therefore stay readable,
and a source schema change never requires a rewrite or a new snapshot:

- an undeclared field gets a string column that holds its text;
- a dropped field keeps its column, which is null from then on;
- values that no longer match their column's type can be kept as text in a rescue column.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    explode_outer,
    inline,
    is_variant_null,
    isnotnull,
    isnull,
    lit,
    struct,
    try_element_at,
    when,
)

from changeflow.functions import clock, json_values
from changeflow.functions.json_values import integer_at
from changeflow.plans.frames import (
    as_schema,
    collect_metadata,
    with_columns_computed_once,
    make_unique_name,
    create_small_df,
)
from changeflow.plans.lookup import broadcast_if_small
from changeflow.sources.catalog import TABLE_KEY, get_base_type

METADATA_COLUMNS = {"row_id": "BIGINT", "last_seq": "BIGINT", "is_tombstone": "BOOLEAN"}
USAGE_SCHEMA = (
    "column_name STRING, source_field STRING, origin STRING, data_type STRING, "
    "n_rows BIGINT, n_values BIGINT, last_value_seq BIGINT"
)


class _Conversion(NamedTuple):
    spark_type: str
    read: Callable[[Column], Column]


def _numeric_conversion(spark_type: str) -> _Conversion:
    return _Conversion(
        spark_type, lambda value: json_values.number_at(value, "$", spark_type)
    )


def _integer_conversion(
    spark_type: str, convert: Callable[[Column], Column]
) -> _Conversion:
    return _Conversion(spark_type, lambda value: convert(integer_at(value)))


# JSON value conversions by declared SQL type. Any other type is kept as text.
_CONVERSIONS = {
    "BIGINT": _Conversion("BIGINT", integer_at),
    "INT": _integer_conversion("INT", lambda value: value.try_cast("int")),
    "YEAR": _integer_conversion("INT", lambda value: value.try_cast("int")),
    "DECIMAL": _numeric_conversion("DECIMAL(27,6)"),
    "DOUBLE": _numeric_conversion("DOUBLE"),
    "BOOLEAN": _Conversion("BOOLEAN", json_values.boolean_at),
    "VARCHAR": _Conversion("STRING", json_values.string_at),
    "TEXT": _Conversion("STRING", json_values.string_at),
    "DATE": _integer_conversion("DATE", clock.date_from_days),
    "TIME": _integer_conversion("BIGINT", clock.time_of_day),
    "DATETIME": _integer_conversion("TIMESTAMP_NTZ", clock.wall_clock_from_micros),
    "TIMESTAMP": _integer_conversion("TIMESTAMP", clock.instant_from_micros),
}
_TEXT_CONVERSION = _Conversion("STRING", json_values.text_at)
_MAX_DECIMAL_DIGITS = 38


def _get_conversion(sql_type: str | None) -> _Conversion:
    """Return the conversion for a SQL type.

    Decimals keep their declared precision and scale, or fall back to text if the precision exceeds
    Spark's maximum.
    """
    if decimal_match := re.fullmatch(r"DECIMAL\((\d+)(, *\d+)?\)", sql_type or ""):
        return (
            _numeric_conversion(sql_type)
            if int(decimal_match[1]) <= _MAX_DECIMAL_DIGITS
            else _TEXT_CONVERSION
        )
    return _CONVERSIONS.get(get_base_type(sql_type or ""), _TEXT_CONVERSION)


class TypedColumn(NamedTuple):
    """A column read from a row image ``field``; its ``origin`` is declared, added or rescue."""

    name: str
    field: str
    origin: str
    sql_type: str | None = None

    @property
    def spark_type(self) -> str:
        return (
            self._conversion if self.origin == "declared" else _TEXT_CONVERSION
        ).spark_type

    def read(self, value: Column) -> Column:
        typed_value = self._conversion.read(value)
        return (
            when(isnull(typed_value), _TEXT_CONVERSION.read(value))
            if self.origin == "rescue"
            else typed_value
        )

    @property
    def _conversion(self) -> _Conversion:
        return _get_conversion(self.sql_type)


@dataclass
class TableLayout:
    """The data columns of a typed table, which follow ``METADATA_COLUMNS`` in its schema."""

    columns: list[TypedColumn]

    @classmethod
    def declared(cls, sql_types: Mapping[str, str]) -> TableLayout:
        layout = cls([])
        for field, sql_type in sql_types.items():
            layout._append(field, field, "declared", sql_type)
        return layout

    def grown(self, mismatched_fields: Iterable[str], rescue: bool) -> TableLayout:
        """Return a copy with columns added for the fields from ``find_mismatched_fields``."""
        evolved = TableLayout(list(self.columns))
        for field in sorted(mismatched_fields):
            existing_columns = [
                column for column in self.columns if column.field == field
            ]
            if not existing_columns:
                evolved._append(field, field, "added")
            elif rescue and existing_columns[-1].origin == "declared":
                evolved._append(
                    f"{field}_text", field, "rescue", existing_columns[-1].sql_type
                )
        return evolved

    @property
    def schema(self) -> str:
        types = {
            **METADATA_COLUMNS,
            **{column.name: column.spark_type for column in self.columns},
        }
        return ", ".join(f"`{name}` {spark_type}" for name, spark_type in types.items())

    def apply(self, row_states: DataFrame) -> DataFrame:
        """Parse one table's ``row_image`` into typed columns, all null if it is unparseable."""
        values = [
            column.read(try_element_at("_fields", lit(column.field))).alias(column.name)
            for column in self.columns
        ]
        return _with_parsed_fields(row_states).select(*METADATA_COLUMNS, *values)

    def usage(self, df: DataFrame) -> DataFrame:
        """Report each column's origin, non-null count and last log position with a value."""
        column_stats = [
            struct(
                *map(
                    lit, (column.name, column.field, column.origin, column.spark_type)
                ),
                count("*"),
                count(column.name),
                F.max(when(isnotnull(column.name), col("last_seq"))),
            )
            for column in self.columns
        ]
        usage = df.agg(array(column_stats).alias("usage")).select(inline("usage"))
        return usage.toDF(*as_schema(USAGE_SCHEMA).names)

    def _append(
        self, preferred_name: str, field: str, origin: str, sql_type: str | None = None
    ) -> None:
        """Add a column with a sanitized, case-insensitively unique name."""
        existing_names = [*METADATA_COLUMNS, *(column.name for column in self.columns)]
        name = make_unique_name(
            re.sub(r"\W", "_", preferred_name).lstrip("_") or "field", existing_names
        )
        self.columns.append(TypedColumn(name, field, origin, sql_type))


def _with_parsed_fields(row_states: DataFrame) -> DataFrame:
    parsed = json_values.parse_json_objects(row_states, _image="row_image")
    return with_columns_computed_once(parsed, _fields=json_values.fields_at("_image"))


def find_mismatched_fields(
    row_states: DataFrame, layouts: Mapping[str, TableLayout]
) -> dict[str, set[str]]:
    """Return the fields that do not match the layout of each ``db.table`` in ``row_states``.

    A field is mismatched if it is unknown, or has a value of the wrong type or out of range.
    """
    known_fields = {
        (table, column.field, column.sql_type or "")
        for table, layout in layouts.items()
        for column in layout.columns
    }
    field_types = create_small_df(
        row_states.sparkSession,
        "name STRING, field STRING, sql_type STRING",
        [*known_fields],
    )
    fields = _with_parsed_fields(row_states).select(
        concat_ws(".", *TABLE_KEY).alias("name"),
        explode_outer("_fields").alias("field", "value"),
    )
    value = col("value")
    sql_type = col("sql_type")
    is_mismatch = when(isnull(sql_type), True).when(is_variant_null(value), False)
    for type_name in sorted({type_name for *_, type_name in known_fields}):
        is_mismatch = is_mismatch.when(
            sql_type == type_name, isnull(_get_conversion(type_name).read(value))
        )
    joined = fields.join(broadcast_if_small(field_types), ["name", "field"], "left")
    mismatches = joined.select("name", when(is_mismatch, col("field"))).distinct()
    fields_by_table: dict[str, set[str]] = defaultdict(set)
    for table, field in collect_metadata(mismatches, "fields"):
        fields_by_table[table].update(() if field is None else [field])
    return fields_by_table
