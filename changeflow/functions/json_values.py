"""Strict, lossless JSON parsing and field extraction.

Values are stored as variants to preserve decimal precision, whereas ``get_json_object`` and
``from_json`` convert through a double. There is no type coercion: missing values, JSON nulls and
type mismatches all return null, and malformed JSON never fails a job.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    call_function,
    coalesce,
    concat,
    expr,
    is_variant_null,
    isnotnull,
    lit,
    lower,
    map_filter,
    map_keys,
    schema_of_variant,
    substring_index,
    transform_values,
    try_parse_json,
    try_to_binary,
    try_variant_get,
    when,
)
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    DecimalType,
    IntegralType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from changeflow.plans.frames import with_columns_computed_once

ColumnOrName = Column | str

# Make ``to_json`` write timestamps with microsecond precision, regardless of session time zone.
JSON_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Randomly generated per process so that input data cannot spoof the sentinel.
_END_SENTINEL = uuid.uuid4().hex[:16]
_ISO_INSTANT_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)\z"
)
_PLAIN_DECIMAL_FORMAT = "0." + "#" * 340


def parse_json_objects(df: DataFrame, **json_cols: ColumnOrName) -> DataFrame:
    """Parse each JSON column into a variant column, null unless the input is exactly one object.

    Spark's parser ignores trailing content after the first value. To detect it, the input is
    wrapped in a two-element array ending in a sentinel, which trailing content shifts or breaks.
    Objects with duplicate keys are ambiguous, and Spark also treats them as malformed by default.
    """
    prefix = lit("[")
    suffix = lit(f',"{_END_SENTINEL}"]')
    wrapped_cols = {
        f"_pair_{name}": try_parse_json(concat(prefix, json_col, suffix))
        for name, json_col in json_cols.items()
    }
    object_cols = {
        name: when(
            try_variant_get(wrapped_col, "$[1]", "string") == _END_SENTINEL,
            object_at(wrapped_col, "$[0]"),
        )
        for name, wrapped_col in zip(json_cols, wrapped_cols, strict=True)
    }
    return with_columns_computed_once(
        with_columns_computed_once(df, **wrapped_cols), **object_cols
    ).drop(*wrapped_cols)


def to_json(value: ColumnOrName, keep_nulls: bool = False) -> Column:
    """Serialize a struct or map to JSON, omitting null struct fields unless ``keep_nulls``."""
    return F.to_json(
        value,
        {**JSON_TIMESTAMP_OPTIONS, "ignoreNullFields": str(not keep_nulls).lower()},
    )


def _variant_type_at(value: ColumnOrName, path: str) -> Column:
    return schema_of_variant(
        value if path == "$" else try_variant_get(value, path, "variant")
    )


def object_at(value: ColumnOrName, path: str = "$") -> Column:
    is_object = isnotnull(try_variant_get(value, path, "struct<>"))
    return when(is_object, try_variant_get(value, path, "variant"))


def string_at(value: ColumnOrName, path: str = "$") -> Column:
    return when(
        _variant_type_at(value, path) == "STRING",
        try_variant_get(value, path, "string"),
    )


def integer_at(value: ColumnOrName, path: str = "$") -> Column:
    """Extract a 64-bit integer written without a fractional part or exponent."""
    return when(
        _variant_type_at(value, path) == "BIGINT",
        try_variant_get(value, path, "bigint"),
    )


def boolean_at(value: ColumnOrName, path: str = "$") -> Column:
    return when(
        _variant_type_at(value, path) == "BOOLEAN",
        try_variant_get(value, path, "boolean"),
    )


def number_at(value: ColumnOrName, path: str, sql_type: str) -> Column:
    """Extract a number as ``sql_type``, rounded half up to its scale, or null on overflow."""
    is_number = _variant_type_at(value, path).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    return when(is_number, try_variant_get(value, path, sql_type))


def instant_at(value: ColumnOrName, path: str = "$") -> Column:
    """Parse an ISO 8601 timestamp. Return null if it has neither ``Z`` nor a UTC offset."""
    text = try_variant_get(value, path, "string")
    return when(text.rlike(_ISO_INSTANT_PATTERN), text.try_cast("timestamp_ltz"))


def field_path(name: str) -> str:
    return f'$["{name}"]'


def is_integer(value: ColumnOrName) -> Column:
    """Check whether a value is an integer, including one too large for ``integer_at``."""
    return schema_of_variant(value).rlike(r"^(BIGINT|DECIMAL\((19|[23]\d),0\))")


def extract_typed_field(value: ColumnOrName, field: StructField) -> Column:
    """Deserialize ``field`` by name and data type from an object written by ``to_json``."""
    path = field_path(field.name)
    data_type = field.dataType
    if isinstance(data_type, StringType):
        return string_at(value, path)
    if isinstance(data_type, IntegralType):
        return integer_at(value, path).try_cast(data_type)
    if isinstance(data_type, DecimalType):
        return number_at(value, path, data_type.simpleString())
    if isinstance(data_type, BooleanType):
        return boolean_at(value, path)
    if isinstance(data_type, BinaryType):
        return try_to_binary(string_at(value, path), lit("base64"))
    if isinstance(data_type, TimestampType):
        return instant_at(value, path)
    if isinstance(data_type, DateType | TimestampNTZType):
        return string_at(value, path).try_cast(data_type)
    return try_variant_get(value, path, data_type.simpleString())


def text_at(value: ColumnOrName, path: str = "$") -> Column:
    """Extract a scalar as a string, with numbers in plain decimal notation (1.50 is ``1.5``)."""
    # Only numbers written with an exponent are stored as doubles.
    double_value = try_variant_get(value, path, "double")
    decimal_text = call_function(
        "format_number", double_value, lit(_PLAIN_DECIMAL_FORMAT)
    )
    text = try_variant_get(value, path, "string")
    return when(_variant_type_at(value, path) == "DOUBLE", decimal_text).otherwise(text)


def json_type(value: ColumnOrName) -> Column:
    """Return the JSON type name: string, number, boolean, null, object or array."""
    variant_type = lower(substring_index(schema_of_variant(value), "<", 1))
    type_name = when(
        variant_type.isin("string", "boolean", "object", "array"), variant_type
    )
    return type_name.when(is_variant_null(value), "null").otherwise("number")


def fields_at(value: ColumnOrName, path: str = "$") -> Column:
    """Extract an object as a map from field name to variant."""
    return try_variant_get(value, path, "map<string,variant>")


def field_count(value: ColumnOrName, path: str = "$") -> Column:
    return array_size(map_keys(fields_at(value, path)))


def to_string_map(value: ColumnOrName) -> Column:
    """Convert an object to a string map using ``text_at``. JSON nulls become SQL nulls."""
    return transform_values(fields_at(value), lambda _name, field: text_at(field))


def drop_null_fields(fields: ColumnOrName) -> Column:
    """Drop null values from a map of variants. Return an empty map if the input is null."""
    non_null_fields = map_filter(
        fields, lambda _name, field: isnotnull(field) & ~is_variant_null(field)
    )
    return coalesce(non_null_fields, expr("cast(map() AS MAP<STRING, VARIANT>)"))
