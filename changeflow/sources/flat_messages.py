"""Parse flat envelopes, the format that the capture job publishes."""

from __future__ import annotations

from pyspark.sql import DataFrame

from changeflow.functions.json_values import (
    integer_at,
    object_at,
    string_at,
    parse_json_objects,
)

# Maps each envelope column to its typed extractor and JSON path.
FLAT_SCHEMA = {
    "db_name": (string_at, "$.database"),
    "table_name": (string_at, "$.table"),
    "before": (object_at, "$.before"),
    "after": (object_at, "$.after"),
    "op": (string_at, "$.op"),
    "ts": (integer_at, "$.ts"),
}


def with_flat_fields(df: DataFrame, json_col: str = "payload") -> DataFrame:
    """Add the envelope columns to every message, with nulls for missing fields.

    Only top-level fields are read, so a row image column named ``table`` or ``ts`` cannot be
    mistaken for an envelope field. Columns that the caller does not use are never extracted.
    """
    fields = {
        name: extract("_envelope", path)
        for name, (extract, path) in FLAT_SCHEMA.items()
    }
    return (
        parse_json_objects(df, _envelope=json_col).withColumns(fields).drop("_envelope")
    )


def parse_flat_messages(df: DataFrame, json_col: str = "payload") -> DataFrame:
    """Add the envelope columns and drop messages without a table name."""
    return with_flat_fields(df, json_col).filter("table_name IS NOT NULL")
