"""Parse and validate a text log of standard change envelopes, one JSON object per line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from changeflow.functions.json_values import (
    field_path,
    integer_at,
    object_at,
    string_at,
    parse_json_objects,
)
from changeflow.plans.frames import with_columns_computed_once, earliest_per_key

POSITION_COLUMNS = ["log_file", "log_pos", "log_row"]
POSITION_SCHEMA = "log_file STRING, log_pos BIGINT, log_row BIGINT"

# Maps each envelope column to its typed extractor and JSON path.
ENVELOPE_SCHEMA = {
    "op": (string_at, "$.op"),
    "before": (object_at, "$.before"),
    "after": (object_at, "$.after"),
    "db_name": (string_at, "$.source.db"),
    "table_name": (string_at, "$.source.table"),
    "log_file": (string_at, "$.source.file"),
    "log_pos": (integer_at, "$.source.pos"),
    "log_row": (integer_at, "$.source.row"),
    "source_ts_ms": (integer_at, "$.source.ts_ms"),
    "ts_ms": (integer_at, "$.ts_ms"),
}

_REJECT_REASON = """
    CASE
      WHEN payload IS NULL OR trim(payload) = '' THEN 'empty'
      WHEN _envelope IS NULL THEN 'not_object'
      WHEN op IS NULL OR op NOT IN ('c', 'u', 'd', 'r') THEN 'bad_op'
      WHEN db_name IS NULL OR table_name IS NULL OR log_file IS NULL
        OR log_pos IS NULL OR log_row IS NULL THEN 'bad_source'
      WHEN if(op = 'd', before, after) IS NULL THEN 'no_image'
    END"""


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``payload`` into envelope columns, with a ``reason`` if it is invalid."""
    fields = {
        name: extract("_envelope", path)
        for name, (extract, path) in ENVELOPE_SCHEMA.items()
    }
    parsed_df = with_columns_computed_once(
        parse_json_objects(lines, _envelope="payload"), **fields
    )
    return parsed_df.selectExpr("*", f"{_REJECT_REASON} AS reason").drop("_envelope")


def get_valid_lines(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter("reason IS NULL").drop("reason")


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the invalid lines with their original columns and the rejection reason."""
    return parsed_df.filter("reason IS NOT NULL").drop(*ENVELOPE_SCHEMA)


def deduplicate_by_position(changes_df: DataFrame) -> DataFrame:
    """Drop redelivered lines, keeping the lowest ``line_id`` for each log position.

    Every column is shuffled, so select only the required columns first.
    """
    return earliest_per_key(changes_df, POSITION_COLUMNS, ["line_id"])


def changed_image(before_col: str = "before", after_col: str = "after") -> Column:
    """Return the before image for deletes and the after image otherwise."""
    return expr(f"if(op = 'd', {before_col}, {after_col})")


def changed_row_id(key: str = "id") -> Column:
    """Extract the integer ``key`` field from the ``changed_image``."""
    return integer_at(changed_image(), field_path(key))
