"""Validate raw change records before a consumer applies them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from changeflow.functions.json_values import parse_json_objects
from changeflow.plans.lookup import broadcast_if_small
from changeflow.sources.catalog import TABLE_KEY
from changeflow.sources.change_records import normalize_op, with_table_from_topic

_NEEDS_BEFORE = "op IN ('u', 'd')"
_NEEDS_AFTER = "op IN ('c', 'u', 'read')"
_STATUS = f"""
    CASE
      WHEN db_name IS NULL THEN 'bad_topic'
      WHEN _known IS NULL THEN 'unknown_table'
      WHEN row_id IS NULL THEN 'no_key'
      WHEN op IS NULL OR NOT ({_NEEDS_BEFORE} OR {_NEEDS_AFTER}) THEN 'bad_op'
      WHEN {_NEEDS_BEFORE} AND _before IS NULL OR {_NEEDS_AFTER} AND _after IS NULL THEN 'bad_image'
      ELSE 'ok'
    END"""


def validate_records(records: DataFrame, tables: DataFrame) -> DataFrame:
    """Resolve each record's table and add a ``status``: ``ok`` or the first validation error."""
    normalized = normalize_op(with_table_from_topic(records))
    parsed = parse_json_objects(
        normalized,
        _before=expr(f"if({_NEEDS_BEFORE}, before_image, NULL)"),
        _after=expr(f"if({_NEEDS_AFTER}, after_image, NULL)"),
    )
    known_tables = broadcast_if_small(tables.selectExpr(*TABLE_KEY, "true AS _known"))
    return parsed.join(known_tables, TABLE_KEY, "left").selectExpr(
        *normalized.columns, f"{_STATUS} AS status"
    )
