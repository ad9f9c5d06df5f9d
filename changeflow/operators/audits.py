"""Schema-agnostic audits of the JSON row images of any table.

Field values are compared as strings, so ``1.50`` equals ``1.5`` and JSON field order and formatting
are ignored. Case, whitespace and Unicode normalization form within a value are significant.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, map_entries, max_by, transform_values

from changeflow.functions.json_values import (
    to_string_map,
    fields_at,
    json_type,
    parse_json_objects,
)
from changeflow.operators.mirror import get_latest_states
from changeflow.plans.frames import with_columns_computed_once
from changeflow.plans.ordered import lag_value, with_window_measures
from changeflow.sources.catalog import TABLE_KEY
from changeflow.sources.change_records import ROW_KEY
from changeflow.storage.workspace import Workspace

_FIELD_DIFFERS_SQL = (
    "name -> NOT try_element_at(old, name) <=> try_element_at(new, name)"
)
_CHANGED_FIELDS_SQL = (
    f"filter(array_union(map_keys(old), map_keys(new)), {_FIELD_DIFFERS_SQL})"
)
_SHARED_FIELD_DIFFERS_SQL = (
    f"exists(array_intersect(map_keys(old), map_keys(new)), {_FIELD_DIFFERS_SQL})"
)


def _with_image_maps(df: DataFrame, old: Column | str, new: Column | str) -> DataFrame:
    """Parse two JSON images into string map columns ``old`` and ``new`` (null if malformed)."""
    parsed = parse_json_objects(df, _old=old, _new=new)
    return with_columns_computed_once(
        parsed, old=to_string_map("_old"), new=to_string_map("_new")
    )


def find_field_changes(changes: DataFrame) -> DataFrame:
    """Return one row per changed field of each update. Missing fields are treated as null."""
    updates = changes.filter("action = 'update' AND before_image <> after_image")
    deduplicated = updates.select(
        "seq", *ROW_KEY, "before_image", "after_image"
    ).distinct()
    field_changes_sql = f"""transform({_CHANGED_FIELDS_SQL}, name -> (
                  name AS field_name,
                  try_element_at(old, name) AS old_text,
                  try_element_at(new, name) AS new_text))"""
    return _with_image_maps(deduplicated, "before_image", "after_image").selectExpr(
        "seq", *ROW_KEY, f"inline({field_changes_sql})"
    )


def detect_change_gaps(changes: DataFrame) -> DataFrame:
    """Find changes inconsistent with the row's previous change, which indicates a gap in the log."""
    writes = changes.filter("action <> 'other'").selectExpr(
        *ROW_KEY, "seq", "before_image", "(seq, action, after_image) AS this"
    )
    with_prior = with_window_measures(
        writes, ROW_KEY, ["seq"], drop_copies=True, prior=lag_value("this")
    )
    # Nearly all before images match the previous after image exactly, so filter them out before parsing.
    candidates = with_prior.filter(
        "(this.action = 'create') <> (prior.action = 'delete')"
        " OR this.action <> 'create' AND before_image <> prior.after_image"
    )
    finding_sql = f"""CASE
                    WHEN this.action = 'create' THEN 'create_on_live'
                    WHEN prior.action = 'delete' THEN 'change_on_deleted'
                    WHEN {_SHARED_FIELD_DIFFERS_SQL} THEN 'image_mismatch'
                  END AS finding"""
    return (
        _with_image_maps(candidates, "prior.after_image", "before_image")
        .selectExpr("seq", *ROW_KEY, "prior.seq AS prev_seq", finding_sql)
        .filter("finding IS NOT NULL")
    )


def reconcile_snapshot(
    snapshot_rows: DataFrame, covered_changes: DataFrame
) -> DataFrame:
    """Compare the snapshot with the latest changes it covers and return a ``verdict`` per row."""
    snapshot = snapshot_rows.withColumnRenamed("row_image", "snapshot_image")
    joined = get_latest_states(covered_changes).join(snapshot, ROW_KEY, "left")
    verdict_sql = f"""CASE
                    WHEN is_tombstone THEN if(snapshot_image IS NULL, 'match', 'unexpected')
                    WHEN snapshot_image IS NULL THEN 'missing'
                    WHEN old IS NULL OR new IS NULL THEN 'unreadable'
                    WHEN size({_CHANGED_FIELDS_SQL}) > 0 THEN 'different'
                    ELSE 'match'
                  END AS verdict"""
    return _with_image_maps(joined, "row_image", "snapshot_image").selectExpr(
        *ROW_KEY, "last_seq", verdict_sql
    )


def detect_schema_changes(
    changes: DataFrame, columns: DataFrame, workspace: Workspace
) -> DataFrame:
    """List the fields and JSON types in each table's after images, with their log position ranges.

    A field with no ``declared_type`` was added, one that is not ``in_latest`` was dropped, and one
    with two non-null types changed type.
    """
    field_types = map_entries(
        transform_values(fields_at("_image"), lambda _name, value: json_type(value))
    )
    images = parse_json_objects(changes, _image="after_image").filter(
        "_image IS NOT NULL"
    )
    # Most records of a table share a few schemas, so aggregate by schema before exploding the fields.
    schema_stats = workspace.save(
        images.groupBy(*TABLE_KEY, field_types.alias("shape")).agg(
            count_distinct("seq").alias("n_records"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
    )
    latest_fields = schema_stats.groupBy(*TABLE_KEY).agg(
        max_by("shape.key", "last_seq").alias("names")
    )
    latest_fields = latest_fields.selectExpr(
        *TABLE_KEY, "explode(names) AS field_name", "true AS in_latest"
    )
    declared_fields = columns.selectExpr(
        *TABLE_KEY, "column_name AS field_name", "upper(sql_type) AS declared_type"
    )
    field_key = [*TABLE_KEY, "field_name"]
    return (
        schema_stats.selectExpr("*", "inline(shape) AS (field_name, json_type)")
        .groupBy(*field_key, "json_type")
        .agg(
            F.sum("n_records").alias("n_records"),
            F.min("first_seq").alias("first_seq"),
            F.max("last_seq").alias("last_seq"),
        )
        .join(declared_fields, field_key, "left")
        .join(latest_fields, field_key, "left")
        .fillna({"in_latest": False})
    )
