"""Redact the values of deleted rows from a stored change log while preserving its structure.

Deleting a person's row leaves all its earlier images in the change log. The redacted log retains
every change at its original position, so replaying it produces the same set of rows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    bitwise_not,
    coalesce,
    col,
    explode,
    lit,
    map_filter,
    parse_json,
    struct,
    to_json,
    transform_values,
    when,
)

from changeflow.functions.json_values import field_path, fields_at, integer_at
from changeflow.plans.skew import salted_join
from changeflow.sources.catalog import is_table
from changeflow.sources.envelope_lines import (
    POSITION_COLUMNS,
    changed_row_id,
    parse_lines,
)
from changeflow.storage.workspace import Workspace, write_table


def erase_deleted(
    lines: DataFrame,
    parent_table: str,
    foreign_keys: Mapping[str, str],
    output: str,
    quarantine_path: str,
    key_field: str = "id",
) -> DataFrame:
    """Write valid lines to a new folder, redacting deleted rows and the lines that reference them.

    A line is redacted if it belongs to a ``parent_table`` row whose latest change is a delete, or
    if its before or after image references such a row through ``foreign_keys`` (table to column).
    Redacted lines are flagged ``erased`` and their images retain only ``key_field``. Other lines
    are unchanged. Invalid lines cannot be redacted and are written to ``quarantine_path``.
    """
    lines = lines.drop("erased")
    parent_id = when(is_table(parent_table), changed_row_id(key_field))
    referenced_ids = [
        when(is_table(table), integer_at(image_column, field_path(column)))
        for table, column in foreign_keys.items()
        for image_column in ("before", "after")
    ]
    with Workspace(lines.sparkSession, "erasure") as workspace:
        # Parse the log once to build an ID index. Only lines that need redaction are parsed again.
        index = parse_lines(lines).select(
            "line_id",
            "reason",
            struct(*POSITION_COLUMNS, bitwise_not("line_id").alias("tie"), "op").alias(
                "change"
            ),
            parent_id.alias("parent_id"),
            array_distinct(array_compact(array(parent_id, *referenced_ids))).alias(
                "mentioned"
            ),
        )
        index = workspace.save(index)
        valid_index = index.filter("reason IS NULL")
        changes_by_parent = valid_index.dropna(subset="parent_id").groupBy("parent_id")
        deleted_parents = changes_by_parent.agg(
            F.max("change").op.alias("last_op")
        ).filter("last_op = 'd'")
        references = valid_index.select(
            "line_id", explode("mentioned").alias("parent_id")
        )
        ids_to_erase = salted_join(
            references, deleted_parents, ["parent_id"], "line_id"
        ).select("line_id")

        invalid_index = index.filter("reason IS NOT NULL").select("line_id", "reason")
        write_table(lines.join(invalid_index, "line_id"), quarantine_path)
        erased_flags = ids_to_erase.distinct().withColumn("erased", lit(True))
        valid_lines = lines.join(invalid_index, "line_id", "left_anti").join(
            erased_flags, "line_id", "left"
        )
        payload = when(col("erased"), _redact_images(key_field)).otherwise(
            col("payload")
        )
        return write_table(
            valid_lines.withColumn("payload", payload).fillna({"erased": False}), output
        )


def _redact_images(key_field: str) -> Column:
    def redact_image(name: Column, value: Column) -> Column:
        key_json = to_json(
            map_filter(fields_at(value), lambda field, _value: field == key_field)
        )
        return coalesce(when(name.isin("before", "after"), parse_json(key_json)), value)

    return to_json(transform_values(fields_at(parse_json("payload")), redact_image))
