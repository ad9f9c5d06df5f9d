"""Adapt standard envelopes published by CDC connectors for the capture and replicate jobs.

Use either function with ``Log.reshaped``. Both pack a MySQL binlog position into one ``seq``: the
file number in the high bits, and the event's byte offset plus the row index in the low bits. Every
row takes up at least one byte of its event, so that sum never reaches the next event's offset.

Lines are deduplicated by position, keeping the first. A line that is not a valid change, or whose
position cannot be packed, is passed through in a form that the jobs quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnotnull
from pyspark.sql.types import StructType

from changeflow.functions.clock import floor_div, instant_from_millis
from changeflow.functions.json_values import extract_typed_field
from changeflow.operators.temporals import counted_envelope_image, with_temporal_types
from changeflow.plans.frames import (
    as_schema,
    with_columns_computed_once,
    earliest_per_key,
)
from changeflow.sources.catalog import TableKeys, is_table
from changeflow.sources.envelope_lines import changed_image, parse_lines

_FILE_NUMBER = "try_cast(substring_index(log_file, '.', -1) AS BIGINT)"
_OFFSET = "try_add(log_pos, log_row)"
_POSITION_IN_RANGE = (
    f"{_FILE_NUMBER} BETWEEN 0 AND {2**23 - 1} AND {_OFFSET} BETWEEN 0 AND {2**40 - 1}"
)
_OP_NAME = (
    "decode(op, 'c', 'CREATE', 'u', 'UPDATE', 'd', 'DELETE', 'r', 'READ') AS op_name"
)


def as_change_records(
    lines: DataFrame, columns: DataFrame, keys: TableKeys = TableKeys()
) -> DataFrame:
    """Convert lines to raw change records, encoding declared temporal columns as in a snapshot.

    An invalid line has the rejection reason as its topic and the raw payload as its after image.
    """
    parsed_df = with_temporal_types(_deduplicate_lines(lines), columns)
    image_cols = {
        f"_{side}": counted_envelope_image(side) for side in ("before", "after")
    }
    return with_columns_computed_once(parsed_df, **image_cols).select(
        "seq",
        expr("coalesce(reason, concat_ws('.', 'log', db_name, table_name)) AS topic"),
        keys.row_id(changed_image("_before", "_after")).alias("row_id"),
        expr(_OP_NAME),
        floor_div(col("source_ts_ms"), 1000).alias("ts_sec"),
        expr("to_json(_before) AS before_image"),
        expr("if(reason IS NULL, to_json(_after), payload) AS after_image"),
        expr("arrived_at AS read_at"),
    )


def as_keyed_log(lines: DataFrame, table: str, schema: StructType | str) -> DataFrame:
    """Convert the lines of one ``db.table`` to a keyed change log typed by ``schema``.

    An invalid line has a ``reason``, its ``payload`` and a null ``seq``.
    """
    image_cols = [
        extract_typed_field(side, field).alias(f"{side}_{field.name}")
        for side in ("before", "after")
        for field in as_schema(schema)
    ]
    return (
        _deduplicate_lines(lines)
        .filter(is_table(table) | isnotnull("reason"))
        .select(
            "seq",
            expr("if(op = 'r', 'c', op) AS op"),
            *image_cols,
            instant_from_millis("source_ts_ms").alias("changed_at"),
            "reason",
            "payload",
        )
    )


def _deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Return the first line per ``seq`` and all invalid lines. Only invalid ones keep a payload."""
    reason = expr(f"coalesce(reason, if({_POSITION_IN_RANGE}, NULL, 'bad_position'))")
    sequenced_df = (
        parse_lines(lines)
        .withColumn("reason", reason)
        .selectExpr(
            "* EXCEPT (payload)",
            f"if(reason IS NULL, shiftleft({_FILE_NUMBER}, 40) + {_OFFSET}, NULL) AS seq",
            "if(reason IS NULL, NULL, payload) AS payload",
            "if(reason IS NULL, NULL, line_id) AS _unusable",
        )
    )
    return earliest_per_key(sequenced_df, ["seq", "_unusable"], ["line_id"])
