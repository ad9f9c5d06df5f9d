"""Convert decoded log records from multiple tables into a *change DataFrame*.

A change DataFrame has one row per change, with the columns in ``CHANGE_COLUMNS``:

``db_name, table_name, row_id``
    the key of the changed row.
``seq``
    the log position, and the only reliable ordering. The log may contain exact duplicates.
``op``
    the published operation code: ``c``, ``u``, ``d``, or any other operation name in lowercase.
``action``
    ``create``, ``update`` or ``delete``; ``other`` for anything else, such as a re-read row.
``before_image, after_image``
    the row as a JSON string, which may be missing or truncated.
``ts_sec, read_at``
    when the statement ran, in epoch seconds, and when its record was read.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from changeflow.sources.catalog import TABLE_KEY, TABLE_SCHEMA

RECORD_SCHEMA = (
    "seq BIGINT, topic STRING, row_id BIGINT, op_name STRING, ts_sec BIGINT, "
    "before_image STRING, after_image STRING, read_at TIMESTAMP"
)
ROW_KEY = [*TABLE_KEY, "row_id"]
ROW_KEY_SCHEMA = f"{TABLE_SCHEMA}, row_id BIGINT"
CHANGE_COLUMNS = [
    *ROW_KEY,
    "seq",
    "op",
    "action",
    "before_image",
    "after_image",
    "ts_sec",
    "read_at",
]

# Capture lag from statement execution to record read, in ms. Clock skew can make it negative.
LAG_MS = "try_subtract(unix_millis(read_at), try_multiply(ts_sec, 1000))"

# Map each write operation to its published code and its action.
_OP_CODES = {"create": "c", "insert": "c", "update": "u", "delete": "d"}
_ACTIONS = {
    "create": "create",
    "insert": "create",
    "update": "update",
    "delete": "delete",
}

_HAS_VALID_TOPIC = "topic RLIKE '^[^.]*[.][^.]+[.][^.]'"
_IS_VALID_RECORD = f"{_HAS_VALID_TOPIC} AND row_id IS NOT NULL AND op_name IS NOT NULL"
_TOPIC_SEGMENT_EXPRS = {
    "db_name": "substring_index(substring_index(topic, '.', 2), '.', -1)",
    "table_name": "substring_index(substring_index(topic, '.', 3), '.', -1)",
}


def with_table_from_topic(records: DataFrame) -> DataFrame:
    """Add ``db_name`` and ``table_name`` from a topic of the form ``server.db.table[.more]``.

    Both are null if either segment is missing or empty, as in a heartbeat topic.
    """
    table_exprs = [
        f"if({_HAS_VALID_TOPIC}, {sql}, NULL) AS {name}"
        for name, sql in _TOPIC_SEGMENT_EXPRS.items()
    ]
    return records.selectExpr("*", *table_exprs)


def normalize_op(records: DataFrame) -> DataFrame:
    """Derive the ``op`` and ``action`` columns from ``op_name``, ignoring case."""
    return records.selectExpr(
        "*",
        f"coalesce({_build_op_lookup_expr(_OP_CODES)}, lower(op_name)) AS op",
        f"coalesce({_build_op_lookup_expr(_ACTIONS)}, 'other') AS action",
    )


def _build_op_lookup_expr(op_mapping: Mapping[str, str]) -> str:
    entries = ", ".join(f"'{name}', '{value}'" for name, value in op_mapping.items())
    return f"try_element_at(map({entries}), lower(op_name))"


def get_valid_changes(records: DataFrame) -> DataFrame:
    """Build a change DataFrame from records with a valid topic, a row ID and an operation.

    Input columns and duplicate records are preserved: most aggregations are unaffected by
    duplicates, and the rest can deduplicate more cheaply after pruning columns.
    """
    table_exprs = [f"{sql} AS {name}" for name, sql in _TOPIC_SEGMENT_EXPRS.items()]
    return normalize_op(records.filter(_IS_VALID_RECORD).selectExpr("*", *table_exprs))


def get_invalid_records(records: DataFrame) -> DataFrame:
    """Return the records that ``get_valid_changes`` filters out, unchanged."""
    return records.filter(f"({_IS_VALID_RECORD}) IS NOT TRUE")
