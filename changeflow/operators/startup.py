"""CDC startup modes: start from an initial snapshot or from a log position.

``tables`` is always a DataFrame of catalog rows. A table's snapshot covers its changes up to and
including ``snapshot_seq``, so there is no gap between the snapshot and the changes after it.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from changeflow.functions.json_values import to_json
from changeflow.plans.frames import collect_metadata
from changeflow.plans.lookup import broadcast_if_small
from changeflow.sources.catalog import TABLE_KEY, SnapshotPosition
from changeflow.sources.change_records import CHANGE_COLUMNS, ROW_KEY

_MAX_TOPIC_FILTERS = 32


def table_to_snapshot_changes(
    df: DataFrame, key: str, position: SnapshotPosition
) -> DataFrame:
    """Convert each row of a typed table to a snapshot change record with a JSON after image."""
    return df.select(
        lit(position.db_name).alias("db_name"),
        lit(position.table_name).alias("table_name"),
        col(key).alias("row_id"),
        lit(position.seq).cast("long").alias("seq"),
        lit("r").alias("op"),
        lit(None).cast("string").alias("before_image"),
        to_json(struct("*")).alias("after_image"),
    )


def get_snapshot_changes(snapshot_rows: DataFrame, tables: DataFrame) -> DataFrame:
    """Return the stored snapshots of ``tables`` as changes at each snapshot's position and time."""
    positions = tables.select(*TABLE_KEY, "snapshot_seq", "snapshot_at")
    filtered = snapshot_rows.filter(
        _build_table_predicate(collect_metadata(tables.select(*TABLE_KEY), "tables"))
    )
    return filtered.join(broadcast_if_small(positions), TABLE_KEY).selectExpr(
        *ROW_KEY,
        "snapshot_seq AS seq",
        "'read' AS op",
        "'other' AS action",
        "cast(NULL AS STRING) AS before_image",
        "row_image AS after_image",
        "unix_seconds(snapshot_at) AS ts_sec",
        "snapshot_at AS read_at",
    )


def filter_after_snapshot(changes: DataFrame, tables: DataFrame) -> DataFrame:
    """Return the changes to ``tables`` after each table's snapshot position."""
    return _filter_by_snapshot_position(changes, tables, later=True)


def filter_up_to_snapshot(changes: DataFrame, tables: DataFrame) -> DataFrame:
    """Return the changes to ``tables`` at or before each table's snapshot position."""
    return _filter_by_snapshot_position(changes, tables, later=False)


def _filter_by_snapshot_position(
    changes: DataFrame, tables: DataFrame, later: bool
) -> DataFrame:
    """Filter changes by joining them to their table's snapshot position.

    The literal filters are logically redundant, but they enable predicate pushdown.
    """
    positions = tables.select(*TABLE_KEY, "snapshot_seq")
    catalog_rows = collect_metadata(positions, "tables")
    seq = col("seq")
    bounds = [table.snapshot_seq for table in catalog_rows] or [0]
    changes = changes.filter(
        _build_table_predicate(catalog_rows)
        & (seq > min(bounds) if later else seq <= max(bounds))
    )
    if "topic" in changes.columns and 0 < len(catalog_rows) <= _MAX_TOPIC_FILTERS:
        topic_substrings = [
            f".{table.db_name}.{table.table_name}" for table in catalog_rows
        ]
        changes = changes.filter(
            reduce(or_, map(col("topic").contains, topic_substrings))
        )
    joined = changes.join(broadcast_if_small(positions), TABLE_KEY)
    return joined.filter((seq > col("snapshot_seq")) == later).select(*CHANGE_COLUMNS)


def _build_table_predicate(tables: Sequence[Row]) -> Column:
    db_names, table_names = (
        sorted({table[key] for table in tables}) for key in TABLE_KEY
    )
    return col("db_name").isin(db_names) & col("table_name").isin(table_names)


def startup_initial(
    snapshot_rows: DataFrame, changes: DataFrame, tables: DataFrame
) -> DataFrame:
    """Union the snapshots of ``tables`` with all subsequent changes."""
    return get_snapshot_changes(snapshot_rows, tables).unionByName(
        filter_after_snapshot(changes, tables)
    )


def new_table_backfill(
    captured_tables: DataFrame,
    requested_tables: DataFrame,
    snapshot_rows: DataFrame,
    changes: DataFrame,
) -> DataFrame:
    """Return the snapshots and subsequent changes of requested tables that are not yet captured."""
    return startup_initial(
        snapshot_rows,
        changes,
        requested_tables.join(captured_tables, TABLE_KEY, "left_anti"),
    )


def get_log_end_position(log: DataFrame, position_cols: Sequence[str]) -> list | None:
    """Return the maximum position by ``position_cols``, or None if the log is empty."""
    end = log.agg(F.max(struct(*position_cols))).first()[0]
    return None if end is None else list(end)


def startup_latest(
    log: DataFrame, position_cols: Sequence[str], start: Sequence | None
) -> DataFrame:
    """Return the log records after ``start``, skipping the snapshot and earlier history.

    ``start`` is a position returned by ``get_log_end_position``.
    """
    if start is None:
        return log
    lower_bound = [
        lit(value).cast(log.schema[name].dataType).alias(name)
        for name, value in zip(position_cols, start, strict=True)
    ]
    # The first condition is implied by the second, but only the first can be pushed down.
    return log.filter(
        (col(position_cols[0]) >= start[0])
        & (struct(*position_cols) > struct(*lower_bound))
    )
