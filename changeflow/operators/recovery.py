"""Recover deleted rows and roll back accidental changes to source tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, max_by

from changeflow.functions.clock import instant_from_seconds
from changeflow.functions.json_values import parse_json_objects
from changeflow.operators.history import compute_net_changes
from changeflow.plans.frames import latest_per_key
from changeflow.plans.lookup import broadcast_if_small
from changeflow.plans.skew import salted_join
from changeflow.sources.change_records import ROW_KEY
from changeflow.storage.workspace import Workspace


def find_recoverable_rows(
    changes: DataFrame, snapshot_rows: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return rows whose latest change is a delete, each with the best available image to restore.

    ``image_source`` is the first source with a valid image, in priority order: the ``delete``
    record, an earlier ``log`` record, the ``snapshot``, or ``none``.
    """
    events = changes.selectExpr(
        *ROW_KEY,
        "seq AS deleted_seq",
        "if(action = 'delete', (ts_sec, before_image), NULL) AS deletion",
    )
    latest_deletes = latest_per_key(events, ROW_KEY, ["deleted_seq"]).filter(
        "deletion IS NOT NULL"
    )
    deleted = workspace.save(
        _nullify_invalid_json(
            latest_deletes.select(*ROW_KEY, "deleted_seq", "deletion.*"), "before_image"
        )
    )

    # Few deletes lack an image. Materialize them to get their size, so a broadcast can avoid shuffling the log.
    missing_images = broadcast_if_small(
        workspace.save(
            deleted.filter("before_image IS NULL").select(*ROW_KEY, "deleted_seq")
        )
    )
    log_images = salted_join(
        changes.select(*ROW_KEY, "seq", "after_image"), missing_images, ROW_KEY, "seq"
    )
    from_log = (
        _nullify_invalid_json(log_images.filter("seq < deleted_seq"), "after_image")
        .filter("after_image IS NOT NULL")
        .groupBy(*ROW_KEY)
        .agg(max_by("after_image", "seq").alias("after_image"))
    )
    from_snapshot = _nullify_invalid_json(
        snapshot_rows.join(missing_images, ROW_KEY, "left_semi"), "row_image"
    )
    return (
        deleted.join(from_log, ROW_KEY, "left")
        .join(from_snapshot, ROW_KEY, "left")
        .withColumn("deleted_at", instant_from_seconds("ts_sec"))
        .selectExpr(
            *ROW_KEY,
            "deleted_seq",
            "deleted_at",
            """CASE
                 WHEN before_image IS NOT NULL THEN 'delete'
                 WHEN after_image IS NOT NULL THEN 'log'
                 WHEN row_image IS NOT NULL THEN 'snapshot'
                 ELSE 'none'
               END AS image_source""",
            "coalesce(before_image, after_image, row_image) AS row_image",
        )
    )


def _nullify_invalid_json(df: DataFrame, image_column: str) -> DataFrame:
    """Set ``image_column`` to null unless it contains a single complete JSON object."""
    valid_image = expr(f"if(_parsed IS NULL, NULL, {image_column})")
    return (
        parse_json_objects(df, _parsed=image_column)
        .withColumn(image_column, valid_image)
        .drop("_parsed")
    )


def build_rollback_changes(
    changes: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Build one compensating change per row to roll back the statements run in ``[start, end)``.

    ``changed_since`` flags rows with later changes that the rollback would overwrite.
    """
    statement_time = col("ts_sec")
    in_range = (statement_time >= int(start.timestamp())) & (
        statement_time < int(end.timestamp())
    )
    latest_seqs = (
        changes.filter("action <> 'other'")
        .groupBy(*ROW_KEY)
        .agg(F.max("seq").alias("newest_seq"))
    )
    return (
        compute_net_changes(changes.filter(in_range), ROW_KEY)
        .join(latest_seqs, ROW_KEY)
        .selectExpr(
            *ROW_KEY,
            "CASE net_op WHEN 'c' THEN 'd' WHEN 'd' THEN 'c' ELSE 'u' END AS undo_op",
            "n_changes AS n_undone",
            "newest_seq > last_seq AS changed_since",
            "before_image AS restore_image",
        )
    )
