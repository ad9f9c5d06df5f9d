"""State transitions and time-in-state metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    isnotnull,
    struct,
    when,
)

from changeflow.functions.json_values import field_path, string_at, parse_json_objects
from changeflow.plans.ordered import lead_value, lag_value, with_window_measures
from changeflow.storage.workspace import Workspace


def find_state_runs(
    events: DataFrame, order_by: Sequence[str], workspace: Workspace
) -> DataFrame:
    """Return the first event of each run of consecutive equal ``state`` values per ``row_id``.

    Duplicate events are dropped. ``state`` must never be null. ``next`` is the first event of the
    following run, if any.
    """
    events = workspace.save(events)
    with_previous = with_window_measures(
        events, ["row_id"], order_by, drop_copies=True, _prior=lag_value("state")
    )
    run_starts = with_previous.filter("NOT state <=> _prior").drop("_prior")
    run_starts = workspace.save(run_starts).withColumn(
        "_event", struct(*events.columns)
    )
    return with_window_measures(
        run_starts, ["row_id"], order_by, next=lead_value("_event")
    ).drop("_event")


def status_transitions(
    changes: DataFrame, field: str, workspace: Workspace
) -> DataFrame:
    """Compute transition counts and time in each status for a string field of one table.

    ``n_stays`` counts runs of consecutive changes with the same ``status``, including null. A run's
    ``outcome`` is moved, deleted or open. Non-delete changes with an unparseable after image are
    skipped because their status is unknown.
    """
    is_delete = col("action") == "delete"
    status = when(~is_delete, string_at("_image", field_path(field)))
    state = struct(is_delete.alias("deleted"), status.alias("status"))
    events = (
        parse_json_objects(changes, _image="after_image")
        .filter(is_delete | isnotnull("_image"))
        .select("row_id", "seq", "ts_sec", state.alias("state"))
    )
    state_runs = find_state_runs(events, ["seq"], workspace).filter("NOT state.deleted")
    return (
        state_runs.selectExpr(
            "row_id",
            "state.status",
            "CASE WHEN next IS NULL THEN 'open' WHEN next.state.deleted THEN 'deleted' "
            "ELSE 'moved' END AS outcome",
            "next.state.status AS next_status",
            "if(next.ts_sec < ts_sec, 0, try_subtract(next.ts_sec, ts_sec)) AS seconds",
        )
        .groupBy("status", "outcome", "next_status")
        .agg(
            count("*").alias("n_stays"),
            count_distinct("row_id").alias("n_rows"),
            count("seconds").alias("n_timed"),
            avg("seconds").alias("mean_seconds"),
            F.max("seconds").alias("max_seconds"),
        )
    )
