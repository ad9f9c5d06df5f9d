"""Incremental materialized views over CDC tables. Each batch updates only the affected rows.

Updates use each row's stored state rather than a change's before image, so missing, duplicate and
late changes cannot corrupt the views.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit

from changeflow.functions.clock import epoch_micros
from changeflow.functions.json_values import extract_typed_field, parse_json_objects
from changeflow.operators.changelog import KeyedSchema, changes_to_upserts
from changeflow.operators.history import (
    ForeignKey,
    update_version_bounds,
    get_affected_versions,
)
from changeflow.operators.mirror import drop_tombstones, get_latest_states
from changeflow.plans.frames import cached, latest_per_key
from changeflow.plans.skew import salted_join
from changeflow.sources.catalog import is_table
from changeflow.sources.databases import CaptureSource, KeyedSource
from changeflow.storage.tables import KeyedTable, RunningTotals, StateTable
from changeflow.streaming.keyed_log import keyed_stream
from changeflow.streaming.mixed_log import consume_table_changes
from changeflow.streaming.runner import JobOptions, run_streams

_MONEY_TYPE = "DECIMAL(38,2)"


class _RowStates(StateTable):
    """The latest state of each row in a source table, projected to selected typed image fields."""

    def __init__(
        self, spark: SparkSession, path: str, table: str, field_types: Mapping[str, str]
    ):
        columns_ddl = "".join(
            f", `{name}` {sql_type}" for name, sql_type in field_types.items()
        )
        schema = f"row_id BIGINT, last_seq BIGINT, is_tombstone BOOLEAN{columns_ddl}"
        super().__init__(spark, path, schema, ["row_id"], ["last_seq"])
        self._is_own = is_table(table)
        self._fields = {
            name: extract_typed_field("_image", self.schema[name])
            for name in field_types
        }

    def merge(self, changes: DataFrame, batch: int) -> DataFrame:
        """Upsert the changes for this table and return the row states written by the batch."""
        states = get_latest_states(changes.filter(self._is_own))
        self.upsert(
            parse_json_objects(states, _image="row_image").withColumns(self._fields),
            batch,
        )
        return self.written_by(batch)


def maintain_totals(
    source: CaptureSource,
    table: str,
    group_by: str,
    amount_field: str,
    output: str,
    options: JobOptions,
) -> RunningTotals:
    """Maintain ``n_rows`` and the ``total`` of a monetary field, grouped by a string field.

    A row's previous values are retracted when it changes. Groups that become empty are retained
    with ``n_rows`` 0 so that downstream consumers can detect their removal.
    """
    spark = source.spark
    row_states = _RowStates(
        spark,
        options.state_path("rows"),
        table,
        {group_by: "STRING", amount_field: _MONEY_TYPE},
    )
    totals = RunningTotals(
        spark,
        output,
        f"`{group_by}` STRING, n_rows BIGINT, total {_MONEY_TYPE}",
        [group_by],
    )

    def to_deltas(states: DataFrame, sign: str) -> DataFrame:
        return drop_tombstones(states).selectExpr(
            f"`{group_by}`",
            f"{sign}1 AS n_rows",
            f"{sign}zeroifnull(`{amount_field}`) AS total",
        )

    def update_totals(changes: DataFrame, batch: int) -> None:
        incoming_states = row_states.merge(changes, batch)
        with cached(
            row_states.lookup(incoming_states.select("row_id"), before=batch)
        ) as old_states:
            new_states = latest_per_key(
                incoming_states.unionByName(old_states), ["row_id"], ["last_seq"]
            )
            totals.add(
                to_deltas(new_states, "+").unionByName(to_deltas(old_states, "-")),
                batch,
            )
        options.echo(totals.written_by, batch)

    consume_table_changes(source, [table], update_totals, options, drop_copies=False)
    return totals


def maintain_joined_view(
    source: CaptureSource,
    foreign_key: ForeignKey,
    child_fields: Sequence[str],
    parent_fields: Sequence[str],
    output: str,
    options: JobOptions,
) -> KeyedTable:
    """Maintain a left join of each child's string fields to its parent's, named ``parent_<field>``.

    Parent changes propagate to all children, and deleting a parent sets their ``has_parent`` to
    false. Deleted children are retained as tombstones; read the view with ``drop_tombstones``.
    """
    spark = source.spark
    child_types = {**dict.fromkeys(child_fields, "STRING"), foreign_key.field: "BIGINT"}
    children = _RowStates(
        spark, options.state_path("children"), foreign_key.child, child_types
    )
    parents = _RowStates(
        spark,
        options.state_path("parents"),
        foreign_key.parent,
        dict.fromkeys(parent_fields, "STRING"),
    )
    # Index of all current and former children of each parent, sorted by parent.
    child_index = StateTable(
        spark,
        options.state_path("families"),
        "parent BIGINT, row_id BIGINT",
        ["parent", "row_id"],
    )
    parent_columns_ddl = "".join(f", `parent_{name}` STRING" for name in parent_fields)
    view = KeyedTable(
        spark,
        output,
        f"{children.schema.toDDL()}, has_parent BOOLEAN{parent_columns_ddl}",
        ["row_id"],
    )

    def update_view(changes: DataFrame, batch: int) -> None:
        with cached(changes):
            changed_parents = parents.merge(changes, batch).selectExpr(
                "row_id AS parent"
            )
            changed_children = children.merge(changes, batch).select(
                foreign_key.field, "row_id"
            )
        child_index.upsert(changed_children.toDF("parent", "row_id").dropna(), batch)
        dependent_children = child_index.lookup(changed_parents, before=batch)
        affected_ids = changed_children.select("row_id").union(
            dependent_children.select("row_id")
        )
        with cached(affected_ids), cached(children.lookup(affected_ids)) as child_rows:
            parent_rows = parents.lookup(
                child_rows.select(col(foreign_key.field).alias("row_id")).dropna()
            )
            parent_rows = drop_tombstones(parent_rows).selectExpr(
                f"row_id AS `{foreign_key.field}`",
                "true AS has_parent",
                *[f"`{name}` AS `parent_{name}`" for name in parent_fields],
            )
            joined = salted_join(
                child_rows, parent_rows, [foreign_key.field], "row_id", "left"
            )
            view.upsert(joined.fillna({"has_parent": False}), batch)
        options.echo(view.written_by, batch)

    consume_table_changes(
        source,
        [foreign_key.child, foreign_key.parent],
        update_view,
        options,
        drop_copies=False,
    )
    return view


def maintain_history(
    source: KeyedSource,
    target: KeyedSchema,
    snapshot_at: datetime,
    output: str,
    options: JobOptions,
) -> KeyedTable:
    """Maintain an SCD Type 2 history of a keyed table whose log includes ``changed_at``.

    Each version is valid from ``seq`` and ``valid_from`` until ``to_seq`` and ``valid_to``. A late
    change shortens the validity interval it falls into. Deletes are stored as tombstones because
    they close versions that may still arrive; read the history with ``drop_tombstones``.
    """
    schema = target.extended(
        "seq BIGINT, is_tombstone BOOLEAN, valid_from TIMESTAMP, to_seq BIGINT, valid_to TIMESTAMP"
    )
    history = KeyedTable(source.spark, output, schema, [*target.keys, "seq"])

    def load_snapshot(snapshot_rows: DataFrame, batch: int) -> None:
        versions = snapshot_rows.selectExpr(
            "*",
            f"timestamp_micros({epoch_micros(snapshot_at)}) AS valid_from",
            "bigint(NULL) AS to_seq",
            "timestamp(NULL) AS valid_to",
        )
        history.upsert(versions, batch)

    def merge_batch(changes: DataFrame, batch: int) -> None:
        timestamped = changes.withColumnRenamed("changed_at", "valid_from")
        with cached(
            changes_to_upserts(timestamped, target, keep=["seq", "valid_from"])
        ) as upserts:
            # Filter out unaffected versions at scan time so that a long history is never shuffled.
            min_seq = upserts.agg(F.min("seq")).first()[0]
            may_change = isnull("to_seq") | (col("to_seq") >= lit(min_seq))
            with cached(
                history.keys_ever(upserts[target.keys], may_change, batch)
            ) as candidate_keys:
                stored_versions = history.lookup(candidate_keys, before=batch).filter(
                    may_change
                )
                with cached(
                    get_affected_versions(stored_versions, upserts, target.keys)
                ) as versions:
                    history.upsert(update_version_bounds(versions, target.keys), batch)
        options.echo(history.written_by, batch)

    run_streams(
        options, keyed_stream(source, target, load_snapshot, merge_batch, options)
    )
    return history
