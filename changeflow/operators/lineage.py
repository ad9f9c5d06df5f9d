"""Lineage queries that follow transitive links between changes or rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, when

from changeflow.functions.json_values import integer_at, parse_json_objects
from changeflow.operators.history import ForeignKey
from changeflow.plans.graphs import find_connected_components, trace_to_roots
from changeflow.plans.ordered import last_non_null_before, with_window_measures
from changeflow.plans.skew import salted_join
from changeflow.sources.catalog import TABLE_KEY, is_table
from changeflow.sources.change_records import ROW_KEY
from changeflow.sources.envelope_lines import POSITION_COLUMNS, deduplicate_by_position
from changeflow.storage.workspace import Workspace


def trace_key_changes(changes: DataFrame, key: str, workspace: Workspace) -> DataFrame:
    """Trace each primary key update in the typed changes back to the row's first key update.

    A key update links to the latest earlier change that assigned its old key, if that was also a
    key update. Keys can be reused, so updates are linked by log position and never by key alone.
    """
    old_key = f"before.`{key}`"
    new_key = f"after.`{key}`"
    key_changed = f"(op = 'u' AND {old_key} <> {new_key}) IS TRUE"
    events = (
        changes.filter(f"op = 'c' OR {key_changed}")
        .selectExpr(
            "seq",
            f"""stack(2,
              {new_key}, NULL, named_struct('move', if({key_changed}, seq, NULL)),
              if({key_changed}, {old_key}, NULL), {new_key}, NULL
            ) AS (id, new_id, arrival)""",
        )
        .filter("id IS NOT NULL")
    )
    linked_events = with_window_measures(
        events, ["id"], ["seq"], drop_copies=True, prior=last_non_null_before("arrival")
    )
    key_changes = linked_events.filter("arrival IS NULL").selectExpr(
        "seq AS node",
        "prior.move AS parent",
        "if(prior.move IS NULL, (id, seq), NULL) AS root",
        "new_id",
    )
    return trace_to_roots(key_changes, workspace).selectExpr(
        "node AS seq",
        "new_id",
        "root.id AS origin_id",
        "root.seq AS origin_seq",
        "depth + 1 AS n_moves",
    )


def find_cascade_deleted_rows(
    mirror: DataFrame, owner_fk: ForeignKey, parent_field: str, workspace: Workspace
) -> DataFrame:
    """Find mirrored rows removed at the source by cascading deletes, which are never logged.

    A child table row is a root if it is orphaned through either ``owner_fk`` or the self-referencing
    foreign key ``parent_field``; ``broken_field`` identifies which. The result contains the roots
    and all their descendants, each with its nearest ``root_id`` and its ``depth``.
    """
    ids = workspace.save(
        parse_json_objects(mirror, _image="row_image").select(
            *ROW_KEY,
            integer_at("_image", f"$.{owner_fk.field}").alias("owner"),
            integer_at("_image", f"$.{parent_field}").alias("parent"),
        )
    )
    children = ids.filter(is_table(owner_fk.child)).drop(*TABLE_KEY)
    for join_key, table in (("owner", owner_fk.parent), ("parent", owner_fk.child)):
        targets = ids.filter(is_table(table)).selectExpr(
            f"row_id AS {join_key}", f"true AS has_{join_key}"
        )
        children = salted_join(children, targets, [join_key], "row_id", "left")
    broken_field = when(
        expr("owner IS NOT NULL AND has_owner IS NULL"), owner_fk.field
    ).when(expr("parent IS NOT NULL AND has_parent IS NULL"), parent_field)
    nodes = children.withColumn("broken_field", broken_field).selectExpr(
        "row_id AS node",
        "parent",
        "if(broken_field IS NULL, NULL, (row_id, broken_field)) AS root",
    )
    return trace_to_roots(nodes, workspace).selectExpr(
        "node AS row_id", "root.row_id AS root_id", "depth", "root.broken_field"
    )


def group_dependent_statements(changes: DataFrame, workspace: Workspace) -> DataFrame:
    """Group the statements in parsed envelopes into connected components linked by shared rows.

    The result has each statement's ``log_file`` and ``log_pos``, those of its group's first
    statement, and the group's size. To avoid a pairwise self-join, each row is represented by the
    first statement that modifies it, and only multi-row statements add edges between those nodes.
    """
    ids = array(integer_at("before", "$.id"), integer_at("after", "$.id")).alias("ids")
    affected_rows = workspace.save(
        deduplicate_by_position(
            changes.select(*POSITION_COLUMNS, "line_id", *TABLE_KEY, ids)
        ).selectExpr(
            "(log_file, log_pos) AS statement",
            *TABLE_KEY,
            "explode_outer(array_distinct(array_compact(ids))) AS row_id",
        )
    )
    first_writes = (
        affected_rows.dropna(subset="row_id")
        .groupBy(*ROW_KEY)
        .agg(F.min("statement").alias("opener"))
    )
    dependencies = workspace.save(
        salted_join(affected_rows, first_writes, ROW_KEY, "statement", "left").select(
            "statement", "opener"
        )
    )
    statement_nodes = workspace.save(
        dependencies.groupBy("statement").agg(
            expr("coalesce(min(opener), statement) AS node"),
            expr("min(opener) < max(opener) AS is_bridge"),
        )
    )
    edges = salted_join(
        dependencies, statement_nodes.filter("is_bridge"), ["statement"], "opener"
    )
    components = find_connected_components(
        edges.selectExpr("opener AS a", "node AS b"), workspace
    )

    counts_per_node = workspace.save(
        statement_nodes.groupBy("node")
        .count()
        .join(components, "node", "left")
        .selectExpr("node", "coalesce(root, node) AS root", "count")
    )
    group_sizes = counts_per_node.groupBy("root").agg(
        F.sum("count").alias("n_statements")
    )
    groups = salted_join(counts_per_node, group_sizes, ["root"], "node")
    return salted_join(statement_nodes, groups, ["node"], "statement").selectExpr(
        "statement.*",
        "root.log_file AS group_file",
        "root.log_pos AS group_pos",
        "n_statements",
    )
