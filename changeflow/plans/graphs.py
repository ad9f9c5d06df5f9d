"""Graph algorithms that traverse paths of any length in a logarithmic number of iterations.

Each iteration is checkpointed to the workspace, which truncates lineage and limits recomputation
after an executor failure to one iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from changeflow.plans.frames import union_all
from changeflow.plans.skew import SkewProfile, salted_join
from changeflow.storage.workspace import Workspace


def trace_to_roots(nodes: DataFrame, workspace: Workspace) -> DataFrame:
    """Find each node's nearest root and the distance to it.

    ``nodes`` has one row per ``node``, with its ``parent``, and a ``root`` value that is null
    unless the node is a root. In the result, ``root`` is that of the nearest root and ``depth``
    replaces ``parent``; other columns are preserved. Nodes that cannot reach a root, because of a
    cycle or a missing parent, are dropped.

    Uses pointer jumping: each iteration replaces a node's parent with its grandparent, doubling
    the distance covered.
    """
    linked_nodes = nodes.filter("root IS NOT NULL OR parent IS NOT NULL")
    state = workspace.save(
        linked_nodes.selectExpr("*", "if(root IS NULL, 1L, 0L) AS depth")
    )
    resolved, prev_unresolved_count = [], None
    while True:
        unresolved = state.filter("root IS NULL")
        skew = SkewProfile.measure(unresolved, ["parent"])
        ancestors = union_all([*resolved, state]).selectExpr(
            "node AS parent", "parent AS next_parent", "root", "depth AS further"
        )
        resolved.append(state.filter("root IS NOT NULL"))
        # Depths are contiguous, so if an iteration makes no progress, the rest lead into cycles.
        if skew.n_rows in (0, prev_unresolved_count):
            return union_all(resolved).drop("parent")
        prev_unresolved_count = skew.n_rows
        joined = salted_join(
            unresolved.drop("root"), ancestors, ["parent"], "node", skew=skew
        )
        state = workspace.save(
            joined.selectExpr(
                "* EXCEPT (parent, next_parent, depth, further)",
                "next_parent AS parent",
                "depth + further AS depth",
            )
        )


def find_connected_components(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Label each node of the edges ``(a, b)`` with the smallest node in its connected component.

    The result has ``node`` and ``root`` columns and omits each component's smallest node. Each
    iteration merges every node into its smallest neighbor, which at least halves the graph every
    two iterations.
    """
    labels = edges.selectExpr("a AS node", "a AS root").limit(0)
    while True:
        symmetric_edges = edges.filter("a <> b").selectExpr(
            "inline(array(struct(a, b), struct(b AS a, a AS b)))"
        )
        edges = workspace.save(symmetric_edges.distinct())
        skew = SkewProfile.measure(edges, ["a"])
        if not skew.n_rows:
            return labels
        forest = (
            edges.groupBy(col("a").alias("node"))
            .agg(F.min("b").alias("parent"))
            .withColumn("root", expr("if(node < parent, node, NULL)"))
        )
        root_mapping = (
            trace_to_roots(forest, workspace).filter("depth > 0").drop("depth")
        )
        labels = workspace.save(
            _relabel(labels, "root", "node", root_mapping).unionByName(root_mapping)
        )
        # Edges are stored in both directions, so one skew profile applies to both endpoints.
        edges = _relabel(
            _relabel(edges.filter("a < b"), "a", "b", root_mapping, skew),
            "b",
            "a",
            root_mapping,
            skew,
        )


def _relabel(
    pairs: DataFrame,
    target_col: str,
    other_col: str,
    root_mapping: DataFrame,
    skew: SkewProfile | None = None,
) -> DataFrame:
    """Replace each node in ``target_col`` with its root from ``root_mapping``, if it has one."""
    joined = salted_join(
        pairs,
        root_mapping.toDF(target_col, "_merged"),
        [target_col],
        other_col,
        "left",
        skew,
    )
    return joined.selectExpr(
        other_col, f"coalesce(_merged, {target_col}) AS {target_col}"
    )
