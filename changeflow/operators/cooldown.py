"""Throttle chat alerts to at most one per source row per cooldown period."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, expr, lag

from changeflow.plans.frames import union_all
from changeflow.plans.graphs import trace_to_roots
from changeflow.plans.lookup import broadcast_if_small
from changeflow.plans.ordered import last_non_null_before, with_window_measures
from changeflow.plans.skew import salted_join
from changeflow.storage.workspace import Workspace


def throttle_incremental(
    candidates: DataFrame, last_emitted: DataFrame, cooldown: int, workspace: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Throttle new candidates against each row's last emitted alert; return ``(emitted, late)``.

    The emitted alerts include ``last_emitted`` with an updated ``weight``. ``n_held`` counts the
    candidates suppressed before each new alert. A candidate is late if it precedes its row's last
    emitted alert, because it could have affected an alert that cannot be retracted. All other
    candidates get the same result as if they were processed in a single batch.
    """
    watermarks = last_emitted.selectExpr("row_id", "(time, origin) AS floor")
    flagged = salted_join(
        candidates, watermarks, ["row_id"], "origin", "left"
    ).selectExpr(
        "row_id",
        "time",
        "origin",
        "1L AS weight",
        "((time, origin) < floor) IS TRUE AS is_late",
    )
    on_time = flagged.filter("NOT is_late").drop("is_late")
    emitted = throttle(union_all([on_time, last_emitted]), cooldown, workspace)
    # Window skew is bounded: even a hot key has at most one record per cooldown period here.
    previous_weight = lag("weight", 1, 1).over(
        Window.partitionBy("row_id").orderBy("time")
    )
    emitted = workspace.save(emitted.withColumn("n_held", previous_weight - 1))
    return emitted, flagged.filter("is_late")


def throttle(
    candidates: DataFrame,
    cooldown: int,
    workspace: Workspace,
    hot_key_threshold: int = 2_000,
) -> DataFrame:
    """Emit the candidates that occur at least ``cooldown`` after their row's last emitted alert.

    ``candidates`` has ``row_id``, an integer ``time``, an ``origin`` tiebreaker and a ``weight``.
    The result has the same columns, with each alert's ``weight`` including that of the candidates
    suppressed until the next alert.

    Keys with up to ``hot_key_threshold`` candidates are scanned sequentially in one pass. Hot keys
    use an equivalent algorithm that distributes each key across all tasks.
    """
    candidates = workspace.save(candidates)
    key_counts = candidates.groupBy("row_id").count()
    hot_keys = broadcast_if_small(
        workspace.save(key_counts.filter(col("count") > hot_key_threshold))
    )
    sequential_result = _throttle_sequentially(
        candidates.join(hot_keys, "row_id", "left_anti"), cooldown
    )
    if hot_keys.isEmpty():
        return sequential_result
    hot_candidates = candidates.join(hot_keys, "row_id", "left_semi")
    return sequential_result.unionByName(
        _throttle_by_chain_traversal(hot_candidates, cooldown, workspace)
    )


def _throttle_sequentially(candidates: DataFrame, cooldown: int) -> DataFrame:
    sorted_items = expr("sort_array(collect_list((time, origin, weight))) AS items")
    emitted_sql = f"""
        aggregate(
          slice(items, 2, size(items)),
          (slice(items, 1, 0) AS done, items[0] AS last),
          (so_far, next) -> if(
            next.time >= so_far.last.time + {cooldown},
            (array_append(so_far.done, so_far.last) AS done, next AS last),
            (so_far.done AS done,
             (so_far.last.time AS time,
              so_far.last.origin AS origin,
              so_far.last.weight + next.weight AS weight) AS last)),
          so_far -> array_append(so_far.done, so_far.last))"""
    return (
        candidates.groupBy("row_id")
        .agg(sorted_items)
        .selectExpr("row_id", f"inline({emitted_sql})")
    )


def _throttle_by_chain_traversal(
    candidates: DataFrame, cooldown: int, workspace: Workspace
) -> DataFrame:
    """Throttle candidates with a parallel graph traversal instead of a sequential scan.

    Each candidate links to the latest one at least ``cooldown`` earlier. The n-th alert is then the
    earliest candidate that ends a chain of length n, and chain lengths can be computed in parallel.
    """
    # Pair each candidate event with an expiry one cooldown later. Expiries sort first on ties.
    events = _merge_into_earliest(candidates, ["row_id", "time"]).selectExpr(
        "row_id",
        f"""stack(2,
              time, true, time, NULL, origin, weight,
              time + {cooldown}, false, NULL, time, NULL, NULL
            ) AS (clock, is_moment, time, expired, origin, weight)""",
    )
    linked_events = with_window_measures(
        workspace.save(events),
        ["row_id"],
        ["clock", "is_moment"],
        link=last_non_null_before("expired"),
        neighbour=last_non_null_before("time"),
    )
    candidate_events = workspace.save(linked_events.filter("is_moment"))

    # Candidates with the same link have the same chain length, so merge them into one node. Start a
    # new chain after a gap of at least one cooldown, since the next candidate is always emitted.
    follows_gap = expr("any(link <=> neighbour) AS after_quiet")
    merged = _merge_into_earliest(candidate_events, ["row_id", "link"], follows_gap)
    links = candidate_events.selectExpr("row_id", "time AS link", "link AS next_link")
    nodes = merged.join(links, ["row_id", "link"], "left").selectExpr(
        "(row_id, link) AS node",
        "(row_id, next_link AS link) AS parent",
        "if(after_quiet, time, NULL) AS root",
        *candidates.columns,
    )
    chains = trace_to_roots(nodes, workspace)
    return _merge_into_earliest(chains, ["row_id", "root", "depth"]).select(
        *candidates.columns
    )


def _merge_into_earliest(
    candidates: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    merged = candidates.groupBy(*keys).agg(
        expr("min((time, origin)) AS _earliest"),
        expr("sum(weight) AS weight"),
        *extra_aggs,
    )
    return merged.drop("time").selectExpr("* EXCEPT (_earliest)", "_earliest.*")
