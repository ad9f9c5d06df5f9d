"""Compare skew-resistant plans against their standard or brute-force equivalents."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lag, last, lead, zeroifnull

from changeflow.plans import ordered
from changeflow.plans.graphs import find_connected_components, trace_to_roots
from changeflow.plans.lookup import broadcast_if_small, semi_join_with_pruning
from changeflow.plans.skew import SkewProfile, salted_join
from tests.helpers import as_dicts, assert_rows_equal, make_df


def make_skewed_rows(spark, hot_share, n_rows=3000):
    """Build rows with densely clustered positions and an outlier at each end of the int64 range."""
    rng = random.Random(1)
    positions = [-(2**63), 2**63 - 1, *rng.sample(range(10 * n_rows), n_rows - 2)]
    rows = [
        (
            7 if rng.random() < hot_share else rng.randrange(100, 900),
            position,
            rng.randrange(50) if rng.random() < 0.02 else None,
        )
        for position in positions
    ]
    return make_df(spark, "key BIGINT, position BIGINT, value BIGINT", rows)


@pytest.mark.parametrize("hot_share", [0, 1 / 3, 1])
def test_window_measures_match_standard_window_functions(spark, hot_share):
    df = make_skewed_rows(spark, hot_share)
    window = Window.partitionBy("key").orderBy("position")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = df.select(
        "*",
        lag("position").over(window),
        lead("position").over(window),
        last("value", ignorenulls=True).over(preceding_window),
        F.min("value").over(preceding_window),
        zeroifnull(F.sum("value").over(preceding_window)),
    )
    actual_df = ordered.with_window_measures(
        df,
        ["key"],
        ["position"],
        profile=df.filter("position % 2 = 0"),
        previous=ordered.lag_value("position"),
        following=ordered.lead_value("position"),
        known=ordered.last_non_null_before("value"),
        least=ordered.min_before("value"),
        total=ordered.sum_before("value"),
    )
    assert_rows_equal(actual_df, as_dicts(expected_df))


def test_hot_key_is_detected_and_split_into_small_slices(spark):
    df = make_skewed_rows(spark, 1 / 3)
    profile = SkewProfile.measure(df, ["key"], "position")
    hot_key_df = df.filter(profile.is_hot(["key"]))
    assert_rows_equal(hot_key_df.select("key").distinct(), [(7,)])
    slice_sizes_df = hot_key_df.groupBy(profile.slice_of("position")).count()
    assert (
        slice_sizes_df.agg(F.max("count")).first()[0]
        <= 2 * profile.n_rows / profile.slices
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, how):
    skewed_df = make_skewed_rows(spark, 1 / 3).withColumn(
        "key", expr("if(key > 700, NULL, key)")
    )
    lookup_df = make_df(
        spark, "key BIGINT, name STRING", [(7, "hot"), (100, "cold"), (None, "nobody")]
    )
    assert_rows_equal(
        salted_join(skewed_df, lookup_df, ["key"], "position", how),
        as_dicts(skewed_df.join(lookup_df, "key", how)),
    )


def test_empty_input_returns_empty_output(spark, workspace):
    empty_df = make_df(spark, "node BIGINT, parent BIGINT, root BIGINT", [])
    assert_rows_equal(
        ordered.with_window_measures(
            empty_df, ["node"], ["parent"], x=ordered.lag_value("root")
        ),
        [],
    )
    assert_rows_equal(trace_to_roots(empty_df, workspace), [])
    assert_rows_equal(
        find_connected_components(
            empty_df.selectExpr("node AS a", "parent AS b"), workspace
        ),
        [],
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 10**6])
def test_lookup_respects_broadcast_threshold(spark, broadcast_bytes):
    stored_df = make_df(
        spark, "key STRING, n INT", [("a", 1), ("b", 2), (None, 3), ("z", 4)]
    )
    lookup_keys_df = make_df(spark, "key STRING", [("b",), ("b",), (None,)])
    matched_df = semi_join_with_pruning(stored_df, lookup_keys_df, broadcast_bytes)
    assert_rows_equal(matched_df, [("b", 2), (None, 3)])
    for df in (matched_df, broadcast_if_small(lookup_keys_df, broadcast_bytes)):
        assert ("broadcast" in str(df._jdf.queryExecution().analyzed())) == bool(
            broadcast_bytes
        )


def test_trace_to_roots_follows_long_chains_and_excludes_cycles(spark, workspace):
    chain_nodes = [(n, n - 1, {0: "top", 150: "middle"}.get(n)) for n in range(200)]
    star_nodes = [(n, 0, None) for n in range(1000, 1300)]
    rootless_nodes = [
        (500, 501, None),
        (501, 502, None),
        (502, 500, None),
        (503, 500, None),
        (504, 504, None),
    ]
    nodes_df = make_df(
        spark,
        "node BIGINT, parent BIGINT, root STRING",
        [
            *chain_nodes,
            *star_nodes,
            *rootless_nodes,
            (600, 999, None),
            (601, None, None),
        ],
    )
    expected = [
        (n, "top", n) if n < 150 else (n, "middle", n - 150) for n in range(200)
    ]
    assert_rows_equal(
        trace_to_roots(nodes_df, workspace),
        expected + [(n, "top", 1) for n, _, _ in star_nodes],
    )


def test_connected_components_match_naive_union_find(spark, workspace):
    rng = random.Random(2)
    path = rng.sample(range(1000, 1040), 40)
    edges = [(rng.randrange(150), rng.randrange(150)) for _ in range(90)]
    edges += [*zip(path, path[1:], strict=False), *((999, n) for n in range(200, 280))]
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    actual_df = find_connected_components(
        make_df(spark, "a BIGINT, b BIGINT", edges), workspace
    )
    assert_rows_equal(actual_df.select("node", "root"), expected)
