"""A random forest for two classes that is trained and applied with SQL functions alone.

All trees grow together, one level per aggregation. The finished forest is three literal arrays, so
it can be evaluated inside any expression, also for the elements of an array.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    expr,
    floor,
    from_json,
    lead,
    lit,
    min_by,
    posexplode,
    struct,
    zeroifnull,
)

from changeflow.plans.frames import cached

# No feature exceeds this, so a node that is not split sends every row to the left.
_NO_SPLIT = 2**31 - 1
# The Poisson distribution with mean 1, cumulated in thousandths: how often a tree draws a row.
_POISSON_CDF_THRESHOLDS = (368, 736, 920, 981, 996)


@dataclass(frozen=True)
class RandomForest:
    """Complete binary trees. Node ``n`` of tree ``t`` is entry ``t * 2 ** (depth + 1) + n``.

    The root is node 1. A row goes on to node ``2n``, or to ``2n + 1`` if its feature number
    ``features[entry]`` exceeds ``limits[entry]``. ``shares`` holds each node's share of class 1.
    """

    n_trees: int
    depth: int
    features: list[int]
    limits: list[int]
    shares: list[float]

    @classmethod
    def fit(
        cls, examples: DataFrame, n_trees: int = 24, depth: int = 7
    ) -> RandomForest:
        """Learn from ``features``, an array of integers of small range, and ``label``, 0 or 1.

        Each tree sees its own bootstrap sample, and each node half of the features. Both are drawn
        by hash, so the forest does not depend on partitioning or retries. Only one row per node is
        collected. Rows with another label are ignored; with no rows, every probability is 0.5.
        """
        size = n_trees << (depth + 1)
        forest = cls(n_trees, depth, [0] * size, [_NO_SPLIT] * size, [0.5] * size)
        draws = " + ".join(
            f"int(pmod(xxhash64(features, tree), 1000) >= {n})"
            for n in _POISSON_CDF_THRESHOLDS
        )
        drawn = (
            examples.filter("label IN (0, 1)")
            .groupBy("features", "label")
            .count()
            .selectExpr("*", f"explode(sequence(0, {n_trees - 1})) AS tree")
            .selectExpr("features", "label", "tree", f"count * ({draws}) AS weight")
            .filter("weight > 0")
        )
        with cached(drawn):
            for level in range(depth):
                node = forest._node(col("features"), col("tree"), level)
                for split in _find_best_splits(
                    drawn.withColumn("node", node)
                ).collect():
                    forest._grow(**split.asDict())
        return forest

    def probability(self, features: Column) -> Column:
        """The mean share of class 1 in the leaves that ``features`` reaches."""
        shares = _array_literal(self.shares, "DOUBLE")

        def add_tree(total: Column, tree: Column) -> Column:
            return (
                total
                + shares[self._entry(tree, self._node(features, tree, self.depth))]
            )

        return (
            aggregate(_range_literal(self.n_trees), lit(0.0), add_tree) / self.n_trees
        )

    def _entry(self, tree: Column | int, node: Column | int) -> Column | int:
        return tree * (2 << self.depth) + node

    def _node(self, features: Column, tree: Column, level: int) -> Column:
        numbers = _array_literal(self.features, "INT")
        limits = _array_literal(self.limits, "INT")

        def descend(node: Column, _level: Column) -> Column:
            entry = self._entry(tree, node)
            return 2 * node + (features[numbers[entry]] > limits[entry]).cast("int")

        return aggregate(_range_literal(level), lit(1), descend)

    def _grow(
        self,
        tree: int,
        node: int,
        feature: int,
        limit: int,
        left: float,
        right: float | None,
    ) -> None:
        self.shares[self._entry(tree, 2 * node)] = left
        if right is not None:
            entry = self._entry(tree, node)
            self.features[entry], self.limits[entry] = feature, limit
            self.shares[self._entry(tree, 2 * node + 1)] = right


def _find_best_splits(rows: DataFrame) -> DataFrame:
    """Per node, the split of least Gini impurity. ``right`` is null if no split gains anything."""
    histogram = (
        rows.select("*", posexplode("features").alias("feature", "value"))
        # Features are paired, and a node is offered one of each pair.
        .filter(
            "pmod(xxhash64(tree, node, feature div 2) % 2 + feature, 2) = 0 OR size(features) = 1"
        )
        .groupBy("tree", "node", "feature", "value")
        .agg(
            F.sum("weight").alias("total"), F.sum(expr("weight * label")).alias("ones")
        )
        .repartition("tree", "node")
    )
    ordered = Window.partitionBy("tree", "node", "feature").orderBy("value")
    sides = {
        "left": ordered.rowsBetween(Window.unboundedPreceding, 0),
        "right": ordered.rowsBetween(1, Window.unboundedFollowing),
    }
    shares = {
        name: F.sum("ones").over(w) / F.sum("total").over(w)
        for name, w in sides.items()
    }
    impurity = sum(
        zeroifnull(F.sum("ones").over(w) * (1 - shares[n])) for n, w in sides.items()
    )
    splits = histogram.withColumns(
        {
            **shares,
            "impurity": F.round(impurity, 6),
            "limit": floor((col("value") + lead("value").over(ordered)) / 2),
        }
    )
    preference = expr(
        "struct(impurity, right IS NOT NULL, xxhash64(tree, node, feature, value))"
    )
    best = min_by(struct("feature", "limit", "left", "right"), preference)
    return (
        splits.groupBy("tree", "node")
        .agg(best.alias("best"))
        .select("tree", "node", "best.*")
    )


def _array_literal(values: list[int] | list[float], element_type: str) -> Column:
    """An array constant that costs one call to build, however long it is."""
    return from_json(lit(json.dumps(values)), f"ARRAY<{element_type}>")


def _range_literal(count: int) -> Column:
    return _array_literal(list(range(count)), "INT")
