"""Hot key detection and salted joins for skewed data."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import explode, expr, lit, sequence, spark_partition_id, when

_SLICES_PER_PARTITION = 4
_MIN_SLICES = 64
_MAX_SLICES = 4096
_SKETCH_MERGE_GROUPS = 64


def get_slice_count(spark: SparkSession) -> int:
    """Return a slice count that makes each equal-sized slice a fraction of a shuffle partition."""
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return min(max(_SLICES_PER_PARTITION * n_partitions, _MIN_SLICES), _MAX_SLICES)


def group_for_sketch_merge(df: DataFrame) -> GroupedData:
    """Group rows so that each partition builds one sketch and the sketches are merged in parallel.

    A global aggregation would merge all the partial sketches in a single task.
    """
    return df.withColumn(
        "_merger", spark_partition_id() % _SKETCH_MERGE_GROUPS
    ).groupBy("_merger")


@dataclass(frozen=True)
class SkewProfile:
    """Summary of a table's key and position distributions, at most a few thousand numbers.

    It only affects partitioning, so misclassifying a key as hot or not never changes the result.
    """

    n_rows: int
    slices: int
    hot_hashes: tuple[int, ...]
    cuts: tuple[int, ...]
    first_position: int | None = None

    @classmethod
    def measure(
        cls, df: DataFrame, keys: Sequence[str], position_col: str | None = None
    ) -> SkewProfile:
        """Profile ``df`` in one pass over its key and position columns, without per-key counts.

        Hot keys are detected from approximate quantiles of the key hash. All rows of a key share
        a hash, so a key that spans more than one slice appears as a repeated quantile.
        """
        n_slices = get_slice_count(df.sparkSession)
        percentiles = ", ".join(f"{i / n_slices}D" for i in range(1, n_slices))
        profiled_exprs = [
            f"hash({', '.join(keys)})",
            position_col or "cast(NULL AS BIGINT)",
        ]
        sketches = [
            f"percentile_approx({x}, array({percentiles}), {4 * n_slices})"
            for x in profiled_exprs
        ]
        agg_exprs = map(expr, ["count(*)", f"min({profiled_exprs[1]})", *sketches])
        partial_aggs = group_for_sketch_merge(df).agg(*agg_exprs).collect()
        counts, min_positions, hashes, positions = (
            [row[i] for row in partial_aggs] for i in range(1, 5)
        )
        hot_hashes = tuple(
            value
            for value, count in Counter(_merge_quantiles(hashes, counts)).items()
            if count > 1
        )
        boundaries = tuple(sorted(set(_merge_quantiles(positions, counts))))
        first_position = min(
            (value for value in min_positions if value is not None), default=None
        )
        return cls(sum(counts), n_slices, hot_hashes, boundaries, first_position)

    def is_hot(self, keys: Sequence[str]) -> Column:
        if not self.hot_hashes:
            return lit(False)
        return expr(
            f"hash({', '.join(keys)}) IN ({', '.join(map(str, self.hot_hashes))})"
        )

    def slice_of(self, position_col: str) -> Column:
        """Find the slice index (the number of boundaries at or below a position) by binary search."""
        boundaries = ", ".join(f"{boundary}L" for boundary in self.cuts)
        strides = ", ".join(
            str(1 << bit) for bit in reversed(range(len(self.cuts).bit_length()))
        )
        return expr(
            f"aggregate(array({strides}), 0, (passed, stride) -> "
            f"if(get(array({boundaries}), passed + stride - 1) <= {position_col}, passed + stride, passed))"
        )


def _merge_quantiles(
    quantiles: Sequence[list[int] | None], counts: Sequence[int]
) -> list[int]:
    """Merge equal-length lists of partial quantiles into global ones, weighted by row count."""
    partials = [
        (values, count)
        for values, count in zip(quantiles, counts, strict=True)
        if values
    ]
    if not partials:
        return []
    values = np.array([values for values, _ in partials], np.int64)
    n_quantiles = values.shape[1]
    sort_indices = np.argsort(values, axis=None)
    cum_weights = np.cumsum(
        np.repeat([float(count) for _, count in partials], n_quantiles)[sort_indices]
    )
    target_weights = (np.arange(n_quantiles) + 0.5) / n_quantiles * cum_weights[-1]
    return values.ravel()[
        sort_indices[np.searchsorted(cum_weights, target_weights)]
    ].tolist()


def salted_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
    skew: SkewProfile | None = None,
) -> DataFrame:
    """Perform a many-to-one inner or left join, salting hot keys. Join key types must match.

    Hot-key rows in ``left_df`` are salted by the hash of ``salt_by``, which is deterministic across
    task retries. The matching ``right_df`` row is replicated for every salt value. Other keys are
    neither salted nor replicated.
    """
    skew = skew or SkewProfile.measure(left_df, keys)
    if not skew.hot_hashes:
        return left_df.join(right_df, list(keys), how)
    is_hot = skew.is_hot(keys)
    salt = when(is_hot, expr(f"pmod(hash({salt_by}), {skew.slices})")).otherwise(0)
    salts = sequence(lit(0), when(is_hot, skew.slices - 1).otherwise(0))
    replicated_df = right_df.withColumn("_salt", explode(salts))
    return (
        left_df.withColumn("_salt", salt)
        .join(replicated_df, [*keys, "_salt"], how)
        .drop("_salt")
    )
