"""Sum the term weights of each text, using a weight table of any size.

The most frequent terms are broadcast and looked up map-side, which also keeps them from becoming
hot keys. The rest are joined. A fixed-size bitmap filters out most unknown terms before the join.
Weights are integers, so sums are identical whether a term is broadcast or joined.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    explode,
    expr,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
)

from changeflow.llm.arrays import find_sorted, segment_sums
from changeflow.llm.scratch import ScratchWorkspace
from changeflow.llm.tasks import Columns, to_list_array, encoded, map_chunks
from changeflow.plans.frames import union_all

# The number of bits in the bitmap: the largest prime below 2 ** 26.
_SLOTS = 67_108_859
# The join runs in this many slices of terms, so only one slice has shuffle files at a time.
_SLICES = 3

TermExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class TermWeights:
    """A table of weight ``columns``, split into broadcast ``frequent`` and joined ``rare`` terms."""

    columns: list[str]
    frequent: Broadcast
    rare: DataFrame

    @classmethod
    def of(cls, table: DataFrame, broadcast_terms: int) -> TermWeights:
        """Split a persisted table with a unique ``term``, its ``frequency`` and integer weights.

        At most ``broadcast_terms`` rows and the bitmap are collected to the driver.
        """
        columns = table.drop("term", "frequency").columns
        frequency_bin = floor(16 * log2("frequency"))
        histogram = sorted(table.groupBy(frequency_bin).count().collect(), reverse=True)
        bins, counts = np.array(histogram, int).reshape(-1, 2).T
        broadcast_bins = bins[np.cumsum(counts) <= broadcast_terms]
        is_frequent = (
            frequency_bin >= int(broadcast_bins[-1])
            if len(broadcast_bins)
            else lit(False)
        )

        frequent_table = (
            table.filter(is_frequent).drop("frequency").toArrow().sort_by("term")
        )
        rare = table.filter(~is_frequent).drop("frequency")
        weights = {
            name: np.append(frequent_table[name].to_numpy(), 0) for name in columns
        }
        frequent = _FrequentTerms(
            frequent_table["term"].to_numpy(), weights, _build_bitmap(rare)
        )
        return cls(columns, table.sparkSession.sparkContext.broadcast(frequent), rare)

    def sums(
        self,
        df: DataFrame,
        extract_terms: TermExtractor,
        carry: str,
        scratch: ScratchWorkspace,
    ) -> DataFrame:
        """Return each row's ``carry`` column, ``n_terms``, and the sum of each weight column.

        ``extract_terms`` returns the flattened terms of a batch of texts and the per-text offsets.
        Every occurrence of a term is counted, and terms missing from the table have weight 0.
        """
        sums_ddl = ", ".join(f"{name} BIGINT" for name in self.columns)
        frequent_sums = map_chunks(
            df,
            partial(_sum_frequent_weights, self.frequent, extract_terms),
            f"n_terms BIGINT, {sums_ddl}, pending ARRAY<BIGINT>",
            carry=[carry],
        )
        if not self.frequent.value.rare_slots.any():
            return frequent_sums.drop("pending")
        frequent_sums = scratch.save(
            frequent_sums.withColumn("row", monotonically_increasing_id())
        )
        sum_exprs = [F.sum(name).alias(name) for name in self.columns]
        pending_terms = frequent_sums.select("row", explode("pending").alias("term"))
        # Both sides come straight from a shuffle, so AQE can split skewed partitions.
        matched_terms = pending_terms.join(self.rare.hint("shuffle_hash"), "term")
        rare_sums = [
            scratch.save(
                matched_terms.filter(f"pmod(term, {_SLICES}) = {n}")
                .groupBy("row")
                .agg(*sum_exprs)
            )
            for n in range(_SLICES)
        ]
        partial_sums = union_all([frequent_sums.drop("pending"), *rare_sums])
        passthrough_exprs = [F.max(name).alias(name) for name in (carry, "n_terms")]
        return (
            partial_sums.groupBy("row").agg(*passthrough_exprs, *sum_exprs).drop("row")
        )


@dataclass(frozen=True)
class _FrequentTerms:
    """Sorted terms, their weights with a trailing 0 for lookup misses, and the rare-term bitmap."""

    terms: np.ndarray
    weights: dict[str, np.ndarray]
    rare_slots: np.ndarray

    def may_be_rare(self, terms: np.ndarray) -> np.ndarray:
        cells, bits = np.divmod(terms % _SLOTS, 64)
        return (self.rare_slots[cells] >> bits & 1).astype(bool)


def _build_bitmap(terms: DataFrame) -> np.ndarray:
    cells = (
        terms.selectExpr(f"int(pmod(term, {_SLOTS})) AS slot")
        .groupBy(expr("int(slot div 64) AS cell"))
        .agg(expr("bit_or(shiftleft(1L, slot % 64)) AS bits"))
        .toArrow()
    )
    bitmap = np.zeros(_SLOTS // 64 + 1, np.int64)
    bitmap[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    return bitmap


def _sum_frequent_weights(
    broadcast: Broadcast, extract_terms: TermExtractor, chunk: pa.RecordBatch
) -> Columns:
    frequent: _FrequentTerms = broadcast.value
    terms, offsets = extract_terms(chunk["text"])
    unique_terms, codes = encoded(terms)
    # Search in sorted order for CPU cache locality.
    order = np.argsort(unique_terms)
    indices = np.empty(len(unique_terms), np.int64)
    indices[order] = find_sorted(frequent.terms, unique_terms[order])
    pending = np.flatnonzero(
        ((indices < 0) & frequent.may_be_rare(unique_terms))[codes]
    )
    return {
        "n_terms": np.diff(offsets),
        "pending": to_list_array(terms[pending], np.searchsorted(pending, offsets)),
        **{
            name: segment_sums(w[indices][codes], offsets)
            for name, w in frequent.weights.items()
        },
    }
