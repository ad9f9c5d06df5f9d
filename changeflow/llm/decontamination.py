"""Benchmark contamination detection for training corpora, using suffix arrays.

Each task splits its documents into shards and builds a word-level suffix array per shard. Every
suffix of every benchmark item is binary-searched in each array to find its longest exact match and
that match's position. The corpus is never shuffled. The benchmark is broadcast in blocks of
bounded size, and each block requires one pass over the corpus.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_union,
    col,
    expr,
    isnotnull,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from changeflow.llm.arrays import (
    lengths_to_offsets,
    unique_counts,
    sequence_ids_at,
    offsets_to_sequence_ids,
    concat_ranges,
)
from changeflow.llm.corpus import (
    unpack_extra_columns,
    repartition_if_small,
    pack_extra_columns,
)
from changeflow.llm.scratch import persist_result
from changeflow.llm.suffix_arrays import SuffixArray
from changeflow.llm.tasks import Columns, to_list_array, to_struct_array, map_chunks
from changeflow.llm.words import NOT_ALPHANUMERIC, split_words
from changeflow.plans.frames import union_all

BLOCK_BYTES = 8 * 1024 * 1024
_ITEM_OVERHEAD_BYTES = 32
_MATCHES_TYPE = "ARRAY<STRUCT<start: BIGINT, length: BIGINT>>"
# Number of words covered by at least one match. Matches must be sorted by start position.
_WORDS_COVERED_SQL = """
aggregate(matches, struct(0L AS covered, 0L AS reach), (so_far, m) -> struct(
    so_far.covered + greatest(m.start + m.length - greatest(m.start, so_far.reach), 0L) AS covered,
    greatest(so_far.reach, m.start + m.length) AS reach)).covered
"""


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Report the overlap between each row of ``docs`` and ``benchmark`` (``item_id``, ``text``).

    A match is ``window`` or more consecutive words of an item, or all words of a shorter item.
    Returns ``doc_id``, ``n_words``, ``n_hit`` (words covered by matches), ``matches`` (the word
    offset and length of each maximal match) and ``item_ids`` (distinct, as sorted strings).

    A null text has no words or matches, and an empty benchmark matches nothing. Document ids are
    passed through, so they may be null or duplicated. Items with the same id count as one; an item
    with a null id produces matches but is omitted from ``item_ids``.
    """
    input_df = repartition_if_small(docs).select("doc_id", "text")
    matches_df = _with_matches(input_df, ["doc_id"], benchmark, window, block_bytes)
    return matches_df.withColumn("matches", sort_array("matches")).select(
        "doc_id",
        "n_words",
        expr(_WORDS_COVERED_SQL).alias("n_hit"),
        "matches",
        sort_array(array_compact("item_ids")).alias("item_ids"),
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop rows of ``docs`` that have a ``find_contamination`` match, preserving all columns."""
    packed_df = pack_extra_columns(repartition_if_small(docs))
    matches_df = _with_matches(
        packed_df, ["text", "others"], benchmark, window, block_bytes
    )
    return unpack_extra_columns(matches_df.filter(size("matches") == 0), docs)


def find_longest_matches(
    docs: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """For each suffix of each item, find its longest prefix that occurs anywhere in ``docs``.

    Returns ``item_id`` (a string), ``item_start``, ``length``, ``doc_id`` and ``doc_start``, with
    offsets and lengths in words. Ties between equally long matches are broken arbitrarily. Suffixes
    whose first word is not in the corpus are omitted.
    """
    input_df = repartition_if_small(docs).select(col("doc_id").cast("bigint"), "text")
    schema = "item_id STRING, item_start BIGINT, length BIGINT, doc_id BIGINT, doc_start BIGINT"

    def select_longest(matches_df: DataFrame) -> DataFrame:
        longest = F.max(struct("length", "doc_id", "doc_start")).alias("best")
        longest_df = matches_df.groupBy("item_id", "item_start").agg(longest)
        return longest_df.select("item_id", "item_start", "best.*")

    block_results = []
    for items_df in _partition_benchmark(benchmark, block_bytes):
        broadcast_block = _BenchmarkBlock.broadcast(items_df)
        shard_matches_df = map_chunks(
            input_df, partial(_find_longest_in_shard, broadcast_block), schema
        )
        block_results.append(
            persist_result(select_longest(shard_matches_df), "longest-matches")
        )
        broadcast_block.destroy()
    return select_longest(union_all(block_results))


def _with_matches(
    df: DataFrame,
    passthrough_columns: list[str],
    benchmark: DataFrame,
    window: int,
    block_bytes: int,
) -> DataFrame:
    """Return ``passthrough_columns``, ``n_words``, ``matches`` and ``item_ids`` over all blocks."""
    if window < 1:
        raise ValueError("window must be at least one word")

    def search_block(
        input_df: DataFrame, broadcast_block: Broadcast, columns: list[str]
    ) -> DataFrame:
        return map_chunks(
            input_df,
            partial(_search_shard, broadcast_block, window),
            f"n_words BIGINT, new_matches {_MATCHES_TYPE}, new_items ARRAY<STRING>",
            carry=[*columns, "matches", "item_ids"],
        ).select(
            *columns,
            "n_words",
            array_union("matches", "new_matches").alias("matches"),
            array_union("item_ids", "new_items").alias("item_ids"),
        )

    matches_df = df.selectExpr(
        "*",
        f"cast(array() AS {_MATCHES_TYPE}) AS matches",
        "cast(array() AS ARRAY<STRING>) AS item_ids",
    )
    *earlier_blocks, last_block = _partition_benchmark(benchmark, block_bytes)
    for items_df in earlier_blocks:
        broadcast_block = _BenchmarkBlock.broadcast(items_df)
        matches_df = persist_result(
            search_block(matches_df, broadcast_block, df.columns), "contamination"
        )
        broadcast_block.destroy()
    return search_block(
        matches_df, _BenchmarkBlock.broadcast(last_block), passthrough_columns
    )


def _partition_benchmark(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Deduplicate the items and hash-partition them into blocks targeting ``block_bytes`` each."""
    items_df = benchmark.select(col("item_id").cast("string"), "text").distinct()
    total_bytes = (
        items_df.agg(F.sum(octet_length("text") + _ITEM_OVERHEAD_BYTES)).first()[0] or 0
    )
    n_blocks = total_bytes // block_bytes + 1
    block_id = pmod(xxhash64("item_id", "text"), lit(n_blocks))
    return [
        items_df.filter(isnotnull("text") & (block_id == i)) for i in range(n_blocks)
    ]


@dataclass(frozen=True)
class _BenchmarkBlock:
    """Benchmark items encoded as one sequence of ``vocabulary`` indices, each terminated by -1."""

    item_ids: pa.Array
    vocabulary: pa.Array
    sequence: np.ndarray
    bounds: np.ndarray

    @classmethod
    def broadcast(cls, items_df: DataFrame) -> Broadcast:
        table = items_df.toArrow()
        words = split_words(table["text"], NOT_ALPHANUMERIC)
        vocabulary, word_ids = words.encoded()
        sequence = np.insert(word_ids, words.bounds[1:], -1).astype(np.int32)
        item_ids = table["item_id"].combine_chunks()
        block = cls(
            item_ids, vocabulary, sequence, lengths_to_offsets(words.counts + 1)
        )
        return items_df.sparkSession.sparkContext.broadcast(block)

    def against(self, texts: pa.Array) -> tuple[SuffixArray, np.ndarray]:
        """Return a suffix array over ``texts`` and this block re-encoded in their vocabulary."""
        words = split_words(texts, NOT_ALPHANUMERIC)
        vocabulary, word_ids = words.encoded()
        shard_word_ids = (
            pc.index_in(self.vocabulary, vocabulary).fill_null(-1).to_numpy()
        )
        return (
            SuffixArray.build(word_ids, words.bounds),
            np.append(shard_word_ids, -1)[self.sequence],
        )


def _search_shard(
    broadcast_block: Broadcast, window: int, shard: pa.RecordBatch
) -> Columns:
    block: _BenchmarkBlock = broadcast_block.value
    index, query = block.against(shard["text"])
    item_by_position = offsets_to_sequence_ids(block.bounds)
    min_lengths = np.minimum(np.diff(block.bounds) - 1, window)[item_by_position]
    match_lengths = np.zeros(len(index.text), np.int64)
    text_item_pairs = [np.empty((2, 0), np.int64)]
    for length, starts, low, high in index.search(query):
        is_match = min_lengths[starts] <= length
        # Identical n-grams share an interval; distinct n-grams of equal length have disjoint ones.
        unique_lows, first_indices = np.unique(low[is_match], return_index=True)
        match_lengths[
            index.order[
                concat_ranges(unique_lows, high[is_match][first_indices] - unique_lows)
            ]
        ] = length
        if (is_new := min_lengths[starts] == length).any():
            text_item_pairs.append(
                _find_text_item_pairs(
                    index, item_by_position[starts[is_new]], low[is_new], high[is_new]
                )
            )

    # Drop redundant matches that are a suffix of the preceding match.
    maximal_starts = np.flatnonzero(
        (match_lengths > 0) & (match_lengths >= np.roll(match_lengths, 1))
    )
    doc_starts = (
        maximal_starts - index.bounds[sequence_ids_at(index.bounds, maximal_starts)]
    )
    matches = to_struct_array(start=doc_starts, length=match_lengths[maximal_starts])
    text_indices, item_indices = np.unique(np.hstack(text_item_pairs), axis=1)
    text_offsets = np.searchsorted(text_indices, np.arange(len(shard) + 1))
    return {
        "n_words": np.diff(index.bounds) - 1,
        "new_matches": to_list_array(
            matches, np.searchsorted(maximal_starts, index.bounds)
        ),
        "new_items": to_list_array(block.item_ids.take(item_indices), text_offsets),
    }


def _find_text_item_pairs(
    index: SuffixArray, item_indices: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Return (text, item) index pairs for item n-grams that occur at ``index.order[low:high]``."""
    n_texts = len(index.bounds) - 1
    unique_lows, first_indices, ngram_ids = np.unique(
        low, return_index=True, return_inverse=True
    )
    sizes = high[first_indices] - unique_lows
    text_indices = sequence_ids_at(
        index.bounds, index.order[concat_ranges(unique_lows, sizes)]
    )
    ngram_text_keys, _ = unique_counts(
        offsets_to_sequence_ids(lengths_to_offsets(sizes)) * n_texts + text_indices
    )
    ngram_offsets = np.searchsorted(
        ngram_text_keys, np.arange(len(unique_lows) + 1) * n_texts
    )
    ngram_ids, item_indices = np.unique(np.stack([ngram_ids, item_indices]), axis=1)
    counts = np.diff(ngram_offsets)[ngram_ids]
    text_indices = (
        ngram_text_keys[concat_ranges(ngram_offsets[ngram_ids], counts)] % n_texts
    )
    return np.stack([text_indices, np.repeat(item_indices, counts)])


def _find_longest_in_shard(
    broadcast_block: Broadcast, shard: pa.RecordBatch
) -> Columns:
    block: _BenchmarkBlock = broadcast_block.value
    index, query = block.against(shard["text"])
    lengths, positions = np.zeros((2, len(query)), np.int64)
    for length, starts, low, _ in index.search(query):
        lengths[starts], positions[starts] = length, index.order[low]
    starts = np.flatnonzero(lengths)
    item_indices = sequence_ids_at(block.bounds, starts)
    text_indices = sequence_ids_at(index.bounds, positions[starts])
    return {
        "item_id": block.item_ids.take(item_indices),
        "item_start": starts - block.bounds[item_indices],
        "length": lengths[starts],
        "doc_id": shard["doc_id"].take(text_indices),
        "doc_start": positions[starts] - index.bounds[text_indices],
    }
