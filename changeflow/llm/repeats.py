"""Exact substring deduplication: remove long byte strings that occur more than once in a corpus.

A *window* is a string of ``min_length`` bytes. A single index over the whole corpus would be too
large, so the corpus is sharded in a way that co-locates identical windows:

1. Each window selects an *anchor* (a minimizer), a substring determined only by its content.
   Consecutive windows with the same anchor form a *segment*, so identical windows fall in segments
   with identical anchors.
2. Anchors that occur once are dropped, and identical segments are deduplicated into one *variant*
   with a count, pre-aggregating within each task. Up to here only hashes are shuffled, and any
   number of copies of a text reduce to one. Segments are treated as identical if both their anchor
   hashes and their own 64-bit hashes match.
3. The variants are hash-partitioned into shards by anchor. Each shard gets a run-length index,
   whose matching statistics identify the windows that also occur at another position.

A frequent line causes skew: its anchor has too many variants for one shard. These variants are
re-segmented with a longer anchor, which includes the bytes that distinguish them. In the final pass
the anchor is the whole window, so it has a single variant.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    expr,
    inline,
    lit,
    pmod,
    sort_array,
    struct,
    substring,
    transform,
)

from changeflow.llm.arrays import (
    GOLDEN_RATIO_64,
    sliding_uint64_view,
    hash_spans,
    sequence_ids_at,
    run_starts,
)
from changeflow.llm.corpus import ROW_KEY, row_key, repartition_if_small
from changeflow.llm.run_length_index import RunLengthIndex
from changeflow.llm.scratch import ScratchWorkspace, persist_result
from changeflow.llm.tasks import Columns, flatten_bytes, map_chunks, map_groups
from changeflow.plans.frames import union_all

# Identifies the piece of a document at byte offset ``origin``. Each document starts as one piece.
_PIECE_KEY = [*ROW_KEY, "origin"]
_SPAN_COLUMNS = [*ROW_KEY, "start", "end"]
_SPAN_SCHEMA = "row_id BIGINT, row_hash BIGINT, start INT, end INT"
_SEGMENT_SCHEMA = (
    f"{_SPAN_SCHEMA}, origin INT, copies BIGINT, anchor BIGINT, digest BIGINT"
)
# Block size for the anchor search. An offset within a block fits in the low half of a 32-bit key.
_STRETCH = 1 << 16


def remove_repeats(
    docs: DataFrame, min_length: int = 200, shard_bytes: int = 1 << 18
) -> DataFrame:
    """Remove every byte covered by a ``min_length``-byte string that occurs more than once.

    Returns one row per input row: ``doc_id``, ``n_bytes``, ``spans`` (the maximal removed ranges,
    as half-open byte offsets) and ``kept``, the remaining UTF-8 bytes. ``kept`` is binary because a
    span may split a character. All occurrences are removed, including overlapping ones and those
    within a single document. Matches never cross document boundaries.

    Null text is treated as empty. IDs may be null or duplicated; a duplicate row counts like any
    other copy. Empty input gives an empty result. ``shard_bytes`` controls the index size and does
    not affect the result.
    """
    if not 8 <= min_length <= _STRETCH // 2:
        raise ValueError(f"min_length must be between 8 and {_STRETCH // 2}")
    texts_df = repartition_if_small(docs).select(
        "doc_id", *row_key("doc_id", "text"), col("text").cast("binary")
    )
    with ScratchWorkspace(docs.sparkSession, "repeat-search") as scratch:
        spans_df = _find_repeated_spans(
            texts_df.drop("doc_id"), min_length, shard_bytes, scratch
        )
        sorted_spans = sort_array(collect_set(struct("start", "end"))).alias("marks")
        doc_spans_df = persist_result(
            spans_df.groupBy(*ROW_KEY).agg(sorted_spans), "repeats"
        )
    return map_chunks(
        texts_df.join(doc_spans_df, ROW_KEY, "left").drop(*ROW_KEY),
        _remove_chunk_spans,
        "n_bytes BIGINT, spans ARRAY<STRUCT<start: BIGINT, end: BIGINT>>, kept BINARY",
        carry=["doc_id"],
    )


def _find_repeated_spans(
    texts_df: DataFrame, min_length: int, shard_bytes: int, scratch: ScratchWorkspace
) -> DataFrame:
    """Return possibly overlapping spans whose union covers exactly the repeated windows."""
    pieces_df = texts_df.selectExpr(*ROW_KEY, "0 AS origin", "1L AS copies", "text")
    span_dfs = []
    for anchor_fraction in (0.4, 0.92, 1):
        anchor_length = max(round(anchor_fraction * min_length), 8)
        segment_chunk = partial(_segments, min_length, anchor_length)
        segments_df = scratch.save(
            map_chunks(pieces_df, segment_chunk, _SEGMENT_SCHEMA)
        )
        span_dfs.append(segments_df.filter("copies = 0"))
        candidates_df = _filter_recurring_anchors(
            segments_df.filter("copies > 0"), scratch
        )
        first_occurrence = F.min(struct(*_PIECE_KEY, "start", "end")).alias("first")
        variants_df = candidates_df.groupBy("anchor", "digest").agg(
            F.sum("copies").alias("copies"), first_occurrence
        )
        variants_df = scratch.save(
            variants_df.select("anchor", "digest", "copies", "first.*")
        )
        duplicates_df = variants_df.filter("copies > 1").hint("shuffle_hash")
        span_dfs.append(
            candidates_df.join(duplicates_df, ["anchor", "digest"], "left_semi")
        )
        if anchor_length == min_length:
            break
        # Skip anchors whose variants all have duplicates: their windows are already known to repeat.
        unresolved_anchors_df = (
            variants_df.groupBy("anchor")
            .agg(
                F.min("copies").alias("fewest"),
                F.sum(expr("end - start")).alias("size"),
            )
            .filter("fewest = 1")
            .select("anchor", (col("size") > shard_bytes).alias("crowded"))
        )
        unresolved_variants_df = scratch.join_back(
            variants_df, unresolved_anchors_df, "anchor"
        )
        variant_texts_df = scratch.save(_with_text(unresolved_variants_df, pieces_df))
        span_dfs.append(
            _find_indexed_matches(
                variant_texts_df.filter("NOT crowded"), min_length, shard_bytes
            )
        )
        pieces_df = variant_texts_df.filter("crowded").selectExpr(
            *ROW_KEY, "start AS origin", "copies", "text"
        )
        if pieces_df.isEmpty():
            break
    return union_all(df.select(*_SPAN_COLUMNS) for df in span_dfs)


def _filter_recurring_anchors(
    segments_df: DataFrame, scratch: ScratchWorkspace
) -> DataFrame:
    counts_df = segments_df.groupBy("anchor").agg(F.sum("copies").alias("total"))
    recurring_df = counts_df.filter("total > 1").select("anchor")
    return scratch.save(
        scratch.join_back(segments_df, recurring_df, "anchor", "left_semi")
    )


def _with_text(variants_df: DataFrame, pieces_df: DataFrame) -> DataFrame:
    """Add each variant's bytes, grouping by piece first so the join does not duplicate pieces."""
    variant_list = collect_list(struct("anchor", "copies", "crowded", "start", "end"))
    joined_df = pieces_df.join(
        variants_df.groupBy(*_PIECE_KEY).agg(variant_list.alias("wanted")), _PIECE_KEY
    )

    def add_text(variant: Column) -> Column:
        offset = variant.start - col("origin")
        length = variant.end - variant.start
        return variant.withField("text", substring("text", offset + 1, length))

    return joined_df.select(*ROW_KEY, inline(transform("wanted", add_text)))


def _find_indexed_matches(
    variants_df: DataFrame, min_length: int, shard_bytes: int
) -> DataFrame:
    total_bytes = variants_df.selectExpr("sum(end - start)").first()[0] or 0
    shard = pmod("anchor", lit(total_bytes // shard_bytes + 1)).alias("shard")
    sharded_df = variants_df.select(shard, *_SPAN_COLUMNS, "text")
    return map_groups(
        sharded_df, ["shard"], partial(_match_shard, min_length), _SPAN_SCHEMA
    )


def _segments(min_length: int, anchor_length: int, chunk: pa.RecordBatch) -> Columns:
    """Segment a chunk. Duplicates get 0 ``copies`` and count toward their first occurrence."""
    data, bounds = flatten_bytes(chunk["text"])
    anchor_positions = _find_anchor_positions(data, min_length, anchor_length)
    # Windows starting at or after these offsets would extend past the end of their text.
    start_limits = np.maximum(bounds[1:] - min_length + 1, bounds[:-1])
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[: len(anchor_positions)] = run_starts(anchor_positions)
    is_boundary[bounds] = is_boundary[start_limits] = True
    boundaries = np.flatnonzero(is_boundary)
    row_indices = sequence_ids_at(bounds, boundaries[:-1])
    in_bounds = boundaries[:-1] < start_limits[row_indices]
    starts = boundaries[:-1][in_bounds]
    ends = boundaries[1:][in_bounds] + min_length - 1
    anchors = hash_spans(
        data, anchor_positions[starts], np.full(len(starts), anchor_length)
    )
    digests = hash_spans(data, starts, ends - starts)
    row_indices = row_indices[in_bounds]
    shifts = chunk["origin"].to_numpy() - bounds[:-1]
    return {
        **_build_span_columns(chunk, row_indices, starts, ends, shifts),
        "origin": chunk["origin"].take(row_indices),
        "copies": _merge_duplicate_counts(
            chunk["copies"].to_numpy()[row_indices], anchors, digests
        ),
        "anchor": anchors.view(np.int64),
        "digest": digests.view(np.int64),
    }


def _merge_duplicate_counts(
    counts: np.ndarray, anchors: np.ndarray, digests: np.ndarray
) -> np.ndarray:
    """Sum the counts of identical segments into their first occurrence, leaving the rest at 0."""
    _, first_indices, inverse = np.unique(
        digests, return_index=True, return_inverse=True
    )
    target_indices = first_indices[inverse]
    merged_counts = np.zeros_like(counts)
    np.add.at(
        merged_counts,
        np.where(
            anchors[target_indices] == anchors, target_indices, np.arange(len(counts))
        ),
        counts,
    )
    return merged_counts


def _find_anchor_positions(
    data: np.ndarray, min_length: int, anchor_length: int
) -> np.ndarray:
    """Locate each window's anchor: the leftmost candidate whose first eight bytes hash lowest."""
    view = sliding_uint64_view(data)
    n_candidates = min_length - anchor_length + 1
    positions = np.empty(max(len(data) - min_length + 1, 0), np.int32)
    block_offsets = np.arange(_STRETCH, dtype=np.uint32)
    for start in range(0, len(positions), _STRETCH - n_candidates):
        count = min(_STRETCH - n_candidates, len(positions) - start)
        hashes = (
            view[start : start + count + n_candidates - 1] * GOLDEN_RATIO_64
        ) >> np.uint64(48)
        min_keys = hashes.astype(np.uint32) << 16 | block_offsets[: len(hashes)]
        width = 1
        while width < n_candidates:
            step = min(width, n_candidates - width)
            min_keys = np.minimum(min_keys[:-step], min_keys[step:])
            width = width + step
        positions[start : start + count] = (min_keys & (_STRETCH - 1)) + start
    return positions


def _match_shard(min_length: int, shard: pa.Table) -> Columns:
    data, bounds = flatten_bytes(shard["text"])
    is_repeated = RunLengthIndex.build(data, bounds).matching_statistics() >= min_length
    boundaries = np.flatnonzero(np.diff(is_repeated, prepend=False, append=False))
    starts = boundaries[0::2]
    ends = boundaries[1::2] + min_length - 1
    shifts = shard["start"].to_numpy() - bounds[:-1]
    return _build_span_columns(
        shard, sequence_ids_at(bounds, starts), starts, ends, shifts
    )


def _build_span_columns(
    batch: pa.RecordBatch | pa.Table,
    row_indices: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    shifts: np.ndarray,
) -> Columns:
    """Build span columns, adding each row's shift to make offsets relative to the document."""
    keys = {name: pc.take(batch[name], row_indices) for name in ROW_KEY}
    return {
        **keys,
        "start": starts + shifts[row_indices],
        "end": ends + shifts[row_indices],
    }


def _remove_chunk_spans(chunk: pa.RecordBatch) -> Columns:
    texts = chunk["text"].fill_null(b"").to_pylist()
    row_indices = pc.list_parent_indices(chunk["marks"]).to_numpy().tolist()
    starts, ends = (
        field.to_numpy().tolist() for field in chunk["marks"].flatten().flatten()
    )
    spans: list[list[tuple[int, int]]] = [[] for _ in texts]
    for row_index, start, end in zip(row_indices, starts, ends, strict=True):
        merged = spans[row_index]
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return {
        "n_bytes": [len(text) for text in texts],
        "spans": spans,
        "kept": [
            _remove_spans(text, text_spans)
            for text, text_spans in zip(texts, spans, strict=True)
        ],
    }


def _remove_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    boundaries = [0, *(offset for span in spans for offset in span), len(text)]
    return b"".join(
        text[start:end]
        for start, end in zip(boundaries[::2], boundaries[1::2], strict=True)
    )
