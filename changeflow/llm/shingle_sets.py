"""Build word shingle sets, keeping them only for documents that could have a near-duplicate.

Most documents have too many unique shingles to reach the similarity threshold. Pruning them takes
only hashes and one shuffle, and leaves a fraction of the corpus for the similarity join.
"""

from __future__ import annotations

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, octet_length

from changeflow.llm.arrays import (
    lengths_to_offsets,
    mix64,
    concat_ranges,
    run_starts,
    segment_sums,
)
from changeflow.llm.corpus import ROW_KEY, row_key, repartition_if_small
from changeflow.llm.tasks import (
    Columns,
    to_list_array,
    flatten_values,
    map_chunks,
    map_groups,
)
from changeflow.llm.words import hash_words, split_words

_TEXT_BYTES_PER_BUCKET = 8 * 1024 * 1024


def hash_shingles(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes, and the per-text offsets."""
    words = split_words(texts)
    counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    # Pad each text so that one shorter than the shingle size still yields a single shingle.
    padding = shingle_words - 1
    padded = np.insert(
        hash_words(words.tokens), np.repeat(words.bounds[1:], padding), 0
    )
    rolling = padded[: len(padded) - padding]
    for step in range(1, shingle_words):
        rolling = mix64(rolling) + padded[step : step + len(rolling)]
    starts = words.bounds[:-1] + padding * np.arange(len(counts))
    hashes = mix64(rolling[concat_ranges(starts, counts)]).view(np.int64)
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_first = run_starts(hashes)
    is_first[offsets[:-1][counts > 0]] = True
    return hashes[is_first], lengths_to_offsets(segment_sums(is_first, offsets))


def build_shingle_sets(
    docs: DataFrame, shingle_words: int, threshold_percent: int
) -> DataFrame:
    """Return each row's ``doc_id``, row key, set ``size``, set ``digest`` and ``shingles``.

    ``shingles`` is empty if less than ``threshold_percent`` of the set can occur in other rows.
    """
    texts = repartition_if_small(docs).select(
        "doc_id", *row_key("doc_id", "text"), "text"
    )
    total_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    sampled_shingles = map_chunks(
        texts.select("row_id", "text"),
        partial(
            _bucket_sampled_shingles,
            shingle_words,
            total_bytes // _TEXT_BYTES_PER_BUCKET + 1,
        ),
        "bucket BIGINT, lone ARRAY<BIGINT>, lone_owners ARRAY<BIGINT>, "
        "common ARRAY<BIGINT>, common_owners ARRAY<BIGINT>",
    )
    # Counts are combined for rows with the same id. This may keep extra rows but never prunes one.
    shared = map_groups(
        sampled_shingles, ["bucket"], _find_shared_shingle_rows, "row_id BIGINT"
    )
    shared_counts = shared.groupBy("row_id").agg(count("*").alias("n_shared"))
    return map_chunks(
        texts.join(shared_counts.hint("shuffle_hash"), "row_id", "left"),
        partial(_build_set_columns, shingle_words, threshold_percent),
        "size BIGINT, digest BINARY, shingles ARRAY<BIGINT>",
        carry=["doc_id", *ROW_KEY],
    )


def _is_sampled_shingle(hashes: np.ndarray) -> np.ndarray:
    """Sample half of all shingles by hash. Unsampled shingles are assumed to be shared."""
    return hashes >= 0


def _bucket_sampled_shingles(
    shingle_words: int, n_buckets: int, chunk: pa.RecordBatch
) -> Columns:
    """Hash-partition the sampled shingles, returning one row per bucket.

    A shingle duplicated within the chunk is emitted once, which limits skew from hot keys. Its rows
    are already known to share it, so their ids can go to any bucket.
    """
    hashes, offsets = hash_shingles(chunk["text"], shingle_words)
    row_ids = np.repeat(chunk["row_id"].to_numpy(), np.diff(offsets))[
        _is_sampled_shingle(hashes)
    ]
    hashes = hashes[_is_sampled_shingle(hashes)]
    is_duplicate, is_first = _mark_duplicates(hashes)
    singletons = hashes[~is_duplicate]
    duplicates = hashes[is_duplicate & is_first]
    shared_row_ids = row_ids[is_duplicate]
    columns = {
        "lone": (singletons, singletons % n_buckets),
        "lone_owners": (row_ids[~is_duplicate], singletons % n_buckets),
        "common": (duplicates, duplicates % n_buckets),
        "common_owners": (
            shared_row_ids,
            (hashes.sum() % n_buckets + concat_ranges(0, [len(shared_row_ids)]) // 256),
        ),
    }
    buckets = np.unique(
        np.concatenate([bucket_ids % n_buckets for _, bucket_ids in columns.values()])
    )
    bucketed = {"bucket": buckets}
    for name, (values, bucket_ids) in columns.items():
        bucket_ids = (bucket_ids % n_buckets).astype(np.min_scalar_type(n_buckets))
        order = np.argsort(bucket_ids, kind="stable")
        starts = np.searchsorted(bucket_ids[order], buckets)
        bucketed[name] = to_list_array(values[order], np.append(starts, len(values)))
    return bucketed


def _find_shared_shingle_rows(bucket: pa.Table) -> Columns:
    """Emit a row's id once for each sampled shingle that it shares with another row."""
    singletons = flatten_values(bucket["lone"])
    row_ids = flatten_values(bucket["lone_owners"])
    is_duplicate, _ = _mark_duplicates(
        np.concatenate([singletons, flatten_values(bucket["common"])])
    )
    shared_row_ids = flatten_values(bucket["common_owners"])
    return {
        "row_id": np.concatenate(
            [row_ids[is_duplicate[: len(singletons)]], shared_row_ids]
        )
    }


def _mark_duplicates(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of all duplicated values, and a mask of one occurrence per distinct value."""
    order = np.argsort(values)
    is_run_start = run_starts(values[order])
    is_duplicate, is_first = np.empty((2, len(values)), bool)
    is_duplicate[order], is_first[order] = (
        ~(is_run_start & np.roll(is_run_start, -1)),
        is_run_start,
    )
    return is_duplicate, is_first


def _build_set_columns(
    shingle_words: int, threshold_percent: int, chunk: pa.RecordBatch
) -> Columns:
    hashes, offsets = hash_shingles(chunk["text"], shingle_words)
    sizes = np.diff(offsets)
    n_unshared = (
        segment_sums(_is_sampled_shingle(hashes), offsets)
        - chunk["n_shared"].fill_null(0).to_numpy()
    )
    is_candidate = 100 * (sizes - n_unshared) >= threshold_percent * sizes
    return {
        "size": sizes,
        "digest": [
            xxhash.xxh3_128_digest(hashes[a:b]) for a, b in pairwise(offsets.tolist())
        ],
        "shingles": to_list_array(
            hashes[np.repeat(is_candidate, sizes)],
            lengths_to_offsets(sizes * is_candidate),
        ),
    }
