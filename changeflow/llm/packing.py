"""Pack documents into training sequences that each contain a target mixture of sources.

Each source is a token queue with its documents in pseudo-random order. Deficit round-robin merges
the queues into one stream, which is split into windows, so only the last sequence can be partial.
Texts are tokenized once, and the ids are shuffled once, to compute each document's queue offset.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    col,
    collect_list,
    concat,
    desc,
    expr,
    lit,
    make_valid_utf8,
    rpad,
    shiftrightunsigned,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)
from tokenizers import Tokenizer

from changeflow.llm.arrays import lengths_to_offsets, sequence_ids_at, concat_ranges
from changeflow.llm.corpus import repartition_if_small
from changeflow.llm.round_robin import RoundRobinSchedule
from changeflow.llm.scratch import persist_result
from changeflow.llm.tasks import Columns, to_binary_array, flatten_bytes, map_chunks
from changeflow.llm.token_ids import worker_encoder
from changeflow.plans.lookup import broadcast_if_small

_SLICES_PER_PARTITION = 32


def pack_mixture(
    docs: DataFrame,
    tokenizer_file: str,
    weights: Mapping[str, float] | None = None,
    window: int = 2048,
    eos_id: int = 1,
    own_queues: int = 255,
) -> DataFrame:
    """Split ``docs`` (``doc_id``, ``text``, ``source``) into pieces and assign them to sequences.

    Each document is encoded as its token ids followed by ``eos_id``. Returns one row per piece:
    ``doc_id``, ``source``, ``doc_tokens``, ``start`` (within the document), ``length``,
    ``sequence_id``, ``offset`` (within the sequence) and ``ids`` (little-endian uint32).

    ``weights`` are the sources' target shares of every sequence. When a source is exhausted, its
    share is redistributed proportionally; sources without a weight are packed last. By default the
    shares match the whole corpus; the ``own_queues`` largest sources then get dedicated queues, and
    all others share one. No token is dropped or duplicated, and the result does not depend on
    input partitioning or order.

    A null text is treated as empty and yields only ``eos_id``. A null source goes to the shared
    queue. Document ids are passed through: every row is packed, including duplicates. Empty input
    produces empty output.
    """
    if window < 1 or any(
        not 0 <= weight < math.inf for weight in (weights or {}).values()
    ):
        raise ValueError("window must be positive, and weights finite and not negative")
    tokenizer_json = Path(tokenizer_file).read_text("utf-8")
    max_token_id = max(eos_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
    token_dtype = np.min_scalar_type(max_token_id)
    rank = shiftrightunsigned(xxhash64("doc_id", "text"), 1).alias("rank")
    tokenized = map_chunks(
        repartition_if_small(docs).select(
            "doc_id", "source", rank, make_valid_utf8("text").alias("text")
        ),
        partial(
            _tokenize,
            docs.sparkSession.sparkContext.broadcast(tokenizer_json),
            eos_id,
            token_dtype,
        ),
        "doc_tokens BIGINT, ids BINARY",
        carry=["doc_id", "source", "rank"],
    )
    tokenized = persist_result(tokenized, "token-ids")

    source_sizes = tokenized.groupBy("source").agg(F.sum("doc_tokens").alias("tokens"))
    sources = (
        sorted(weights) if weights else _get_largest_sources(source_sizes, own_queues)
    )
    queue = _assign_queue(sources)
    tokens_by_queue = dict(source_sizes.groupBy(queue).agg(F.sum("tokens")).collect())
    queue_sizes = [
        tokens_by_queue.get(queue_id, 0) for queue_id in range(len(sources) + 1)
    ]
    shares = [0, *map(weights.get, sources)] if weights else queue_sizes
    dtypes = dict(tokenized.dtypes)
    return map_chunks(
        _with_queue_starts(tokenized.withColumn("queue", queue), queue_sizes),
        partial(
            _split_into_pieces,
            RoundRobinSchedule.of(queue_sizes, shares, window),
            window,
            token_dtype,
        ),
        f"doc_id {dtypes['doc_id']}, source {dtypes['source']}, doc_tokens BIGINT, start BIGINT, "
        "length BIGINT, sequence_id BIGINT, offset BIGINT, ids BINARY",
        sized_by="ids",
        chunk_bytes=1 << 17,
    )


def assemble_sequences(
    pieces: DataFrame, window: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return each sequence's ``sequence_id``, ``n_tokens`` and ``ids``, padded to ``window``."""
    ordered_ids = sort_array(collect_list(struct("offset", "ids"))).ids
    concatenated = aggregate(ordered_ids, lit(b""), lambda acc, ids: concat(acc, ids))
    return pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        rpad(concatenated, 4 * window, lit(pad_id.to_bytes(4, "little"))).alias("ids"),
    )


def _get_largest_sources(source_sizes: DataFrame, limit: int) -> list[str]:
    largest = (
        source_sizes.filter("source IS NOT NULL")
        .orderBy(desc("tokens"), "source")
        .take(limit)
    )
    return sorted(row.source for row in largest)


def _assign_queue(sources: list[str]) -> Column:
    """Assign ``sources`` to queues numbered from 1, and all other sources to queue 0."""
    return zeroifnull(array_position(lit(sources), col("source")))


def _with_queue_starts(tokenized: DataFrame, queue_sizes: list[int]) -> DataFrame:
    """Add ``queue_start``, the number of tokens before each document in its queue.

    Each queue is sliced by rank in proportion to its size, so a large source does not cause skew.
    """
    n_partitions = int(tokenized.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slice_counts = [
        _SLICES_PER_PARTITION * n_partitions * size // (sum(queue_sizes) + 1) + 1
        for size in queue_sizes
    ]
    widths = ", ".join(f"{(2**63 - 1) // count}L" for count in slice_counts)
    sliced = tokenized.withColumn("slice", expr(f"rank div array({widths})[queue]"))

    # Safe to collect: the number of slices scales with cluster parallelism, not corpus size.
    sizes = (
        sliced.groupBy("queue", "slice")
        .agg(F.sum("doc_tokens").alias("tokens"))
        .toArrow()
    )
    sizes = sizes.sort_by([("queue", "ascending"), ("slice", "ascending")])
    starts = (
        lengths_to_offsets(sizes["tokens"].to_numpy())[:-1]
        - lengths_to_offsets(queue_sizes)[sizes["queue"]]
    )
    slice_starts = sliced.sparkSession.createDataFrame(
        sizes.append_column("slice_start", [starts])
    )

    slice_window = Window.partitionBy("queue", "slice").orderBy(
        "rank", "doc_id", "source"
    )
    offset_in_slice = F.sum("doc_tokens").over(
        slice_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sliced.withColumn("within", zeroifnull(offset_in_slice))
        .join(broadcast_if_small(slice_starts), ["queue", "slice"])
        .selectExpr(
            "doc_id",
            "source",
            "doc_tokens",
            "ids",
            "queue",
            "slice_start + within AS queue_start",
        )
    )


def _tokenize(
    tokenizer_json: Broadcast, eos_id: int, token_dtype: np.dtype, chunk: pa.RecordBatch
) -> Columns:
    ids, doc_offsets = worker_encoder(tokenizer_json.value).encode(chunk["text"])
    counts = np.diff(doc_offsets) + 1
    ids = np.insert(ids.astype(token_dtype), doc_offsets[1:], eos_id)
    return {
        "doc_tokens": counts,
        "ids": to_binary_array(ids, lengths_to_offsets(counts) * ids.itemsize),
    }


def _split_into_pieces(
    schedule: RoundRobinSchedule,
    window: int,
    token_dtype: np.dtype,
    chunk: pa.RecordBatch,
) -> Columns:
    queues, starts, counts = (
        chunk[c].to_numpy() for c in ("queue", "queue_start", "doc_tokens")
    )
    doc_offsets = lengths_to_offsets(counts)
    positions = np.empty(doc_offsets[-1], np.int64)
    for queue in np.unique(queues):
        in_queue = queues == queue
        token_indices = concat_ranges(starts[in_queue], counts[in_queue])
        positions[np.repeat(in_queue, counts)] = schedule.positions(
            queue, token_indices
        )

    is_boundary = np.ones(len(positions) + 1, bool)
    is_boundary[1:-1] = (np.diff(positions) != 1) | (np.diff(positions // window) != 0)
    is_boundary[doc_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    doc_indices = sequence_ids_at(doc_offsets, boundaries[:-1])
    sequence_ids, sequence_offsets = np.divmod(positions[boundaries[:-1]], window)
    return {
        **{
            name: chunk[name].take(doc_indices)
            for name in ("doc_id", "source", "doc_tokens")
        },
        "start": boundaries[:-1] - doc_offsets[doc_indices],
        "length": np.diff(boundaries),
        "sequence_id": sequence_ids,
        "offset": sequence_offsets,
        "ids": to_binary_array(
            flatten_bytes(chunk["ids"])[0].view(token_dtype).astype("<u4"),
            4 * boundaries,
        ),
    }
