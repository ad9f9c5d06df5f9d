"""A quality classifier based on supervised subword embeddings (Joulin et al., 2017).

A document is represented by the mean embedding of its hashed words, word bigrams and character
n-grams, and a softmax layer maps that mean to class probabilities. The model is trained with
stochastic gradient descent on a bounded sample. Scoring reads each text in full, with no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit, xxhash64

from changeflow.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    unique_counts,
    mix64,
    concat_ranges,
    segment_sums,
)
from changeflow.llm.corpus import (
    unpack_extra_columns,
    resolve_majority_labels,
    repartition_if_small,
    pack_extra_columns,
)
from changeflow.llm.tasks import Columns, chunks, flatten_bytes, map_chunks
from changeflow.llm.words import hash_words, split_words
from changeflow.plans.frames import create_small_df

_BUCKET_BITS = 18
_NGRAM_SIZES = (2, 3, 4)
# Feature ID 0 means no feature. ID 1 is shared by all bigrams that repeat the same word, which
# would otherwise have to be learned separately for each word.
_NONE, _STUTTER = 0, 1
# Upweight bigrams: a word's dozen or more character n-grams would otherwise dominate the mean.
_PAIR_WEIGHT = 4
# Sentinel for the start and end of a word: one past the last Unicode code point.
_WORD_BOUNDARY = 0x110000


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. The sample is capped at ``max_documents`` IDs and ``max_bytes`` of text."""

    max_documents: int = 4000
    max_bytes: int = 32 * 1024 * 1024
    dimensions: int = 8
    steps: int = 12_000
    learning_rate: float = 2.0
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """``softmax(mean(embeddings[features]) @ output + bias)``; class 1 is good quality."""

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        config: TrainingConfig = TrainingConfig(),
    ) -> QualityModel:
        """Train on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``label``).

        Null labels and null IDs are ignored, and duplicate labels are resolved by majority vote.
        With no training examples, the model scores every text 0.5.
        """
        sample = _sample_training_data(docs, labels, config)
        feature_bags = [
            bag
            for batch in sample.to_batches()
            for chunk in chunks(batch)
            for bag in _Features.of(chunk["text"]).bags()
        ]
        return _train_sgd(feature_bags, sample["label"].to_numpy(), config)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score``, the probability of label 1, for every row.

        The score depends only on the text. A null or blank text has no features and is scored from
        the model's bias. IDs are passed through unchanged, so they may be null or duplicated.
        """
        return self._scored(
            repartition_if_small(docs).select("doc_id", "text"), ["doc_id"]
        )

    def keep_good(self, docs: DataFrame, threshold: float = 0.3) -> DataFrame:
        """Filter to rows that score at least ``threshold``, preserving all columns."""
        scored_df = self._scored(
            pack_extra_columns(repartition_if_small(docs)), ["text", "others"]
        )
        return unpack_extra_columns(scored_df.filter(col("score") >= threshold), docs)

    def _scored(self, df: DataFrame, passthrough_columns: list[str]) -> DataFrame:
        # Mean pooling and the output layer are both linear, so each embedding reduces to a scalar.
        margins = self.embeddings @ (self.output[:, 1] - self.output[:, 0])
        broadcast_margins = df.sparkSession.sparkContext.broadcast(margins)
        scorer = partial(
            _score_chunk, broadcast_margins, float(self.bias[1] - self.bias[0])
        )
        return map_chunks(df, scorer, "score DOUBLE", carry=passthrough_columns)


@dataclass(frozen=True)
class _Features:
    """Feature IDs for a chunk of texts. Subword features are stored once per distinct word."""

    text_bounds: np.ndarray
    words: np.ndarray
    pairs: np.ndarray
    subwords: np.ndarray
    subword_bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _Features:
        tokenized = split_words(texts, fold_case=False)
        vocab, word_ids = tokenized.encoded()
        vocab_hashes = hash_words(vocab)
        hashes = vocab_hashes[word_ids]
        prev_hashes = np.roll(hashes, 1)
        prev_hashes[tokenized.bounds[:-1][tokenized.counts > 0]] = 0
        bigram_ids = np.where(
            prev_hashes == hashes,
            _STUTTER,
            _hash_to_bucket(mix64(prev_hashes) + hashes * GOLDEN_RATIO_64),
        )
        return cls(
            tokenized.bounds,
            word_ids,
            bigram_ids,
            *_extract_subword_features(vocab, vocab_hashes),
        )

    def bags(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return each text's distinct feature IDs and their normalized weights."""
        feature_bags = []
        subword_counts = np.diff(self.subword_bounds)
        for start, end in pairwise(self.text_bounds.tolist()):
            word_ids = self.words[start:end]
            subword_ids = self.subwords[
                concat_ranges(self.subword_bounds[word_ids], subword_counts[word_ids])
            ]
            bigram_ids = np.repeat(self.pairs[start:end], _PAIR_WEIGHT)
            feature_ids, counts = unique_counts(
                np.concatenate([subword_ids, bigram_ids])
            )
            feature_bags.append(
                (feature_ids, (counts / max(counts.sum(), 1)).astype(np.float32))
            )
        return feature_bags

    def means(self, values: np.ndarray) -> np.ndarray:
        """Return each text's weighted mean of the per-feature ``values``; 0 if it has no words."""
        word_sums = segment_sums(values[self.subwords], self.subword_bounds)
        totals = word_sums[self.words] + _PAIR_WEIGHT * values[self.pairs]
        counts = np.diff(self.subword_bounds)[self.words] + _PAIR_WEIGHT
        totals, counts = (
            segment_sums(terms, self.text_bounds) for terms in (totals, counts)
        )
        return totals / np.maximum(counts, 1)


def _hash_to_bucket(hashes: np.ndarray) -> np.ndarray:
    top_bits = (hashes * GOLDEN_RATIO_64) >> np.uint64(64 - _BUCKET_BITS)
    return top_bits.astype(np.int32) + _STUTTER + 1


def _extract_subword_features(
    words: pa.Array, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the character n-gram and whole-word feature IDs, and each word's offsets into them."""
    data, offsets = flatten_bytes(words)
    delimited_text = (
        np.insert(data, offsets, ord(" ")).tobytes().decode(errors="replace")
    )
    code_points = np.frombuffer(delimited_text.encode("utf-32-le"), np.uint32).astype(
        np.uint64
    )
    is_boundary = code_points == ord(" ")
    code_points[is_boundary] = _WORD_BOUNDARY
    boundaries = np.flatnonzero(is_boundary)

    feature_ids = np.full((len(code_points), len(_NGRAM_SIZES) + 1), _NONE, np.int32)
    feature_ids[boundaries[:-1], -1] = _hash_to_bucket(hashes)
    rolling_hashes = code_points
    within_word = np.ones(len(code_points), bool)
    for size in range(2, max(_NGRAM_SIZES) + 1):
        rolling_hashes = mix64(rolling_hashes[:-1]) + code_points[size - 1 :]
        within_word = within_word[:-1]
        if size in _NGRAM_SIZES:
            feature_ids[: len(rolling_hashes), _NGRAM_SIZES.index(size)] = (
                _hash_to_bucket(rolling_hashes) * within_word
            )
        within_word = within_word & ~is_boundary[size - 1 :]
    valid_indices = np.flatnonzero(feature_ids != _NONE)
    return feature_ids.ravel()[valid_indices], np.searchsorted(
        valid_indices, boundaries * feature_ids.shape[1]
    )


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> pa.Table:
    """Collect a sample of full labelled texts, selected by ID hash before any text is moved."""
    sizes_df = docs.groupBy("doc_id").agg(
        expr("sum(zeroifnull(octet_length(text)) + 16) AS size")
    )
    candidates = sizes_df.join(resolve_majority_labels(labels), "doc_id")
    candidates = candidates.orderBy(xxhash64("doc_id", lit(config.seed))).take(
        config.max_documents
    )
    selected, remaining_bytes = [], config.max_bytes
    for doc_id, size, label in candidates:
        if size <= remaining_bytes:
            selected.append((doc_id, label))
            remaining_bytes -= size
    selected_df = broadcast(
        create_small_df(docs.sparkSession, "doc_id BIGINT, label INT", selected)
    )
    sample = docs.select("doc_id", "text").join(selected_df, "doc_id").toArrow()
    return sample.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _train_sgd(
    feature_bags: list[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    config: TrainingConfig,
) -> QualityModel:
    """Train on one document per step in shuffled epochs, with linear learning rate decay to 0."""
    rng = np.random.default_rng(config.seed)
    # Zero-initialize the embeddings so that features unseen in training have no effect.
    embeddings = np.zeros(
        ((1 << _BUCKET_BITS) + _STUTTER + 1, config.dimensions), np.float32
    )
    output_weights = rng.standard_normal((config.dimensions, 2), np.float32)
    bias = np.log(np.bincount(labels, minlength=2) + 1, dtype=np.float32)
    epochs = [
        rng.permutation(len(feature_bags))
        for _ in range(config.steps // max(len(feature_bags), 1) + 1)
    ]
    for step, example_index in enumerate(np.concatenate(epochs)[: config.steps]):
        feature_ids, weights = feature_bags[example_index]
        vectors = embeddings.take(feature_ids, axis=0)
        hidden = weights @ vectors
        logits = hidden @ output_weights + bias
        error = np.exp(logits - np.logaddexp(*logits))
        error[labels[example_index]] -= 1
        error *= config.learning_rate * (1 - step / config.steps)
        embeddings[feature_ids] = vectors - np.outer(weights, output_weights @ error)
        output_weights -= np.outer(hidden, error)
    return QualityModel(embeddings, output_weights, bias)


def _score_chunk(margins: Broadcast, bias: float, chunk: pa.RecordBatch) -> Columns:
    margin = _Features.of(chunk["text"]).means(margins.value) + bias
    return {"score": np.exp(-np.logaddexp(0, -margin))}
