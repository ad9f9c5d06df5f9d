"""Score toxicity as the likelihood ratio of two Kneser-Ney bigram models, toxic and ordinary.

Independently trained models would differ on every rare n-gram by chance, and that noise would
outweigh the few informative words. Both models therefore share the same counts, split between the
classes. Unless there is evidence to the contrary, a bigram uses the class ratio of its last word,
and a word uses that of the corpus. Rare n-grams thus back off to shared counts and cancel out.

``P(w | v) = direct[v, w] + backoff[v] * continuation[w]``, and its logarithm is the sum of three
*terms*: one for ``v``, one for ``w``, and the bigram's gain over backoff. Spark estimates them from
all labelled documents into one table, which grows with the corpus and is never pruned.

A word or bigram that keeps its prior class ratio has exactly the same term in both models. Such
terms make up most of the table and cancel in the ratio, so scoring is exact without looking them up.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exp,
    expr,
    greatest,
    least,
    lit,
    log,
    log1p,
    rint,
    when,
    zeroifnull,
)

from changeflow.llm.arrays import unique_counts, offsets_to_sequence_ids
from changeflow.llm.corpus import (
    ROW_KEY,
    row_key,
    resolve_majority_labels,
    repartition_if_small,
)
from changeflow.llm.scratch import ScratchWorkspace, persist_result
from changeflow.llm.tasks import Columns, encoded, map_chunks
from changeflow.llm.term_weights import TermWeights
from changeflow.llm.words import NOT_ALPHANUMERIC, hash_words, split_words
from changeflow.plans.frames import union_all
from changeflow.plans.lookup import broadcast_if_small

_CLASSES = ("ordinary", "toxic")
# Absolute discount on bigram counts. A bigram that occurs in only one text is fully discounted.
_DISCOUNT = 0.75
# Prior odds that an n-gram is associated with one class.
_LEANING_ODDS = 0.002
# Minimum posterior probability for a class association to apply. Bigrams need a far higher one:
# there are many of them, and near-duplicates inflate bigram counts but not continuation counts.
_CREDIBLE_WORD, _CREDIBLE_PAIR = 0.02, 0.99
# Word ids are hashes. A term packs two ids; 0 is a wildcard and 1 marks the start of a text.
_WORD_NUMBERS, _START, _RESERVED = 1 << 31, 1, 2
_TERMS_PER_WORD = 3
# Log weights are stored in fixed point, as integer multiples of this unit.
_LOG_UNIT = 2.0**-20
# Added to a text's length, so that a single word cannot dominate the score of a very short text.
_LENGTH_PRIOR = 50
_CALIBRATION_STEP = 0.001


@dataclass(frozen=True)
class ToxicityModel:
    """Both models' ``table`` of terms, relative to their log-probability of an ``unseen`` word.

    ``contrasts`` holds the weight difference for every term on which the models differ.
    ``slope`` and ``intercept`` calibrate the per-word log-likelihood ratio to a probability.
    """

    table: DataFrame
    unseen: dict[str, float]
    contrasts: TermWeights
    broadcast_terms: int
    slope: float = 0.0
    intercept: float = 0.0

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, broadcast_terms: int = 1_000_000
    ) -> ToxicityModel:
        """Train on all documents labelled 0 or 1 in ``labels`` (``doc_id``, ``label``).

        ``broadcast_terms`` trades memory against shuffle volume and does not affect scores.

        Null labels and null ids are ignored, multiple labels are resolved by majority vote, and
        identical texts are deduplicated. Without a toxic example, every text scores below 0.5.
        """
        with ScratchWorkspace(docs.sparkSession, "toxicity") as scratch:
            examples = _build_training_examples(docs, labels, scratch)
            table, unseen_log_probs = _fit_language_models(examples)
            contrasts = table.filter("toxic <> ordinary").selectExpr(
                "term", "frequency", "toxic - ordinary AS contrast"
            )
            model = cls(
                table,
                unseen_log_probs,
                TermWeights.of(contrasts, broadcast_terms),
                broadcast_terms,
            )
            return model._calibrated(model._ratios(examples, "label", scratch))

    @cached_property
    def terms(self) -> TermWeights:
        """The weight lookup for all terms of both models."""
        return TermWeights.of(self.table, self.broadcast_terms)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``n_words``, ``log_ratio``, and ``score`` from 0 to 1.

        ``log_ratio`` is the toxic log-likelihood minus the ordinary one. The score depends only on
        the text. A null text, or one without words, is equally likely under both models. Ids are
        only passed through, so they may be null or duplicated. Other columns are ignored.
        """
        with ScratchWorkspace(docs.sparkSession, "toxicity") as scratch:
            ratios = self._ratios(
                repartition_if_small(docs).select("doc_id", "text"), "doc_id", scratch
            )
            logit = self.slope * col("ratio") + self.intercept
            scored = ratios.withColumn("score", 1 / (1 + exp(-logit))).drop("ratio")
            return persist_result(scored, "toxicity-scores")

    def likelihoods(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``n_words``, ``log_ordinary`` and ``log_toxic``.

        Both log-likelihoods are 0 for a text without words. Accepts the same input as ``score``,
        but is more expensive because it looks up every term.
        """
        with ScratchWorkspace(docs.sparkSession, "toxicity") as scratch:
            texts = repartition_if_small(docs).select("doc_id", "text")
            sums = self.terms.sums(texts, _extract_terms, "doc_id", scratch)
            log_likelihoods = [
                _text_log_score(name, self.unseen[name]).alias(f"log_{name}")
                for name in _CLASSES
            ]
            return persist_result(
                sums.select("doc_id", _n_words(), *log_likelihoods),
                "toxicity-likelihoods",
            )

    def _ratios(
        self, df: DataFrame, carry: str, scratch: ScratchWorkspace
    ) -> DataFrame:
        log_ratio = _text_log_score(
            "contrast", self.unseen["toxic"] - self.unseen["ordinary"]
        )
        return (
            self.contrasts.sums(df, _extract_terms, carry, scratch)
            .select(carry, _n_words(), log_ratio.alias("log_ratio"))
            .withColumn("ratio", expr(f"log_ratio / (n_words + {_LENGTH_PRIOR})"))
        )

    def _calibrated(self, ratios: DataFrame) -> ToxicityModel:
        """Fit a logistic calibration to a histogram of the training ratios with Newton's method."""
        ratio_bin = F.round(expr("least(greatest(ratio, -10), 10)") / _CALIBRATION_STEP)
        histogram = ratios.groupBy(ratio_bin, "label").count().collect()
        bins, labels, counts = np.array(sorted(histogram), float).reshape(-1, 3).T
        features = np.stack([bins * _CALIBRATION_STEP, np.ones(len(bins))])
        # A weak prior keeps the fit finite, and favours "ordinary" when there is no training signal.
        prior = np.array([0.0, -1.0])
        precision = np.diag([1e-4, 1.0])
        coefs = prior.copy()
        for _ in range(50):
            probs = np.exp(-np.logaddexp(0, -coefs @ features))
            gradient = features @ (counts * (probs - labels)) + precision @ (
                coefs - prior
            )
            hessian = (features * counts * probs * (1 - probs)) @ features.T + precision
            coefs -= np.linalg.solve(hessian, gradient) / 2
        return replace(self, slope=float(coefs[0]), intercept=float(coefs[1]))


def _n_words() -> Column:
    return expr(f"n_terms div {_TERMS_PER_WORD} AS n_words")


def _text_log_score(sum_column: str, unseen_log_score: float) -> Column:
    """Compute a text's log score from its summed term weights and the unseen-word baseline."""
    return col(sum_column) * _LOG_UNIT + _n_words() * unseen_log_score


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, scratch: ScratchWorkspace
) -> DataFrame:
    """Return deduplicated ``text`` and ``label`` rows, keeping the lowest row id of each."""
    keyed = docs.select("doc_id", *row_key("doc_id", "text"), "text")
    deduplicated_keys = (
        keyed.join(resolve_majority_labels(labels), "doc_id")
        .groupBy("row_hash", "label")
        .agg(F.min("row_id").alias("row_id"))
    )
    labelled = keyed.join(broadcast_if_small(scratch.save(deduplicated_keys)), ROW_KEY)
    return repartition_if_small(scratch.save(labelled.select("text", "label")))


def _hash_word_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return context terms, word terms and per-text offsets. A bigram's term is context + word."""
    tokenized = split_words(texts, NOT_ALPHANUMERIC)
    unique_words, codes = tokenized.encoded()
    word_ids = (
        hash_words(unique_words).view(np.int64) % (_WORD_NUMBERS - _RESERVED)
        + _RESERVED
    )[codes]
    previous_ids = np.roll(word_ids, 1)
    previous_ids[tokenized.bounds[:-1][tokenized.counts > 0]] = _START
    return previous_ids * _WORD_NUMBERS, word_ids, tokenized.bounds


def _extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    contexts, words, offsets = _hash_word_terms(texts)
    return (
        np.column_stack([contexts, words, contexts + words]).ravel(),
        offsets * _TERMS_PER_WORD,
    )


def _count_bigrams(chunk: pa.RecordBatch) -> Columns:
    """Compute each bigram's document frequency, so that repeats within a text count once."""
    contexts, words, offsets = _hash_word_terms(chunk["text"])
    bigrams, codes = encoded(contexts + words)
    occurrences, _ = unique_counts(
        codes * len(chunk) + offsets_to_sequence_ids(offsets)
    )
    codes, text_indices = np.divmod(occurrences, len(chunk))
    toxic_counts = np.bincount(
        codes[chunk["label"].to_numpy()[text_indices] == 1], minlength=len(bigrams)
    )
    return {"pair": bigrams, "total": np.bincount(codes), "toxic": toxic_counts}


def _fit_language_models(examples: DataFrame) -> tuple[DataFrame, dict[str, float]]:
    """Return the persisted term table and each class's log-probability of an unseen word."""
    with ScratchWorkspace(examples.sparkSession, "word-pairs") as scratch:
        counts = scratch.save(
            map_chunks(
                examples, _count_bigrams, "pair BIGINT, total BIGINT, toxic BIGINT"
            )
            .groupBy("pair")
            .agg(F.sum("total").alias("total"), F.sum("toxic").alias("toxic"))
        ).selectExpr("*", f"pair % {_WORD_NUMBERS} AS word", "pair - word AS previous")

        # A word's continuation count is the number of distinct words that it follows.
        words = scratch.save(
            counts.groupBy("word").agg(
                expr("count(*) AS contexts"),
                expr("sum(toxic * 1024 div total) / 1024 AS toxic_contexts"),
                expr("sum(total) AS frequency"),
            )
        )
        totals = words.agg(F.sum("toxic_contexts"), F.sum("contexts"), F.count("*"))
        n_toxic, n_contexts, n_words = totals.first()
        corpus_share = ((n_toxic or 0) + 1) / ((n_contexts or 0) + 2)

        word_share = _smoothed_toxic_ratio(
            "toxic_contexts", "contexts", lit(corpus_share), _CREDIBLE_WORD
        )
        words = words.withColumn("word_share", word_share)
        continuation_counts = _split_count_by_class(
            col("contexts") + 1, "word_share", corpus_share
        )
        # All unseen words share a single pseudocount.
        masses = words.agg(
            *[
                (zeroifnull(F.sum(c)) + 1).alias(n)
                for n, c in continuation_counts.items()
            ]
        )
        masses, shared_mass = masses.first().asDict(), (n_contexts or 0) + n_words + 1

        backoff_mass = counts.groupBy("previous").agg(
            expr(f"sum(if(total > 1, {_DISCOUNT}D, 1D)) AS left_over")
        )
        bigram_share = _smoothed_toxic_ratio(
            "toxic", "total", col("word_share"), _CREDIBLE_PAIR
        )
        bigrams = scratch.save(
            scratch.join_back(counts.filter("total > 1"), backoff_mass, "previous")
            .join(words.hint("shuffle_hash"), "word")
            .withColumn("pair_share", bigram_share)
            .select(
                "pair", "total", "left_over", "contexts", "word_share", "pair_share"
            )
        )
        # A bigram's discounted count, on the scale of the shared continuation counts.
        direct = (col("total") - _DISCOUNT) / col("left_over") * shared_mass
        direct_to_backoff = _split_count_by_class(
            direct / (col("contexts") + 1), "pair_share", col("word_share")
        )
        log_gains = {name: log1p(direct_to_backoff[name]) for name in _CLASSES}
        direct_counts = _split_count_by_class(direct, "pair_share", corpus_share)
        contexts = bigrams.groupBy(
            expr(f"pair - pair % {_WORD_NUMBERS} AS previous")
        ).agg(
            F.sum("total").alias("total"),
            *[(F.sum(direct_counts[n]) / masses[n]).alias(n) for n in direct_counts],
        )
        table = union_all(
            [
                _select_term_weights(
                    contexts, "previous", "total", {n: -log1p(n) for n in _CLASSES}
                ),
                _select_term_weights(
                    words,
                    "word",
                    "frequency",
                    {n: log(continuation_counts[n]) for n in _CLASSES},
                ),
                _select_term_weights(bigrams, "pair", "total", log_gains),
            ]
        )
        return persist_result(table, "toxicity-model"), {
            n: -math.log(masses[n]) for n in _CLASSES
        }


def _select_term_weights(
    df: DataFrame,
    term_column: str,
    frequency_column: str,
    log_weights: dict[str, Column],
) -> DataFrame:
    weights = [
        rint(log_weight / _LOG_UNIT).cast("int").alias(name)
        for name, log_weight in log_weights.items()
    ]
    return df.select(
        col(term_column).alias("term"),
        col(frequency_column).alias("frequency"),
        *weights,
    )


def _split_count_by_class(
    count: Column, share_column: str, prior: Column | float
) -> dict[str, Column]:
    """Reweight a shared count for each class. The two are equal if the toxic share is ``prior``."""
    class_weights = (1 - col(share_column)) / (1 - prior), col(share_column) / prior
    return {
        name: count * weight
        for name, weight in zip(_CLASSES, class_weights, strict=True)
    }


def _smoothed_toxic_ratio(
    toxic_column: str, total_column: str, prior: Column, min_posterior: float
) -> Column:
    """Shrink the observed toxic share toward ``prior``; use ``prior`` below ``min_posterior``."""

    def clip(share: Column) -> Column:
        return least(greatest(share, lit(1e-6)), lit(1 - 1e-6))

    toxic = col(toxic_column)
    total = col(total_column)
    observed = clip((toxic + prior) / (total + 1))
    prior = clip(prior)
    log_ratio = toxic * log(observed / prior) + (total - toxic) * log(
        (1 - observed) / (1 - prior)
    )
    log_odds = log_ratio - log1p(total) / 2 + math.log(_LEANING_ODDS)
    posterior = 1 / (1 + exp(-log_odds))
    return prior + (observed - prior) * when(
        posterior >= min_posterior, posterior
    ).otherwise(0)
