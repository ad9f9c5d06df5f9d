"""Reports over a directory of corpus tables, each running one operator with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from changeflow.llm.corpus import is_held_out, load
from changeflow.llm.decontamination import find_contamination
from changeflow.llm.jaccard_join import JaccardJoin
from changeflow.llm.packing import pack_mixture
from changeflow.llm.page_diff import extract_main_text
from changeflow.llm.quality import QualityModel
from changeflow.llm.repeats import remove_repeats
from changeflow.llm.secret_examples import generate_training_findings
from changeflow.llm.secret_scan import SecretScanner
from changeflow.llm.toxicity import ToxicityModel

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5
TOKENIZER_NAME = "word_bpe_49k.json"


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize removed and retained text per document after removing repeated 200-byte strings."""
    return remove_repeats(load(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word 10-gram overlap with the benchmark and the items it matches."""
    docs = load(spark, data_dir, "documents")
    benchmark = load(spark, data_dir, "benchmark")
    return find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
        "coalesce(array_max(matches.length), 0) AS longest_match",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group (5-word shingles, Jaccard similarity >= 0.8)."""
    return JaccardJoin().groups(load(spark, data_dir, "documents"))


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every candidate credential in the documents with the forest model's prediction."""
    scanner = SecretScanner.fit(generate_training_findings(spark))
    return scanner.findings(load(spark, data_dir, "documents"), path_column="source")


def extract_page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing site boilerplate."""
    return extract_main_text(load(spark, data_dir, "pages")).selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars", "n_template_lines"
    )


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into sequences with the same source mix and return each piece's position."""
    return compute_piece_checksums(
        pack_mixture(load(spark, data_dir, "documents"), resolve_tokenizer_file())
    )


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with a model trained without the held-out fold's labels."""
    docs = load(spark, data_dir, "documents")
    model = QualityModel.fit(docs, load_training_labels(spark, data_dir, "quality"))
    return _with_prediction(model.score(docs), QUALITY_THRESHOLD)


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity with a model trained without the held-out fold's labels."""
    docs = load(spark, data_dir, "documents")
    model = ToxicityModel.fit(docs, load_training_labels(spark, data_dir, "toxic"))
    return _with_prediction(model.score(docs), TOXICITY_THRESHOLD)


def load_training_labels(
    spark: SparkSession, data_dir: str, label_column: str
) -> DataFrame:
    """Load ``doc_id`` and ``label_column`` (aliased to ``label``), excluding the held-out fold."""
    labels = load(spark, data_dir, "labels").filter(~is_held_out())
    return labels.select("doc_id", col(label_column).alias("label"))


def resolve_tokenizer_file(tokenizer_dir: str | None = None) -> str:
    """Return the packing tokenizer's path in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)


def compute_piece_checksums(pieces_df: DataFrame) -> DataFrame:
    """Replace each packed piece's token IDs with their CRC-32 checksum."""
    checksum = crc32("ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def _with_prediction(scored_df: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    extra_columns = scored_df.drop("doc_id", "score").columns
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted, *extra_columns
    )
