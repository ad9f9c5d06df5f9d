"""Pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus table directory, and
processes the previous stage's full output. All but the last preserve the input columns. Null text
is treated as empty, IDs may be null or duplicated, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from changeflow.llm import queries
from changeflow.llm.corpus import load
from changeflow.llm.decontamination import decontaminate
from changeflow.llm.jaccard_join import JaccardJoin
from changeflow.llm.packing import pack_mixture
from changeflow.llm.quality import QualityModel
from changeflow.llm.scratch import ScratchWorkspace, persist_result
from changeflow.llm.secret_examples import generate_training_findings
from changeflow.llm.secret_scan import SecretScanner


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled data in ``sf_dir``."""
    labels_df = queries.load_training_labels(spark, sf_dir, "quality")
    model = QualityModel.fit(load(spark, sf_dir, "documents"), labels_df)
    return model.keep_good(docs, queries.QUALITY_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest ID per cluster."""
    return JaccardJoin().deduplicate(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain text from the benchmark in ``sf_dir``."""
    return decontaminate(docs, load(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars`` without dropping any documents."""
    redacted_df = SecretScanner.fit(generate_training_findings(spark)).redact(
        docs, path_column="source"
    )
    return redacted_df.withColumn(
        "n_chars", coalesce(length("text").cast("bigint"), "n_chars")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, each with the same source mixture."""
    return queries.compute_piece_checksums(
        pack_mixture(docs, queries.resolve_tokenizer_file())
    )


STAGES = [
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results as Parquet."""
    docs = load(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with ScratchWorkspace(spark, "corpus-stages") as scratch:
        for _, stage in cleaning_stages:
            docs = scratch.save(stage(spark, docs, sf_dir))
        return persist_result(final_stage(spark, docs, sf_dir), "packed-corpus")
