"""Corpus table schemas, and helpers for row keys and pass-through columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    crc32,
    isnull,
    lit,
    struct,
    xxhash64,
)

from changeflow.plans.lookup import estimate_size_bytes

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "pages": "page_id BIGINT, url STRING, html STRING",
    "benchmark": "item_id BIGINT, text STRING",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
}
ROW_KEY = ["row_id", "row_hash"]
_SMALL_INPUT_BYTES = 24 * 1024 * 1024


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(f"{data_dir}/{table}.parquet")


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition across all cores only if the input is small, often one unsplittable file."""
    if estimate_size_bytes(df) > _SMALL_INPUT_BYTES:
        return df
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)


def row_key(id_column: str, *content_columns: str) -> list[Column]:
    """Build non-null ``ROW_KEY`` columns that distinguish rows with the same id by content."""
    null_flags = [isnull(name) for name in (id_column, *content_columns)]
    return [
        coalesce(col(id_column).cast("bigint"), lit(-1)).alias("row_id"),
        xxhash64(*null_flags, *content_columns).alias("row_hash"),
    ]


def pack_extra_columns(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, nesting extra columns in ``others`` to avoid name clashes."""
    return docs.select("doc_id", "text", struct("*").dropFields("text").alias("others"))


def unpack_extra_columns(packed_df: DataFrame, original_df: DataFrame) -> DataFrame:
    """Reverse ``pack_extra_columns``, restoring the columns of ``original_df`` in order."""
    extras = col("others")
    return packed_df.select(
        *[
            col(name) if name == "text" else extras[name].alias(name)
            for name in original_df.columns
        ]
    )


def is_held_out(folds: int = 5) -> Column:
    """Return whether a row's ``doc_id`` is in the evaluation fold; false for a null id."""
    return coalesce(crc32(col("doc_id").cast("string")) % folds == 0, lit(False))


def resolve_majority_labels(labels: DataFrame) -> DataFrame:
    """Return the majority ``label`` (0 or 1) per ``doc_id``, ignoring nulls and dropping ties."""
    votes = labels.filter("doc_id IS NOT NULL AND label IN (0, 1)").groupBy("doc_id")
    positive_rates_df = votes.agg(avg("label").alias("share")).filter("share <> 0.5")
    return positive_rates_df.selectExpr("doc_id", "int(share > 0.5) AS label")
