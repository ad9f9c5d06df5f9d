"""Log sources that support both batch and streaming reads."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, monotonically_increasing_id
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

Reader = DataFrameReader | DataStreamReader

DEFAULT_BATCH_BYTES = 4 * 1024**3
# Number of line IDs reserved for each batch.
_LINES_PER_BATCH = 2**32


class Log(ABC):
    """An append-only sequence of records."""

    spark: SparkSession

    @abstractmethod
    def load(self, reader: Reader) -> DataFrame:
        """Load the raw rows with a batch or streaming reader."""

    def records(self, raw_df: DataFrame, batch: int) -> DataFrame:
        """Convert one batch of raw rows to records. By default, rows are returned unchanged."""
        return raw_df

    def read(self) -> DataFrame:
        return self.records(self.load(self.spark.read), 0)

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame of records, for logs that derive records row by row."""
        return self.records(self.load(self.spark.readStream), 0)

    def reshaped(self, transform: Callable[[DataFrame], DataFrame]) -> Log:
        """Return a view of this log that applies ``transform`` to the records of each batch."""
        return _TransformedLog(self.spark, self, transform)


@dataclass(frozen=True)
class _TransformedLog(Log):
    spark: SparkSession
    original: Log
    reshape: Callable[[DataFrame], DataFrame]

    def load(self, reader: Reader) -> DataFrame:
        return self.original.load(reader)

    def records(self, raw_df: DataFrame, batch: int) -> DataFrame:
        return self.reshape(self.original.records(raw_df, batch))


@dataclass(frozen=True)
class FolderLog(Log):
    """A log backed by files arriving in a directory or its subdirectories.

    Each batch reads the oldest unprocessed files, up to ``max_batch_bytes``, and defers the rest.
    """

    spark: SparkSession
    path: str
    schema: StructType | str
    file_format: str = "parquet"
    max_batch_bytes: int | None = DEFAULT_BATCH_BYTES

    def load(self, reader: Reader) -> DataFrame:
        options = (
            {"maxBytesPerTrigger": self.max_batch_bytes} if self.max_batch_bytes else {}
        )
        return reader.load(
            self.path,
            self.file_format,
            self.schema,
            recursiveFileLookup="true",
            **options,
        )


@dataclass(frozen=True)
class TextLog(Log):
    """Text files read as ``line_id``, ``arrived_at`` (file modification time) and ``payload``.

    Line IDs are unique and increase by batch, modification time, file name and line position.
    """

    spark: SparkSession
    path: str
    max_batch_bytes: int | None = DEFAULT_BATCH_BYTES

    def load(self, reader: Reader) -> DataFrame:
        file_log = FolderLog(
            self.spark, self.path, "value STRING", "text", self.max_batch_bytes
        )
        return file_log.load(reader).selectExpr(
            "_metadata.file_modification_time AS arrived_at",
            "_metadata.file_path AS file",
            "_metadata.file_block_start AS block",
            "value AS payload",
        )

    def records(self, raw_df: DataFrame, batch: int) -> DataFrame:
        # A single task reads each block in order, so generated IDs are consecutive within it.
        block_keys = ["arrived_at", "file", "block"]
        indexed_df = raw_df.withColumn("place", monotonically_increasing_id())
        stats_df = indexed_df.groupBy(*block_keys).agg(
            count("*").alias("n"), F.max("place").alias("last")
        )
        running_count = F.sum("n").over(
            Window.partitionBy(col("n") > 0).orderBy(*block_keys)
        )
        # Safe to broadcast: one row per input split, which Spark already tracks for scheduling.
        offsets_df = broadcast(
            stats_df.select(*block_keys, (running_count - col("last")).alias("shift"))
        )
        base_id = batch % 2**31 * _LINES_PER_BATCH
        return indexed_df.join(offsets_df, block_keys, "left").selectExpr(
            f"{base_id}L + place + shift AS line_id", "arrived_at", "payload"
        )
