"""Message topics backed by Kafka or a directory. Each topic can also be read as a log.

A record has a nullable ``msg_key``, a nullable ``msg_value``, and the ``seq`` of the change that
produced it.
"""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr
from pyspark.sql.streaming import DataStreamReader

from changeflow.operators.upserts import partition_for_key
from changeflow.sources.logs import FolderLog, Log, Reader
from changeflow.storage.paths import SharedFolder
from changeflow.storage.tables import BatchFolder

DEFAULT_BATCH_RECORDS = 5_000_000
# Default producer settings, which a topic's options can override.
PRODUCER_DEFAULTS = {
    "kafka.acks": "1",
    "kafka.retries": "10",
    "kafka.retry.backoff.ms": "500",
    "kafka.max.request.size": "10485760",
}


class Topic(Log):
    @abstractmethod
    def publish(self, records: DataFrame, batch_id: int, keyed: bool) -> None:
        """Write one batch of records, preserving per-key ordering if ``keyed`` is true."""


def to_unkeyed_records(df: DataFrame, value_col: str) -> DataFrame:
    """Build records with a null key and ``value_col`` as the message value."""
    return df.selectExpr(
        "seq", "cast(NULL AS STRING) AS msg_key", f"{value_col} AS msg_value"
    )


@dataclass(frozen=True)
class FolderTopic(Topic):
    """A topic stored as Parquet files. Each batch is written exactly once.

    Readers order each key's records by ``seq``, so publishing needs no shuffle.
    """

    spark: SparkSession
    path: str
    n_partitions: int = 8

    def publish(self, records: DataFrame, batch_id: int, keyed: bool) -> None:
        partition = partition_for_key(
            "msg_key" if keyed else "msg_value", self.n_partitions
        )
        BatchFolder(self.spark, self.path).append(
            records.withColumn("partition_no", partition), batch_id
        )

    def load(self, reader: Reader) -> DataFrame:
        SharedFolder(self.spark, self.path).create()
        schema = "seq BIGINT, msg_key STRING, msg_value STRING, partition_no INT"
        # A key's records can span files, so never split a published batch across micro-batches.
        return FolderLog(self.spark, self.path, schema, max_batch_bytes=None).load(
            reader
        )


@dataclass(frozen=True)
class KafkaTopic(Topic):
    """A Kafka topic accessed through the ``spark-sql-kafka`` connector. Delivery is at least once.

    ``options`` go to the connector; prefix client settings with ``kafka.``, as in ``kafka.acks``.
    Streams read at most ``max_batch_records`` per micro-batch and defer the rest to later batches.
    """

    spark: SparkSession
    brokers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_batch_records: int = DEFAULT_BATCH_RECORDS

    def publish(self, records: DataFrame, batch_id: int, keyed: bool) -> None:
        writer = to_kafka_records(records, keyed).write.format("kafka").mode("append")
        # With multiple requests in flight, a retry could reorder a key's records.
        ordering_options = (
            {"kafka.max.in.flight.requests.per.connection": "1"} if keyed else {}
        )
        writer.options(
            **self._options(topic=self.name, **PRODUCER_DEFAULTS, **ordering_options)
        ).save()

    def load(self, reader: Reader) -> DataFrame:
        is_stream = isinstance(reader, DataStreamReader)
        rate_limit = (
            {"maxOffsetsPerTrigger": str(self.max_batch_records)} if is_stream else {}
        )
        options = self._options(
            **rate_limit,
            subscribe=self.name,
            startingOffsets="earliest",
            includeHeaders="true",
            # CDC topics often have a single partition; parallelize the read across all cores.
            minPartitions=str(self.spark.sparkContext.defaultParallelism),
        )
        return from_kafka_records(reader.format("kafka").options(**options).load())

    def _options(self, **defaults: str) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.brokers, **defaults, **self.options}


def to_kafka_records(records: DataFrame, keyed: bool) -> DataFrame:
    """Convert records to the Kafka connector's schema, with ``seq`` as a header.

    Kafka only guarantees ordering per producer, so one task must send all records for a key. The
    sort spills to disk and streams its rows; limit the batch size to bound that task's runtime.
    """
    if keyed:
        records = records.repartition("msg_key").sortWithinPartitions("seq")
    return records.selectExpr(
        "msg_key AS key",
        "msg_value AS value",
        "array(('seq' AS key, binary(string(seq)) AS value)) AS headers",
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka rows to topic records, using the offset if there is no valid ``seq`` header."""
    seq_header = expr("get(filter(headers, header -> header.key = 'seq'), 0).value")
    return records.select(
        coalesce(seq_header.cast("string").try_cast("long"), "offset").alias("seq"),
        expr("string(key) AS msg_key"),
        expr("string(value) AS msg_value"),
        col("partition").alias("partition_no"),
        col("offset").alias("msg_offset"),
        col("timestamp").alias("sent_at"),
    )
