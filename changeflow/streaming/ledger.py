"""Deduplicate across batches to turn at-least-once input into exactly-once output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from changeflow.plans.frames import as_schema, cached
from changeflow.plans.lookup import broadcast_if_small
from changeflow.storage.tables import StateTable
from changeflow.streaming.runner import BatchHandler, JobOptions


class DedupStore:
    """Stores the deduplication keys, such as log positions, of all processed rows.

    Duplicates can arrive at any time, so no watermark can expire the keys. They are kept in a table
    rather than in executor state. Put the column that increases over time first: a batch then reads
    only the parts of the table near its own keys, however late a record arrives.
    """

    def __init__(self, spark: SparkSession, path: str, key_schema: StructType | str):
        schema = as_schema(key_schema)
        self._seen = StateTable(spark, path, schema, schema.names)

    def read(self) -> DataFrame:
        return self._seen.read()

    def only_new(self, handler: BatchHandler) -> BatchHandler:
        """Wrap a handler to filter out rows whose key appeared in an earlier batch.

        Rows must be unique within their batch. Keys are recorded last, so after a crash the
        handler receives the same rows again.
        """

        def process_new_rows(df: DataFrame, batch: int) -> None:
            if self._seen.has(batch):
                return
            keys = self._seen.keys
            with cached(df):
                with cached(
                    self._seen.lookup(df.select(*keys), before=batch)
                ) as duplicates_df:
                    new_df = df
                    # count() materializes the cache, whose size determines whether to broadcast.
                    if duplicates_df.count():
                        new_df = df.join(
                            broadcast_if_small(duplicates_df.select("*")), keys, "anti"
                        )
                    handler(new_df, batch)
                    self._seen.upsert(new_df, batch)

        return process_new_rows


def with_seq_deduplication(
    spark: SparkSession, options: JobOptions, handler: BatchHandler
) -> BatchHandler:
    """Wrap a handler to deduplicate changes by ``seq``, within and across batches."""
    dedup_handler = DedupStore(
        spark, options.state_path("handled"), "seq BIGINT"
    ).only_new(handler)
    return lambda df, batch: dedup_handler(df.dropDuplicates(["seq"]), batch)
