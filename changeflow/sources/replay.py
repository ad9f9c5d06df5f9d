"""Replay a recorded log to a streaming job, one delivery at a time."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, percentile_approx, unix_micros
from pyspark.sql.types import TimestampType

from changeflow.functions.clock import epoch_micros
from changeflow.sources.logs import FolderLog
from changeflow.storage.paths import SharedFolder


class Replay:
    """Publishes the rows of a table, unchanged, to the directory that ``log`` reads.

    Rows are split into deliveries by ``position`` at each of the ``bounds``, and each delivery is
    read as one batch. Running a job after each delivery exercises a stop and restart every time.
    """

    def __init__(
        self,
        df: DataFrame,
        path: str,
        position: Column,
        bounds: Sequence[int],
        file_format: str = "parquet",
    ):
        self.log = FolderLog(df.sparkSession, path, df.schema, file_format, None)
        self._folder = SharedFolder(df.sparkSession, path)
        self._held_back = self._folder.pending_name()
        self._n_deliveries = len(bounds) + 1
        delivery_id = sum(((position >= bound).cast("int") for bound in bounds), lit(0))
        writer = df.withColumn("delivery", delivery_id).write.partitionBy("delivery")
        writer.save(self._folder.path(self._held_back), file_format)

    @classmethod
    def in_order(
        cls,
        df: DataFrame,
        path: str,
        order_col: str,
        n_deliveries: int = 2,
        file_format: str = "parquet",
    ) -> Replay:
        """Split rows into deliveries of roughly equal size by an integer or timestamp column."""
        is_timestamp = isinstance(df.schema[order_col].dataType, TimestampType)
        position = unix_micros(order_col) if is_timestamp else col(order_col)
        percentiles = [i / n_deliveries for i in range(1, n_deliveries)]
        bounds = df.agg(percentile_approx(position, percentiles, 100)).first()[0] or []
        return cls(df, path, position, bounds, file_format)

    @classmethod
    def split_at(
        cls, df: DataFrame, path: str, time_col: str, *cutoffs: datetime
    ) -> Replay:
        """Split rows into one delivery before each of the ``cutoffs`` and one for the rest."""
        return cls(
            df,
            path,
            unix_micros(time_col),
            [epoch_micros(cutoff) for cutoff in cutoffs],
        )

    def deliveries(self) -> Iterator[int]:
        """Publish the next delivery on each iteration and yield its ID."""
        for delivery_id in range(self._n_deliveries):
            staging_name = f"{self._held_back}/delivery={delivery_id}"
            if self._folder.exists(staging_name):
                self._folder.publish(staging_name, f"delivery-{delivery_id}")
            yield delivery_id
