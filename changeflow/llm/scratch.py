"""Shared scratch storage for steps whose intermediate data is as large as the corpus."""

from __future__ import annotations

import io
import uuid
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

import changeflow
from changeflow.storage.workspace import Workspace

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_contexts_with_library: WeakSet[SparkContext] = WeakSet()


class ScratchWorkspace(Workspace):
    """A workspace that has Spark clean up a step's shuffle files as soon as its table is written.

    Otherwise the files remain until garbage collection, and disk usage accumulates across steps.
    """

    def save(self, df: DataFrame) -> DataFrame:
        path = self.path(f"step-{uuid.uuid4().hex}")
        previous_setting = self.spark.conf.get(_SHUFFLE_CLEANUP_CONF)
        self.spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        try:
            df.write.parquet(path, compression="zstd")
        finally:
            self.spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
        return self.spark.read.schema(df.schema).parquet(path)

    def join_back(
        self,
        df: DataFrame,
        aggregate_df: DataFrame,
        keys: str | list[str],
        how: str = "inner",
    ) -> DataFrame:
        """Join ``df``, whose join keys may be skewed, to an aggregate with one row per key.

        Adaptive query execution splits a skewed partition only if both sides come directly from a
        shuffle. The final aggregation would sit in between, so the aggregate is materialized first.
        """
        return df.join(self.save(aggregate_df).hint("shuffle_hash"), keys, how)


def persist_result(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize a result that must outlive the scratch directory it was computed from."""
    return ScratchWorkspace(df.sparkSession, purpose).save(df)


def distribute_library(spark: SparkSession) -> None:
    """Ship the library to the executors once per application, so it need not be installed there."""
    if spark.sparkContext in _contexts_with_library:
        return
    package_dir = Path(changeflow.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module in package_dir.rglob("*.py"):
            archive.write(module, module.relative_to(package_dir.parent))
    workspace = Workspace(spark, "code")
    archive_name = f"changeflow-{uuid.uuid4().hex}.zip"
    workspace.write_bytes(archive_name, buffer.getvalue())
    spark.sparkContext.addPyFile(workspace.path(archive_name))
    _contexts_with_library.add(spark.sparkContext)
