"""Scratch directories under the cluster's shared checkpoint directory."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Sequence
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from changeflow.storage.paths import SharedFolder


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` to a new Parquet directory and return a DataFrame that reads from it."""
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


class Workspace(SharedFolder):
    """A new, uniquely named folder under ``spark.checkpoint.dir``.

    Tables saved here cut a plan's lineage and outlive any executor. Used as a context manager,
    the workspace removes its own folder on exit; otherwise the folder stays for later readers.
    """

    def __init__(self, spark: SparkSession, prefix: str):
        super().__init__(
            spark, f"{_get_shared_root(spark)}/{prefix}-{uuid.uuid4().hex}"
        )

    def save(self, df: DataFrame) -> DataFrame:
        """Materialize an intermediate result and return a DataFrame that reads from it."""
        return write_table(df, self.path(f"step-{uuid.uuid4().hex}"))

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *_exc_info) -> None:
        self._fs.delete(self._locate(), True)


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _get_local_root().name


@cache
def _get_local_root() -> tempfile.TemporaryDirectory:
    """Return the fallback directory for local mode, which is deleted when the process exits."""
    return tempfile.TemporaryDirectory(prefix="changeflow-", ignore_cleanup_errors=True)
