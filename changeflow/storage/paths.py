"""File system operations that the DataFrame API lacks, for any Hadoop-compatible store."""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


class SharedFolder:
    """A directory accessible to every executor. Names are relative to its root.

    Output is staged under a hidden name and then renamed into place, so readers never see
    partial writes. Like Spark's own checkpoints, this requires a store with atomic renames.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._locate().getFileSystem(spark._jsc.hadoopConfiguration())
        self._published: set[str] = set()

    def path(self, name: str = "") -> str:
        return f"{self.root}/{name}" if name else self.root

    def create(self) -> None:
        self._fs.mkdirs(self._locate())

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._locate(name))

    def names(self) -> list[str]:
        """List the non-hidden entries, or return an empty list if the directory is missing."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._locate())
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def pending_name(self) -> str:
        """Generate a unique staging name, ignored by Spark readers, for an in-progress write."""
        return f"_pending-{uuid.uuid4().hex}"

    def publish(self, staging_name: str, name: str) -> None:
        """Rename staged output into place, failing if the destination already exists."""
        if self.exists(name) or not self._fs.rename(
            self._locate(staging_name), self._locate(name)
        ):
            raise OSError(
                f"cannot publish {self.path(name)}; is another writer running?"
            )
        self._published.add(name)

    def discard(self, name: str) -> None:
        """Delete an entry only if this instance published it."""
        if name in self._published:
            self._published.remove(name)
            self._fs.delete(self._locate(name), True)

    def write_json(self, name: str, value: Any) -> None:
        """Write a small value, such as a log position, as JSON. The file must not exist yet."""
        self.write_bytes(name, json.dumps(value).encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        staging_name = self.pending_name()
        stream = self._fs.create(self._locate(staging_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.publish(staging_name, name)

    def read_json(self, name: str) -> Any:
        stream = self._fs.open(self._locate(name))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def _locate(self, name: str = ""):
        return self._hadoop_path(self.path(name))
