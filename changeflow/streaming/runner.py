"""Run checkpointed streaming queries and restart them on failure."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import partial
from time import sleep
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from changeflow.sinks.console import console_sink
from changeflow.sources.logs import Log
from changeflow.storage.paths import SharedFolder
from changeflow.storage.tables import BatchFolder

DEFAULT_INTERVAL = "1 second"

BatchHandler = Callable[[DataFrame, int], None]
"""Callback for a micro-batch and its ID. Must be idempotent: a crash replays the batch."""

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class JobOptions:
    """Runtime options for a streaming job.

    ``checkpoint`` is a shared directory for offsets and state. It persists after the job stops,
    and the next run resumes from it. ``interval`` overrides the job's default trigger interval;
    with ``drain`` the job instead processes all available data and returns. Rejected records are
    written to ``quarantine``, which defaults to a directory in the checkpoint. ``console`` also
    prints every output row as a JSON line.
    """

    checkpoint: str
    interval: str | None = None
    drain: bool = False
    console: bool = False
    quarantine: str | None = None
    max_restarts: int = 2
    restart_delay_seconds: float = 5.0

    def state_path(self, name: str) -> str:
        return f"{self.checkpoint}/{name}"

    def quarantine_path(self, kind: str = "") -> str:
        """Return the quarantine path, suffixed with ``-<kind>`` if given, e.g. for late changes."""
        path = (self.quarantine or self.state_path("quarantine")).rstrip("/")
        return f"{path}-{kind}" if kind else path

    def quarantine_folder(self, spark: SparkSession, kind: str = "") -> BatchFolder:
        return BatchFolder(spark, self.quarantine_path(kind))

    def echo(self, read_batch: Callable[[int], DataFrame], batch: int) -> None:
        """Print a batch if console output is enabled; otherwise ``read_batch`` is not called."""
        if self.console:
            console_sink(read_batch(batch))

    def remembered(
        self, spark: SparkSession, name: str, compute: Callable[[], Any]
    ) -> Any:
        """Return a small value from the checkpoint, computing and storing it on first use."""
        metadata_dir = SharedFolder(spark, self.state_path("notes"))
        if not metadata_dir.exists(name):
            metadata_dir.write_json(name, compute())
        return metadata_dir.read_json(name)


@dataclass(frozen=True)
class Stream:
    """A streaming DataFrame and its micro-batch handler.

    ``loads`` are one-time steps, such as a snapshot, that run before the stream starts. Batch IDs
    increase from ``first_batch``, with the first IDs reserved for loads, ``numbers_per_load`` each.
    """

    name: str
    rows: DataFrame = field(repr=False)
    handle: BatchHandler
    loads: Sequence[Callable[[int], None]] = ()
    output_mode: str = "append"
    first_batch: int = 0
    numbers_per_load: int = 1

    @classmethod
    def of(cls, name: str, log: Log, handle: BatchHandler, **kwargs: Any) -> Stream:
        """Create a stream that passes each micro-batch of log records to ``handle``."""

        def handle_records(raw_df: DataFrame, batch: int) -> None:
            handle(log.records(raw_df, batch), batch)

        return cls(name, log.load(log.spark.readStream), handle_records, **kwargs)


def run_streams(options: JobOptions, *streams: Stream) -> None:
    """Run streams concurrently until one stops, or sequentially in drain mode.

    On failure, all streams restart from the checkpoint, up to ``max_restarts`` times.
    """
    for restarts_left in range(options.max_restarts, -1, -1):
        try:
            return _run_once(streams, options)
        except (PySparkException, Py4JJavaError, OSError) as exc:
            if not restarts_left:
                raise
            _log.warning(
                "restarting in %s s after: %s", options.restart_delay_seconds, exc
            )
            sleep(options.restart_delay_seconds)


def _run_once(streams: Sequence[Stream], options: JobOptions) -> None:
    queries: list[StreamingQuery] = []
    try:
        for stream in streams:
            _run_loads(stream, options)
            queries.append(_start(stream, options))
            if options.drain:
                queries[-1].awaitTermination()
        while not any(query.awaitTermination(1) for query in queries):
            pass
    finally:
        for query in queries:
            query.stop()


def _run_loads(stream: Stream, options: JobOptions) -> None:
    spark = stream.rows.sparkSession
    for index, load in enumerate(stream.loads):
        batch = stream.first_batch + index * stream.numbers_per_load
        options.remembered(spark, f"{stream.name}-loaded-{batch}", partial(load, batch))


def _start(stream: Stream, options: JobOptions) -> StreamingQuery:
    first_batch = stream.first_batch + len(stream.loads) * stream.numbers_per_load
    writer = (
        stream.rows.writeStream.outputMode(stream.output_mode)
        .option("checkpointLocation", options.state_path(f"streams/{stream.name}"))
        .foreachBatch(lambda df, batch_id: stream.handle(df, first_batch + batch_id))
    )
    if options.drain:
        return writer.trigger(availableNow=True).start()
    return writer.trigger(processingTime=options.interval or DEFAULT_INTERVAL).start()
