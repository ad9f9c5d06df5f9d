"""Output tables for streaming jobs. Writes are atomic and idempotent per batch ID."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import LongType, StructField, StructType

from changeflow.plans.frames import as_schema, cached, create_empty_df, latest_per_key
from changeflow.plans.lookup import semi_join_with_pruning
from changeflow.storage.paths import SharedFolder

FOLD_EVERY = 16
# Lookups read whole Parquet pages, so keyed tables are written with small pages.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "1000"}
_BATCH_COLUMN = "_batch"
_DEFINITION_FILE = "_definition.json"


def _write_once(folder: SharedFolder, name: str, df: DataFrame, **options: str) -> None:
    if not folder.exists(name):
        staging_name = folder.pending_name()
        df.write.options(**options).parquet(folder.path(staging_name))
        folder.publish(staging_name, name)


class BatchFolder:
    """An append-only Parquet table with one ``batch=N`` partition for each batch.

    Without a ``schema``, all input columns are written and the table cannot be read while empty.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str | None = None
    ):
        self._schema = schema and as_schema(schema)
        self._folder = SharedFolder(spark, path)

    def append(self, df: DataFrame, batch: int) -> None:
        """Append a batch. If it already exists, ``df`` is not evaluated."""
        columns = self._schema.names if self._schema else ["*"]
        _write_once(self._folder, f"batch={batch}", df.select(*columns))

    def discard(self, batch: int) -> None:
        """Delete a batch of internal job state, only if this instance appended it."""
        self._folder.discard(f"batch={batch}")

    def batches(self) -> list[int]:
        return sorted(int(name.removeprefix("batch=")) for name in self._folder.names())

    def read(self) -> DataFrame:
        """Read all rows, including the ``batch`` partition column."""
        self._folder.create()
        schema = self._schema and StructType(
            [*self._schema, StructField("batch", LongType())]
        )
        return self._folder.spark.read.load(self._folder.root, "parquet", schema)

    def written_by(self, batch: int) -> DataFrame:
        """Return the rows appended by the given batch."""
        path = self._folder.path(f"batch={batch}")
        return self._folder.spark.read.load(path, "parquet", self._schema)


class _Segment(NamedTuple):
    """A subdirectory that holds the rows of batches ``first`` through ``last``."""

    first: int
    last: int

    @classmethod
    def named(cls, name: str) -> _Segment:
        _, first, last = name.split("-")
        return cls(int(first), int(last))

    @property
    def name(self) -> str:
        return f"batches-{self.first}-{self.last}"

    def widest_block_before(self, batch: int) -> _Segment:
        """Return the largest complete aligned range of 16, 256, ... batches around this segment."""
        width = 1
        while self.last // (width * FOLD_EVERY) < batch // (width * FOLD_EVERY):
            width *= FOLD_EVERY
        start = self.last // width * width
        return _Segment(max(start, 1), start + width - 1)


def _drop_superseded_segments(segments: Iterable[_Segment]) -> list[_Segment]:
    """Return the segments not contained in another segment, in batch order."""
    live_segments: list[_Segment] = []
    for segment in sorted(segments, key=lambda segment: (segment.first, -segment.last)):
        if not live_segments or segment.last > live_segments[-1].last:
            live_segments.append(segment)
    return live_segments


class KeyedTable:
    """A merge-on-read table with one row per key, where each batch writes only its own rows.

    For each key, the row with the greatest ``order`` is kept, with ties resolved by the latest
    batch. A delete is stored as a regular row with a caller-defined flag; retaining this tombstone
    prevents a stale change from reinserting the key.

    Every 16 batches are compacted into one segment, every 16 of those into one, and so on, so the
    number of segments read grows logarithmically with the number of batches. Batch 0 is the
    initial load, usually far larger than the rest, and is never rewritten. Files are sorted by key,
    so a lookup skips the pages that hold none of its keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        order: Sequence[str] = (),
    ):
        self.schema = as_schema(schema)
        self.keys = list(keys)
        self._order = list(order)
        self._folder = SharedFolder(spark, path)
        self._segments: list[_Segment] | None = None

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> KeyedTable:
        """Open an existing table using the schema of its latest batch."""
        folder = SharedFolder(spark, path)
        latest_segment = max(
            map(_Segment.named, folder.names()), key=lambda segment: segment.last
        )
        schema = (
            spark.read.parquet(folder.path(latest_segment.name))
            .drop(_BATCH_COLUMN)
            .schema
        )
        return cls(spark, path, schema, **folder.read_json(_DEFINITION_FILE))

    def has(self, batch: int) -> bool:
        return self._folder.exists(_Segment(batch, batch).name)

    def next_batch(self) -> int:
        """Return the next unused batch ID, for non-streaming writers."""
        segments = self._listed_segments()
        return segments[-1].last + 1 if segments else 0

    def upsert(self, df: DataFrame, batch: int) -> None:
        """Upsert a batch. Without an ``order``, it must contain at most one row per key."""
        if not self._folder.exists(_DEFINITION_FILE):
            self._folder.write_json(
                _DEFINITION_FILE, {"keys": self.keys, "order": self._order}
            )
        self._fold_before(batch)
        df = df.select(*self.schema.names)
        if self._order:
            df = latest_per_key(df, self.keys, self._order)
        batch_df = df.selectExpr("*", f"{batch}L AS {_BATCH_COLUMN}")
        self._write(
            _Segment(batch, batch), batch_df if batch else self._in_bulk(batch_df)
        )

    def written_by(self, batch: int) -> DataFrame:
        """Return the rows upserted by the given batch."""
        return self._scan([_Segment(batch, batch)]).drop(_BATCH_COLUMN)

    def touched_by(self, batch: int) -> DataFrame:
        """Return the current rows for a batch's keys; these differ from any stale rows it wrote."""
        return self.lookup(self.written_by(batch).select(*self.keys))

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        segments = self._listed_segments()
        return self._merge(self._scan(segments), segments).drop(_BATCH_COLUMN)

    def lookup(self, keys_df: DataFrame, before: int | None = None) -> DataFrame:
        """Return the rows matching ``keys_df``, which may contain a subset of the key columns.

        With ``before``, the table is read as of just before that batch, so a replayed batch
        sees the same state as its first attempt.
        """
        segments = self._live_segments(before)
        return self._merge(self._matching(keys_df, segments), segments).drop(
            _BATCH_COLUMN
        )

    def ordered_from(self, min_value: int, before: int | None = None) -> DataFrame:
        """Return rows whose first ``order`` column is >= ``min_value``, skipping older files."""
        segments = self._live_segments(before)
        recent_df = self._scan(segments).filter(col(self._order[0]) >= min_value)
        return self._merge(recent_df, segments).drop(_BATCH_COLUMN)

    def keys_ever(
        self, keys_df: DataFrame, condition: Column, before: int
    ) -> DataFrame:
        """Return the keys in ``keys_df`` for which any stored row version meets ``condition``.

        Unlike a filter on ``lookup``, this filter is pushed down to the files and needs no merge.
        """
        matched_df = self._matching(keys_df, self._live_segments(before))
        return matched_df.filter(condition).select(*self.keys)

    def superseded(self) -> list[str]:
        """List the segment paths superseded by compaction, which a retention job may expire."""
        live_names = {segment.name for segment in self._listed_segments()}
        return [
            self._folder.path(name)
            for name in self._folder.names()
            if name not in live_names
        ]

    def _listed_segments(self) -> list[_Segment]:
        return _drop_superseded_segments(map(_Segment.named, self._folder.names()))

    def _live_segments(self, before: int | None = None) -> list[_Segment]:
        """Return the writer's cached segments, which are listed once and updated on each write."""
        if self._segments is None:
            self._segments = self._listed_segments()
        return [
            segment
            for segment in self._segments
            if before is None or segment.last < before
        ]

    def _write(self, segment: _Segment, df: DataFrame) -> None:
        sorted_df = df.sortWithinPartitions(*self.keys)
        _write_once(self._folder, segment.name, sorted_df, **_SMALL_PAGE_OPTIONS)
        self._segments = _drop_superseded_segments([*self._live_segments(), segment])

    def _scan(self, segments: Sequence[_Segment]) -> DataFrame:
        spark = self._folder.spark
        schema = StructType(
            [*self.schema.fields, StructField(_BATCH_COLUMN, LongType())]
        )
        paths = [self._folder.path(segment.name) for segment in segments]
        return (
            spark.read.schema(schema).parquet(*paths)
            if paths
            else create_empty_df(spark, schema)
        )

    def _matching(self, keys_df: DataFrame, segments: Sequence[_Segment]) -> DataFrame:
        df = self._scan(segments)
        return semi_join_with_pruning(df, keys_df) if segments else df

    def _merge(self, df: DataFrame, segments: Sequence[_Segment]) -> DataFrame:
        if len(segments) < 2:
            return df
        return latest_per_key(df, self.keys, [*self._order, _BATCH_COLUMN])

    def _fold_before(self, batch: int) -> None:
        deltas = (
            segment for segment in self._live_segments(batch) if segment.first > 0
        )
        for target, group in groupby(
            deltas, lambda segment: segment.widest_block_before(batch)
        ):
            segments = list(group)
            if len(segments) > 1:
                self._write(
                    target, self._in_bulk(self._merge(self._scan(segments), segments))
                )
                self._retire(segments)

    def _in_bulk(self, df: DataFrame) -> DataFrame:
        """Hook for partitioning a large segment: the initial load or a compaction output."""
        return df

    def _retire(self, compacted_segments: Sequence[_Segment]) -> None:
        """Retain an output table's superseded segments, since readers may still be using them."""


class StateTable(KeyedTable):
    """A keyed table that is read only by the job that owns it, a few keys at a time.

    Large segments are range-partitioned by key, so each key is in one file per segment. Segments
    written by the current run are deleted after compaction.
    """

    def _in_bulk(self, df: DataFrame) -> DataFrame:
        return df.repartitionByRange(*self.keys)

    def _retire(self, compacted_segments: Sequence[_Segment]) -> None:
        for segment in compacted_segments:
            self._folder.discard(segment.name)


class RunningTotals(KeyedTable):
    """A keyed table whose non-key columns are running sums incremented by each batch."""

    def add(self, amounts_df: DataFrame, batch: int) -> None:
        """Add ``amounts_df`` (any number of rows per key) and upsert those keys' new totals."""
        if self.has(batch):
            return
        with cached(self._sum(amounts_df)) as batch_totals_df:
            previous_totals_df = self.lookup(
                batch_totals_df.select(*self.keys), before=batch
            )
            self.upsert(
                self._sum(batch_totals_df.unionByName(previous_totals_df)), batch
            )

    def _sum(self, df: DataFrame) -> DataFrame:
        measures = [
            field for field in self.schema.fields if field.name not in self.keys
        ]
        sums = [
            F.sum(field.name).cast(field.dataType).alias(field.name)
            for field in measures
        ]
        return df.groupBy(*self.keys).agg(*sums)
