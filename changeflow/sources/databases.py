"""Source database interfaces: snapshots, their log positions, and the change log.

A *stored* source was snapshotted earlier, at known positions. A *live* source is read over JDBC, in
parallel and without locks, while it accepts writes. Its position is the end of the log *before* the
scan starts. Chunks read later may already reflect newer changes, but changes carry full row images,
so reapplying them is idempotent and no change is lost between the snapshot and the log.

Snapshots and positions are callables because a resumed job must not fetch them again.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from changeflow.functions.clock import epoch_micros
from changeflow.plans.frames import create_empty_df, union_all
from changeflow.sources.catalog import (
    SnapshotPosition,
    columns_to_df,
    snapshot_positions,
    split_table_name,
)
from changeflow.sources.change_records import ROW_KEY_SCHEMA
from changeflow.sources.jdbc import JdbcTable
from changeflow.sources.logs import Log

_EMPTY_LOG_SEQ = -1


@dataclass(frozen=True)
class CaptureSource:
    """A set of ``db.table`` tables with declared ``columns`` and a shared raw change log."""

    columns: DataFrame
    snapshot_rows: Callable[[Sequence[str]], DataFrame]
    positions: Callable[[Sequence[str]], list[SnapshotPosition]]
    log: Log

    @classmethod
    def stored(
        cls, tables: DataFrame, columns: DataFrame, snapshot_rows: DataFrame, log: Log
    ) -> CaptureSource:
        return cls(
            columns,
            lambda _names: snapshot_rows,
            partial(snapshot_positions, tables),
            log,
        )

    @classmethod
    def live(cls, tables: Mapping[str, JdbcTable], log: Log) -> CaptureSource:
        def scan_table(name: str) -> DataFrame:
            db_name, table_name = map(lit, split_table_name(name))
            return (
                tables[name]
                .images()
                .withColumns({"db_name": db_name, "table_name": table_name})
            )

        def read_snapshot_rows(names: Sequence[str]) -> DataFrame:
            empty_df = create_empty_df(log.spark, f"{ROW_KEY_SCHEMA}, row_image STRING")
            return union_all([empty_df, *map(scan_table, names)])

        def get_positions(names: Sequence[str]) -> list[SnapshotPosition]:
            seq = _get_last_seq(log)
            now = epoch_micros(datetime.now(UTC))
            return [
                SnapshotPosition(*split_table_name(name), seq, now) for name in names
            ]

        column_types = {name: table.sql_types() for name, table in tables.items()}
        return cls(
            columns_to_df(log.spark, column_types),
            read_snapshot_rows,
            get_positions,
            log,
        )

    @property
    def spark(self) -> SparkSession:
        return self.log.spark


@dataclass(frozen=True)
class KeyedSource:
    """One typed table. Its log has ``seq``, ``op``, ``before_<column>`` and ``after_<column>``."""

    schema: StructType | str
    snapshot: Callable[[], DataFrame]
    position: Callable[[], int]
    log: Log

    @classmethod
    def stored(cls, snapshot_df: DataFrame, position: int, log: Log) -> KeyedSource:
        return cls(snapshot_df.schema, lambda: snapshot_df, lambda: position, log)

    @classmethod
    def live(cls, table: JdbcTable, schema: StructType | str, log: Log) -> KeyedSource:
        return cls(schema, table.read, partial(_get_last_seq, log), log)

    @property
    def spark(self) -> SparkSession:
        return self.log.spark


def _get_last_seq(log: Log) -> int:
    last_seq = log.read().agg(F.max("seq")).first()[0]
    return _EMPTY_LOG_SEQ if last_seq is None else last_seq
