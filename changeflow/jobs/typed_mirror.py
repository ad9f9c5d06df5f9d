"""Mirror each source table into its own typed table, with schema evolution."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import quote

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from changeflow.operators.mirror import drop_tombstones, get_latest_states
from changeflow.operators.typed_tables import (
    USAGE_SCHEMA,
    TableLayout,
    TypedColumn,
    find_mismatched_fields,
)
from changeflow.plans.frames import cached, create_empty_df, union_all
from changeflow.sources.catalog import collect_declared_types, is_table
from changeflow.sources.databases import CaptureSource
from changeflow.storage.paths import SharedFolder
from changeflow.storage.tables import KeyedTable
from changeflow.streaming.mixed_log import consume_table_changes
from changeflow.streaming.runner import JobOptions

_MAX_CONCURRENT_TABLES = 8


def maintain_typed_mirror(
    source: CaptureSource, tables: Sequence[str], output: str, options: JobOptions
) -> TypedMirror:
    """Maintain a typed table per source table, handling added, dropped and retyped columns."""
    mirror = TypedMirror(output, source.columns, rescue=True)

    def merge_batch(changes: DataFrame, batch: int) -> None:
        mirror.merge(changes, batch)
        options.echo(lambda _batch: get_latest_states(changes), batch)

    consume_table_changes(source, tables, merge_batch, options, drop_copies=False)
    return mirror


class TypedMirror:
    """A folder containing one typed ``KeyedTable`` per source table and their schema history.

    Types come from the declared ``columns``. With ``rescue``, values that do not match their type
    are preserved as strings in a separate column; otherwise they become null.
    """

    def __init__(self, path: str, columns: DataFrame, rescue: bool = False):
        self._spark = columns.sparkSession
        self._path = path
        self._rescue = rescue
        self._tables: dict[str, KeyedTable] = {}
        self._versions = SharedFolder(self._spark, f"{path}/layouts")
        self._declared = collect_declared_types(columns)
        versions = self._versions.names()
        latest_layouts = self._versions.read_json(versions[-1]) if versions else {}
        self._layouts = {
            table: TableLayout([TypedColumn(*column) for column in stored_columns])
            for table, stored_columns in latest_layouts.items()
        }

    def layout(self, table: str) -> TableLayout:
        """Return the stored layout (unaffected by later declarations), or else the declared one."""
        return self._layouts.get(table) or TableLayout.declared(
            self._declared.get(table, {})
        )

    def merge(self, changes: DataFrame, batch: int) -> None:
        """Add any columns that the changes require, then merge the changes into their tables."""
        layouts = {
            table: self.layout(table) for table in {*self._declared, *self._layouts}
        }
        with cached(get_latest_states(changes)) as states, ThreadPoolExecutor(
            _MAX_CONCURRENT_TABLES
        ) as pool:
            mismatches_by_table = find_mismatched_fields(states, layouts)
            self._grow(mismatches_by_table)
            futures = [
                pool.submit(
                    inheritable_thread_target(self._spark)(self._load),
                    table,
                    states,
                    batch,
                )
                for table in mismatches_by_table
            ]
            for future in futures:
                future.result()

    def read(self, table: str) -> DataFrame:
        """Return the non-deleted rows of ``db.table``, with ``row_id`` and ``last_seq``."""
        return drop_tombstones(self._table(table).read())

    def column_usage(self, tables: Sequence[str]) -> DataFrame:
        """Return usage statistics for each column of ``tables``, with its table's ``full_name``."""
        usage_dfs = [
            self.layout(table)
            .usage(self.read(table))
            .withColumn("full_name", lit(table))
            for table in tables
            if self.layout(table).columns
        ]
        return union_all(
            [
                create_empty_df(self._spark, f"full_name STRING, {USAGE_SCHEMA}"),
                *usage_dfs,
            ]
        )

    def _grow(self, mismatches_by_table: Mapping[str, set[str]]) -> None:
        """Evolve and persist the layouts before any rows that depend on them are written."""
        layouts = self._layouts | {
            table: self.layout(table).grown(fields, self._rescue)
            for table, fields in mismatches_by_table.items()
        }
        if layouts != self._layouts:
            columns_by_table = {
                table: layout.columns for table, layout in layouts.items()
            }
            self._versions.write_json(
                f"{len(self._versions.names()):06d}.json", columns_by_table
            )
            self._layouts, self._tables = layouts, {}

    def _load(self, table: str, states: DataFrame, batch: int) -> None:
        self._table(table).upsert(
            self.layout(table).apply(states.filter(is_table(table))), batch
        )

    def _table(self, table: str) -> KeyedTable:
        if table not in self._tables:
            path = f"{self._path}/tables/{quote(table, safe='')}"
            schema = self.layout(table).schema
            self._tables[table] = KeyedTable(
                self._spark, path, schema, ["row_id"], ["last_seq"]
            )
        return self._tables[table]
