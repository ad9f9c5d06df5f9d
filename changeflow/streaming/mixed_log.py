"""CDC for selected tables of a multi-table log: an initial snapshot, then incremental changes."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from changeflow.operators.startup import filter_after_snapshot, get_snapshot_changes
from changeflow.sources.catalog import SnapshotPosition, positions_to_df
from changeflow.sources.change_records import get_valid_changes, get_invalid_records
from changeflow.sources.databases import CaptureSource
from changeflow.storage.paths import SharedFolder
from changeflow.streaming.ledger import with_seq_deduplication
from changeflow.streaming.runner import BatchHandler, JobOptions, Stream, run_streams

# Each table list version gets its own batch ID range, so IDs increase monotonically.
_BATCHES_PER_LIST = 2**32
_BATCHES_PER_CATCH_UP = 2**24

TableList = list[SnapshotPosition]


def consume_table_changes(
    source: CaptureSource,
    tables: Sequence[str],
    handle: BatchHandler,
    options: JobOptions,
    drop_copies: bool = True,
) -> None:
    """Pass snapshots of ``tables``, then subsequent changes, to a handler as change DataFrames.

    The table list and each table's snapshot position are stored in the checkpoint. If a later run
    adds tables, only previously unseen ones are snapshotted. Added tables are backfilled from the
    already consumed part of the log, while the others resume from the checkpoint.

    Invalid records are quarantined. If the handler tolerates duplicate changes, disable
    ``drop_copies`` to skip the cost of deduplication.
    """
    capture = _Capture(source, set(tables), handle, options, drop_copies)
    if capture.list_has_changed():
        table_list = capture.resolve_list()
        if capture.lists:
            # A partially written batch must be completed under its original batch ID.
            run_streams(replace(options, drain=True), capture.stream())
        capture.store_list(table_list)
    run_streams(options, capture.stream())


class _Capture:
    """State of one CDC run: the requested tables and the checkpointed table list history."""

    def __init__(
        self,
        source: CaptureSource,
        requested_tables: set[str],
        handle: BatchHandler,
        options: JobOptions,
        drop_copies: bool,
    ):
        spark = source.spark
        self._source = source
        self._wanted = requested_tables
        self._options = options
        self._handle_snapshot = handle
        self._handle_log = (
            with_seq_deduplication(spark, options, handle) if drop_copies else handle
        )
        self._quarantine = options.quarantine_folder(spark)
        self._stored = SharedFolder(spark, options.state_path("table_lists"))
        self.lists: list[TableList] = [
            [SnapshotPosition(*row) for row in self._stored.read_json(name)]
            for name in self._stored.names()
        ]

    def list_has_changed(self) -> bool:
        return (
            not self.lists
            or {table.full_name for table in self.lists[-1]} != self._wanted
        )

    def resolve_list(self) -> TableList:
        """Return the requested tables' snapshot positions, querying the source for new tables."""
        known = {table.full_name: table for tables in self.lists for table in tables}
        new_positions = self._source.positions(sorted(self._wanted - set(known)))
        return [
            table for name, table in known.items() if name in self._wanted
        ] + new_positions

    def store_list(self, table_list: TableList) -> None:
        self._stored.write_json(f"{len(self.lists):06d}.json", table_list)
        self.lists.append(table_list)

    def stream(self) -> Stream:
        """Build the stream for the latest table list, with its snapshot and backfill loads."""
        *history, current = self.lists
        known = set().union(*history)
        loads = [
            partial(self._snapshot, [table for table in current if table not in known])
        ]
        if history:
            loads.append(
                partial(self._catch_up, sorted(set(current) - set(history[-1])))
            )
        active_tables = [table for table in current if table.full_name in self._wanted]
        return Stream.of(
            "log",
            self._source.log,
            partial(self._follow, active_tables),
            loads=loads,
            first_batch=len(history) * _BATCHES_PER_LIST,
            numbers_per_load=_BATCHES_PER_CATCH_UP if history else 1,
        )

    def _snapshot(self, tables: TableList, batch_id: int) -> None:
        positions_df = positions_to_df(self._source.spark, tables)
        snapshot_df = self._source.snapshot_rows([table.full_name for table in tables])
        self._handle_snapshot(get_snapshot_changes(snapshot_df, positions_df), batch_id)

    def _catch_up(self, tables: TableList, batch_id: int) -> None:
        """Backfill from the existing log in a separate stream to keep batch sizes bounded."""
        handle = partial(self._hand_over, tables)
        stream = Stream.of(
            f"catch-up-{batch_id}", self._source.log, handle, first_batch=batch_id
        )
        run_streams(replace(self._options, drain=True, max_restarts=0), stream)

    def _follow(self, tables: TableList, df: DataFrame, batch_id: int) -> None:
        self._quarantine.append(get_invalid_records(df), batch_id)
        self._hand_over(tables, df, batch_id)

    def _hand_over(self, tables: TableList, df: DataFrame, batch_id: int) -> None:
        positions_df = positions_to_df(self._source.spark, tables)
        self._handle_log(
            filter_after_snapshot(get_valid_changes(df), positions_df), batch_id
        )
