"""Raise a chat alert when a row stays in one state too long, whether or not it is updated."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import astuple, dataclass, replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    format_string,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from changeflow.functions.clock import timedelta_to_micros
from changeflow.functions.json_values import field_path, string_at
from changeflow.operators.alerts import DEFAULT_MENTIONS, with_alert_payload
from changeflow.operators.stays import find_state_runs
from changeflow.plans.frames import cached, latest_per_key, union_all
from changeflow.plans.ordered import max_before, with_window_measures
from changeflow.plans.skew import salted_join
from changeflow.sources.catalog import is_table
from changeflow.sources.envelope_lines import (
    POSITION_COLUMNS,
    POSITION_SCHEMA,
    changed_row_id,
)
from changeflow.sources.logs import Log
from changeflow.storage.tables import BatchFolder, KeyedTable, StateTable
from changeflow.storage.workspace import Workspace
from changeflow.streaming.arrival_clock import ArrivalClock
from changeflow.streaming.envelope_log import build_envelope_stream
from changeflow.streaming.runner import JobOptions, run_streams

_ARRIVAL_ORDER = ["time", "line_id"]
_WAIT_KEY = ["due_at", "line_id"]
_WAIT_SCHEMA = "due_at TIMESTAMP, line_id BIGINT, row_id BIGINT"
_EVENT_SCHEMA = "row_id BIGINT, time BIGINT, line_id BIGINT"
_OVERDUE_CONDITION = "ended_at IS NULL OR ended_at >= due_at"


@dataclass(frozen=True)
class Deadline:
    """A row of ``table`` is overdue once its string ``field`` has held ``value`` for ``wait``."""

    table: str
    field: str
    value: str
    wait: timedelta


class OverdueAlerts:
    """Alerting job that writes chat messages to ``outbox`` and all wait intervals to ``waits``.

    The clock is the maximum ``arrived_at`` across all lines, so a wait becomes due even if its row
    never changes again. Waits are stored sorted by due time, and each batch reads only those due
    within its time range.

    A line is ``stale`` if its log position is lower than one already seen for its row, and
    ``out_of_order`` if it arrived before a line that an earlier batch processed for that row. Both
    go to the ``late`` quarantine.
    """

    def __init__(
        self,
        lines: Log,
        deadline: Deadline,
        output: str,
        options: JobOptions,
        mentions: Sequence[str] = DEFAULT_MENTIONS,
    ):
        spark = lines.spark
        waits_schema = f"{_WAIT_SCHEMA}, ended_at TIMESTAMP"
        self._lines, self._deadline = lines, deadline
        self._options, self._mentions = options, mentions
        self.outbox = BatchFolder(
            spark, f"{output}/outbox", f"{_WAIT_SCHEMA}, body STRING"
        )
        self.waits = KeyedTable(spark, f"{output}/waits", waits_schema, _WAIT_KEY)
        self._clock = ArrivalClock(spark, options)
        self._set_aside = options.quarantine_folder(spark, "late")
        # Per-row state: the last accepted line, and the line that started the current state.
        self._last_lines, self._current_runs = (
            StateTable(
                spark,
                options.state_path(name),
                f"{_EVENT_SCHEMA}, {column_ddl}",
                ["row_id"],
            )
            for name, column_ddl in (
                ("last_lines", f"position STRUCT<{POSITION_SCHEMA}>"),
                ("current_runs", "state BOOLEAN"),
            )
        )

    def run(self) -> None:
        stream = build_envelope_stream(
            self._lines, self._narrow, self._handle, self._options
        )

        def advance_clock_and_process(batch_df: DataFrame, batch_id: int) -> None:
            self._clock.advance(self._lines.records(batch_df, batch_id), batch_id)
            stream.handle(batch_df, batch_id)

        run_streams(self._options, replace(stream, handle=advance_clock_and_process))

    def overdue(self) -> DataFrame:
        """Return the waits that triggered an alert, with ``ended_at`` set if the state has ended."""
        return (
            self.waits.read()
            .filter(_OVERDUE_CONDITION)
            .join(self.outbox.read(), _WAIT_KEY, "left_semi")
        )

    def _narrow(self, valid_lines: DataFrame) -> DataFrame:
        table, field, value, _ = astuple(self._deadline)
        is_waiting = (col("op") != "d") & string_at(
            "after", field_path(field)
        ).eqNullSafe(value)
        return valid_lines.select(
            *POSITION_COLUMNS,
            "line_id",
            unix_micros("arrived_at").alias("time"),
            when(is_table(table), changed_row_id()).alias("row_id"),
            is_waiting.alias("state"),
        )

    def _handle(self, changes: DataFrame, batch_id: int) -> None:
        events = changes.dropna(subset="row_id").withColumn(
            "position", struct(*POSITION_COLUMNS)
        )
        with Workspace(self._lines.spark, "overdue") as workspace:
            classified = workspace.save(
                self._judged(events.drop(*POSITION_COLUMNS), batch_id, workspace)
            )
            self._set_aside.append(classified.filter("reason IS NOT NULL"), batch_id)
            valid_events = classified.filter("reason IS NULL")
            current_runs = self._current_runs.lookup(
                valid_events.select("row_id"), before=batch_id
            )
            states = valid_events.select(*current_runs.columns).union(current_runs)
            with cached(find_state_runs(states, _ARRIVAL_ORDER, workspace)) as runs:
                due_at = timestamp_micros(
                    col("time") + timedelta_to_micros(self._deadline.wait)
                )
                timestamp_columns = {
                    "due_at": due_at,
                    "ended_at": timestamp_micros("next.time"),
                }
                self.waits.upsert(
                    runs.filter("state").withColumns(timestamp_columns), batch_id
                )
                self._current_runs.upsert(
                    latest_per_key(runs, ["row_id"], _ARRIVAL_ORDER), batch_id
                )
            self._report(valid_events, batch_id)
            self._last_lines.upsert(
                latest_per_key(valid_events, ["row_id"], _ARRIVAL_ORDER), batch_id
            )
        self._options.echo(self.outbox.written_by, batch_id)

    def _judged(
        self, events: DataFrame, batch_id: int, workspace: Workspace
    ) -> DataFrame:
        """Return the events with a rejection ``reason`` set on stale and out-of-order ones."""
        last_lines = workspace.save(
            self._last_lines.lookup(events.select("row_id"), before=batch_id)
        )
        last_arrivals = last_lines.select(
            "row_id", struct(*_ARRIVAL_ORDER).alias("reached")
        )
        flagged_events = salted_join(
            events, last_arrivals, ["row_id"], "line_id", "left"
        ).selectExpr(
            "* EXCEPT (reached)", "((time, line_id) < reached) IS TRUE AS is_early"
        )
        combined = union_all([flagged_events, last_lines]).selectExpr(
            "*", "if(is_early, NULL, position) AS claim"
        )
        windowed = with_window_measures(
            combined, ["row_id"], _ARRIVAL_ORDER, highest=max_before("claim")
        )
        reason = "CASE WHEN is_early THEN 'out_of_order' WHEN position < highest THEN 'stale' END"
        return windowed.filter("state IS NOT NULL").selectExpr(
            *events.columns, f"{reason} AS reason"
        )

    def _report(self, valid_events: DataFrame, batch_id: int) -> None:
        """Write alerts for waits that became due in this batch, and new waits already past due."""
        previous_time, now = (
            timestamp_micros(lit(self._clock.after(n)))
            for n in (batch_id - 1, batch_id)
        )
        due_at = col("due_at")
        new_waits = self.waits.written_by(batch_id).join(
            valid_events, "line_id", "left_semi"
        )
        newly_due = self.waits.read().filter((due_at > previous_time) & (due_at <= now))
        overdue = newly_due.unionByName(
            new_waits.filter(due_at <= previous_time)
        ).filter(_OVERDUE_CONDITION)
        table, field, value, wait = (lit(str(part)) for part in astuple(self._deadline))
        content = format_string(
            "%s %d has had %s %s for %s", table, "row_id", field, value, wait
        )
        self.outbox.append(
            with_alert_payload(overdue.withColumn("content", content), self._mentions),
            batch_id,
        )
