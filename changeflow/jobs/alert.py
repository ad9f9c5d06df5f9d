"""Alert jobs that produce chat notifications per change, with a cooldown, or as a digest."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta
from functools import partial
from urllib.parse import quote

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, format_string, lit, struct, when

from changeflow.functions.clock import timedelta_to_micros
from changeflow.functions.json_values import integer_at
from changeflow.functions.temporal_text import DEFAULT_ZONE
from changeflow.operators.alerts import (
    DEFAULT_MENTIONS,
    after_image,
    with_alert_payload,
)
from changeflow.operators.cooldown import throttle_incremental
from changeflow.operators.filters import matches_table
from changeflow.operators.startup import startup_latest
from changeflow.operators.windows import (
    TEN_MINUTES,
    time_window,
    format_window_label,
    with_window_bounds,
)
from changeflow.plans.frames import cached, union_all
from changeflow.sinks.webhook import OUTCOME_SCHEMA, Webhook, post_messages
from changeflow.sources.catalog import TABLE_KEY, TABLE_SCHEMA, is_table
from changeflow.sources.envelope_lines import (
    POSITION_COLUMNS,
    POSITION_SCHEMA,
    changed_row_id,
    deduplicate_by_position,
    parse_lines,
    get_valid_lines,
)
from changeflow.sources.logs import Log
from changeflow.storage.paths import SharedFolder
from changeflow.storage.tables import BatchFolder, KeyedTable, RunningTotals, StateTable
from changeflow.storage.workspace import Workspace, write_table
from changeflow.streaming.envelope_log import (
    consume_envelopes,
    get_last_processed_position,
)
from changeflow.streaming.ledger import DedupStore
from changeflow.streaming.runner import JobOptions

ALERT_INTERVAL = "10 minutes"
DEFAULT_ROUTE = "alerts"

_MESSAGE_SCHEMA = f"{POSITION_SCHEMA}, line_id BIGINT, body STRING"
_DIGEST_KEY = ["window_start", "window_end", *TABLE_KEY]
_DIGEST_KEY_SCHEMA = f"window_start TIMESTAMP, window_end TIMESTAMP, {TABLE_SCHEMA}"


@dataclass(frozen=True)
class Route:
    """An alert destination for tables whose ``db.table`` fully matches a pattern in ``tables``."""

    name: str
    tables: Sequence[str]
    webhook: Webhook
    mentions: Sequence[str] = DEFAULT_MENTIONS


def route_alerts(
    log: Log, routes: Sequence[Route], output_path: str, options: JobOptions
) -> BatchFolder:
    """Post each after image to every matching route and record the results in a delivery table.

    There is no initial snapshot: each route starts from the latest log position on its first run,
    and that position is persisted. Failed posts are recorded but not retried. After a crash, the
    incomplete batch is replayed, so each alert is posted at least once.
    """
    if len({route.name for route in routes}) < max(len(routes), 1):
        raise ValueError("name at least one route, and each differently")
    schema = f"route STRING, {TABLE_SCHEMA}, {_MESSAGE_SCHEMA}, {OUTCOME_SCHEMA}"
    deliveries = BatchFolder(log.spark, output_path, schema)
    state_dir = SharedFolder(log.spark, options.state_path("notes"))
    position_files = {
        route.name: f"start-of-{quote(route.name, safe='')}" for route in routes
    }

    def run_stream(run_options: JobOptions) -> None:
        active_routes = [
            route for route in routes if state_dir.exists(position_files[route.name])
        ]
        start_positions = {
            route.name: state_dir.read_json(position_files[route.name])
            for route in active_routes
        }
        post_batch = partial(
            _post_to_routes, active_routes, start_positions, deliveries, run_options
        )
        consume_envelopes(
            log,
            partial(_select_routed_images, active_routes, start_positions),
            post_batch,
            run_options,
        )

    if missing_files := [
        filename
        for filename in position_files.values()
        if not state_dir.exists(filename)
    ]:
        # Process active routes and find the latest position in one pass to avoid rereading the log.
        run_stream(replace(options, drain=True))
        latest_position = get_last_processed_position(log.spark, options)
        for filename in missing_files:
            state_dir.write_json(filename, latest_position)
    if not (missing_files and options.drain):
        run_stream(replace(options, interval=options.interval or ALERT_INTERVAL))
    return deliveries


def alert_on_changes(
    log: Log,
    table: str,
    webhook: Webhook,
    output_path: str,
    options: JobOptions,
    mentions: Sequence[str] = DEFAULT_MENTIONS,
) -> BatchFolder:
    """Run ``route_alerts`` for a single table and webhook."""
    route = Route(DEFAULT_ROUTE, [re.escape(table)], webhook, mentions)
    return route_alerts(log, [route], output_path, options)


def _select_routed_images(
    routes: Sequence[Route],
    start_positions: Mapping[str, list | None],
    valid_df: DataFrame,
) -> DataFrame:
    if not routes:
        return (
            valid_df.select(*POSITION_COLUMNS, "line_id")
            .orderBy(*map(desc, POSITION_COLUMNS))
            .limit(1)
        )
    min_position = (
        None if None in start_positions.values() else min(start_positions.values())
    )
    patterns = [pattern for route in routes for pattern in route.tables]
    return _mask_unwanted_images(
        startup_latest(valid_df, POSITION_COLUMNS, min_position),
        matches_table(patterns),
    )


def _post_to_routes(
    routes: Sequence[Route],
    start_positions: Mapping[str, list | None],
    deliveries: BatchFolder,
    options: JobOptions,
    changes: DataFrame,
    batch: int,
) -> None:
    def post_to_route(route: Route) -> DataFrame:
        new_changes_df = startup_latest(
            changes, POSITION_COLUMNS, start_positions[route.name]
        )
        messages_df = _build_messages(
            new_changes_df.filter(matches_table(route.tables)), route.mentions
        )
        messages_df = messages_df.select(
            *TABLE_KEY, *POSITION_COLUMNS, "line_id", "body"
        )
        return post_messages(messages_df, route.webhook).withColumn(
            "route", lit(route.name)
        )

    if routes:
        deliveries.append(union_all(map(post_to_route, routes)), batch)
        options.echo(deliveries.written_by, batch)


def deliver_backlog(
    lines_df: DataFrame,
    webhook: Webhook,
    output_path: str,
    mentions: Sequence[str] = DEFAULT_MENTIONS,
) -> DataFrame:
    """Post each after image in a stored log once and return the delivery table."""
    valid_df = get_valid_lines(parse_lines(lines_df))
    changes = deduplicate_by_position(
        valid_df.select(*POSITION_COLUMNS, "line_id", "op", "after")
    )
    messages_df = _build_messages(changes, mentions).select(
        *POSITION_COLUMNS, "line_id", "body"
    )
    with cached(messages_df):
        return write_table(post_messages(messages_df, webhook), output_path)


def alert_with_cooldown(
    log: Log,
    table: str,
    output_path: str,
    options: JobOptions,
    cooldown: timedelta = TEN_MINUTES,
    mentions: Sequence[str] = DEFAULT_MENTIONS,
) -> BatchFolder:
    """Write alerts for ``table`` to an outbox, throttled to one per row per ``cooldown``.

    Changes during a row's cooldown are permanently suppressed and do not extend it; ``n_held`` on
    the row's next alert counts them. Results are independent of batch boundaries, except that a
    change arriving after a newer alert for the same row was sent goes to the ``late`` quarantine.
    """
    spark = log.spark
    outbox = BatchFolder(
        spark,
        output_path,
        f"{_MESSAGE_SCHEMA}, row_id BIGINT, arrived_at TIMESTAMP, n_held BIGINT",
    )
    late_quarantine = options.quarantine_folder(spark, "late")
    last_alerts = StateTable(
        spark,
        options.state_path("last_alerts"),
        "row_id BIGINT, time BIGINT, weight BIGINT, "
        f"origin STRUCT<line_id BIGINT, {POSITION_SCHEMA}>",
        keys=["row_id"],
        order=["time"],
    )

    def throttle_batch(changes: DataFrame, batch: int) -> None:
        alerts_df = changes.filter("op <> 'd'").withColumns(
            {
                "row_id": integer_at("after", "$.id"),
                "origin": struct("line_id", *POSITION_COLUMNS),
            }
        )
        candidates_df = alerts_df.dropna(subset="row_id").selectExpr(
            "row_id", "unix_micros(arrived_at) AS time", "origin"
        )
        previous_alerts_df = last_alerts.lookup(
            candidates_df.select("row_id"), before=batch
        )
        with cached(previous_alerts_df), Workspace(spark, "cooldown") as workspace:
            accepted_df, late_df = throttle_incremental(
                candidates_df,
                previous_alerts_df,
                timedelta_to_micros(cooldown),
                workspace,
            )
            late_alerts_df = after_image(
                alerts_df.join(late_df, "origin", "left_semi")
            ).drop("origin", "after")
            late_quarantine.append(
                late_alerts_df.withColumn("reason", lit("after_later_alert")), batch
            )
            outgoing_df = alerts_df.join(
                accepted_df.select("origin", "n_held"), "origin"
            )
            outbox.append(_build_messages(outgoing_df, mentions), batch)
            last_alerts.upsert(accepted_df, batch)
        options.echo(outbox.written_by, batch)

    consume_envelopes(
        log,
        lambda valid_df: _mask_unwanted_images(valid_df, is_table(table)),
        throttle_batch,
        options,
    )
    return outbox


def alert_digest(
    log: Log,
    output_path: str,
    options: JobOptions,
    window: timedelta = TEN_MINUTES,
    time_zone: str = DEFAULT_ZONE,
    mentions: Sequence[str] = DEFAULT_MENTIONS,
) -> KeyedTable:
    """Upsert one digest per table and arrival-time window, with change and distinct row counts."""
    spark = log.spark
    counts_schema = f"{_DIGEST_KEY_SCHEMA}, n_changes BIGINT, n_rows BIGINT"
    totals = RunningTotals(
        spark, options.state_path("totals"), counts_schema, _DIGEST_KEY
    )
    dedup_store = DedupStore(
        spark, options.state_path("rows"), f"{_DIGEST_KEY_SCHEMA}, row_id BIGINT"
    )
    outbox = KeyedTable(
        spark, output_path, f"{counts_schema}, content STRING, body STRING", _DIGEST_KEY
    )
    content = format_string(
        "%s %s.%s changes=%d rows=%d",
        format_window_label(zone=time_zone),
        *TABLE_KEY,
        "n_changes",
        "n_rows",
    )

    def assign_windows(valid_df: DataFrame) -> DataFrame:
        row_id = changed_row_id().alias("row_id")
        return with_window_bounds(
            valid_df.select(
                *POSITION_COLUMNS,
                "line_id",
                *TABLE_KEY,
                row_id,
                time_window("arrived_at", window),
            )
        )

    def upsert_digests(changes: DataFrame, batch: int) -> None:
        def update_totals(new_rows_df: DataFrame, _batch: int) -> None:
            increments = [
                changes.selectExpr(*_DIGEST_KEY, "1 AS n_changes", "0 AS n_rows"),
                new_rows_df.selectExpr(*_DIGEST_KEY, "0 AS n_changes", "1 AS n_rows"),
            ]
            totals.add(union_all(increments), batch)

        changed_keys_df = (
            changes.dropna(subset="row_id").select(*_DIGEST_KEY, "row_id").distinct()
        )
        dedup_store.only_new(update_totals)(changed_keys_df, batch)
        digests_df = totals.written_by(batch).withColumn("content", content)
        outbox.upsert(with_alert_payload(digests_df, mentions), batch)
        options.echo(outbox.written_by, batch)

    consume_envelopes(log, assign_windows, upsert_digests, options)
    return outbox


def _mask_unwanted_images(changes: DataFrame, keep_condition: Column) -> DataFrame:
    """Null out non-matching after images, keeping every row for deduplication by log position."""
    after_image = when(keep_condition, col("after")).alias("after")
    return changes.select(
        *POSITION_COLUMNS, *TABLE_KEY, "line_id", "arrived_at", "op", after_image
    )


def _build_messages(changes: DataFrame, mentions: Sequence[str]) -> DataFrame:
    return with_alert_payload(
        after_image(changes.filter("after IS NOT NULL")), mentions
    )
