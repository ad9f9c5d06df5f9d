"""Chat alert queries. Webhooks use stub transports, so no requests leave the cluster."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, from_json

from changeflow.functions.json_values import (
    field_count,
    integer_at,
    string_at,
    parse_json_objects,
)
from changeflow.jobs.alert import (
    Route,
    alert_digest,
    alert_on_changes,
    alert_with_cooldown,
    deliver_backlog,
    route_alerts,
)
from changeflow.jobs.overdue import Deadline, OverdueAlerts
from changeflow.operators import alerts, startup
from changeflow.operators.alerts import MESSAGE_SCHEMA, with_alert_payload
from changeflow.plans.frames import with_columns_computed_once
from changeflow.queries.inputs import RecordedDataset
from changeflow.sinks.stand_ins import accept_everything, fail_by_row_id
from changeflow.sinks.webhook import Webhook
from changeflow.sources.catalog import TABLE_KEY
from changeflow.sources.envelope_lines import POSITION_COLUMNS, deduplicate_by_position
from changeflow.sources.replay import Replay

ALERTED_TABLE = "store.users"
ALERTS_START_AT = datetime(2024, 10, 28, 12, tzinfo=UTC)
ROUTE_ADDED_AT = datetime(2024, 11, 4, 2, tzinfo=UTC)
NEW_BASKET_DEADLINE = Deadline("store.baskets", "status", "new", timedelta(hours=24))
PLACEHOLDER_WEBHOOK_URL = "https://chat.invalid/webhook"


def _with_posted_row(deliveries: DataFrame) -> DataFrame:
    return parse_json_objects(
        deliveries, posted=from_json("body", MESSAGE_SCHEMA)["text"]["content"]
    )


def alert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start alerting on the users table midway through the log and return the posted alerts."""
    data = RecordedDataset(spark, data_dir)
    replay = Replay.split_at(
        data["envelope_lines"], data.path("log"), "arrived_at", ALERTS_START_AT
    )
    webhook = Webhook(PLACEHOLDER_WEBHOOK_URL, transport=accept_everything)
    for _ in replay.deliveries():
        deliveries = alert_on_changes(
            replay.log,
            ALERTED_TABLE,
            webhook,
            data.path("deliveries"),
            data.job_options(),
        )
    return _with_posted_row(deliveries.read()).select(
        "line_id",
        integer_at("posted", "$.id").alias("row_id"),
        string_at("posted", "$.nick").alias("nick"),
        field_count("posted").alias("n_fields"),
        "status",
        "body",
    )


def alert_routing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route alerts for all user tables, add a store route on restart, and return all deliveries."""
    data = RecordedDataset(spark, data_dir)
    replay = Replay.split_at(
        data["envelope_lines"],
        data.path("log"),
        "arrived_at",
        ALERTS_START_AT,
        ROUTE_ADDED_AT,
    )
    webhook = Webhook(PLACEHOLDER_WEBHOOK_URL, transport=accept_everything)
    routes = [
        Route("people", [".*[.]users", "store[.]users.*"], webhook),
        Route("shop", ["store[.].*"], webhook, mentions=["sales"]),
    ]
    for delivery_index in replay.deliveries():
        active_routes = routes[: delivery_index + 1]
        deliveries = route_alerts(
            replay.log, active_routes, data.path("deliveries"), data.job_options()
        )
    return _with_posted_row(deliveries.read()).select(
        "route",
        "line_id",
        concat_ws(".", *TABLE_KEY).alias("full_name"),
        integer_at("posted", "$.id").alias("row_id"),
        field_count("posted").alias("n_fields"),
        from_json("body", MESSAGE_SCHEMA)["text"]["mentioned_list"].alias("mentions"),
        "body",
    )


def stream_overdue_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return baskets that stayed in status ``new`` for 24 hours, with their due and end times."""
    data = RecordedDataset(spark, data_dir)
    replay = data.replay_lines_by_arrival()
    for _ in replay.deliveries():
        job = OverdueAlerts(
            replay.log, NEW_BASKET_DEADLINE, data.path("overdue"), data.job_options()
        )
        job.run()
    return job.overdue().select("line_id", "row_id", "due_at", "ended_at")


def startup_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated changes for all tables after a start position midway through the log."""
    lines = RecordedDataset(spark, data_dir).envelopes()
    start_position = startup.get_log_end_position(
        lines.filter(col("arrived_at") < ALERTS_START_AT), POSITION_COLUMNS
    )
    new_changes = startup.startup_latest(lines, POSITION_COLUMNS, start_position)
    return deduplicate_by_position(
        new_changes.select(*POSITION_COLUMNS, "line_id", *TABLE_KEY, "op")
    )


def after_image(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid line's after image as JSON, omitting null fields. Deletes have no image."""
    images = alerts.after_image(RecordedDataset(spark, data_dir).envelopes())
    return images.select("line_id", *TABLE_KEY, "content")


def alert_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialise each document as a chat message payload and parse it back."""
    documents = RecordedDataset(spark, data_dir)["documents"].selectExpr(
        "doc_id", "text AS content"
    )
    payloads = with_alert_payload(documents.filter("content IS NOT NULL")).drop(
        "content"
    )
    return with_columns_computed_once(
        payloads, message=from_json("body", MESSAGE_SCHEMA)
    ).selectExpr(
        "doc_id",
        "message.msgtype",
        "message.text.content",
        "array_join(message.text.mentioned_list, ',') AS mentions",
        "body",
    )


def webhook_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post the entire log to an unreliable endpoint without retries and return the outcomes."""
    data = RecordedDataset(spark, data_dir)
    webhook = Webhook(PLACEHOLDER_WEBHOOK_URL, transport=fail_by_row_id)
    deliveries = deliver_backlog(
        data["envelope_lines"], webhook, data.path("deliveries")
    )
    row_id = integer_at("posted", "$.id").alias("row_id")
    return _with_posted_row(deliveries).select("line_id", row_id, "outcome", "status")


def stream_alert_cooldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for the users table, throttled to one per row every ten minutes."""
    data = RecordedDataset(spark, data_dir)
    replay = data.replay_lines_by_arrival()
    for _ in replay.deliveries():
        outbox = alert_with_cooldown(
            replay.log, ALERTED_TABLE, data.path("outbox"), data.job_options()
        )
    return outbox.read().select("line_id", "row_id", "arrived_at", "n_held")


def stream_alert_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate changes into one digest message per table and ten-minute window."""
    data = RecordedDataset(spark, data_dir)
    replay = data.replay("envelope_lines", "line_id")
    for _ in replay.deliveries():
        outbox = alert_digest(replay.log, data.path("outbox"), data.job_options())
    return outbox.read().drop("window_end")
