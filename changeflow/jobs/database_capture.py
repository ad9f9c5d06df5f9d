"""Capture entire databases from a connector log, including tables without a primary key."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, create_map, lit, when

from changeflow.functions.temporal_text import TEMPORAL_TYPES, TemporalFormat
from changeflow.operators.envelopes import flatten_standard
from changeflow.operators.filters import Subscription, matches_table
from changeflow.sinks.topics import Topic, to_unkeyed_records
from changeflow.sources.catalog import TABLE_KEY, TABLE_SCHEMA, TableKeys, get_base_type
from changeflow.sources.envelope_lines import (
    POSITION_COLUMNS,
    POSITION_SCHEMA,
    changed_image,
)
from changeflow.sources.logs import Log
from changeflow.storage.tables import BatchFolder
from changeflow.streaming.envelope_log import consume_envelopes
from changeflow.streaming.runner import JobOptions

_ORIGIN_SCHEMA = f"{POSITION_SCHEMA}, line_id BIGINT, {TABLE_SCHEMA}"


@dataclass(frozen=True)
class CapturedTables:
    """The tables to capture, with their declared keys and column types. No catalog is required.

    ``column_types`` maps ``db.table`` patterns to SQL types by column; the first match is used.
    """

    subscription: Subscription
    keys: TableKeys = TableKeys(default=())
    column_types: Mapping[str, Mapping[str, str]] = field(default_factory=dict)

    def temporal_types(self) -> Column:
        """Return a map of date and time column names to SQL types for each change's table."""
        type_map = when(lit(False), lit(None).cast("map<string,string>"))
        for pattern, declared_types in self.column_types.items():
            entries = [
                lit(item)
                for name, sql_type in declared_types.items()
                if get_base_type(sql_type) in TEMPORAL_TYPES
                for item in (name, sql_type.upper())
            ]
            type_map = type_map.when(matches_table([pattern]), create_map(*entries))
        return type_map


def capture_databases(
    lines: Log,
    tables: CapturedTables,
    topic: Topic,
    output: str,
    options: JobOptions,
    temporal_format: TemporalFormat = TemporalFormat(),
) -> BatchFolder:
    """Publish each change once as an unkeyed flat envelope, with dates and times as strings.

    ``output`` stores each envelope with its log position and ``row_key``, which flat envelopes omit.
    Changes are deduplicated by position only, so those with null, duplicate or missing keys are kept.
    """
    schema = f"{_ORIGIN_SCHEMA}, row_key ARRAY<STRING>, envelope STRING"
    folder = BatchFolder(lines.spark, output, schema)
    is_subscribed = tables.subscription.matches()

    def project_columns(valid_lines: DataFrame) -> DataFrame:
        images = [
            when(is_subscribed, col(name)).alias(name) for name in ("before", "after")
        ]
        return valid_lines.select(
            *POSITION_COLUMNS, "line_id", *TABLE_KEY, "op", "source_ts_ms", *images
        )

    def publish_batch(changes: DataFrame, batch_id: int) -> None:
        enriched_changes = changes.filter(is_subscribed).select(
            "*",
            tables.temporal_types().alias("temporal_types"),
            tables.keys.texts(changed_image()).alias("row_key"),
        )
        folder.append(flatten_standard(enriched_changes, temporal_format), batch_id)
        envelopes = folder.written_by(batch_id).withColumnRenamed("line_id", "seq")
        topic.publish(to_unkeyed_records(envelopes, "envelope"), batch_id, keyed=False)
        options.echo(lambda _batch_id: envelopes.select("envelope"), batch_id)

    consume_envelopes(lines, project_columns, publish_batch, options)
    return folder
