"""Command-line options shared across jobs, and helpers that build job inputs from them."""

from __future__ import annotations

import os
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from datetime import timedelta
from pathlib import Path

from pyspark.sql import SparkSession

from changeflow.functions.temporal_text import DEFAULT_ZONE, TemporalFormat
from changeflow.sinks.topics import (
    DEFAULT_BATCH_RECORDS,
    FolderTopic,
    KafkaTopic,
    Topic,
)
from changeflow.sources.catalog import TableKeys
from changeflow.sources.logs import DEFAULT_BATCH_BYTES, Log, TextLog
from changeflow.streaming.runner import JobOptions

_KAFKA = "kafka://"
# Offsets are only unique within a partition, so pack the partition number into the ID's low bits.
_KAFKA_LINE_COLUMNS = (
    "shiftleft(msg_offset, 16) + partition_no AS line_id",
    "sent_at AS arrived_at",
    "msg_value AS payload",
)


def add_job_options(parser: ArgumentParser) -> ArgumentParser:
    add = parser.add_argument
    add("--log", required=True, help="where the change log arrives")
    add("--checkpoint", required=True, help="shared folder to resume from")
    add("--interval", help="time between batches, such as '30 seconds'")
    add("--max-batch-bytes", type=int, default=DEFAULT_BATCH_BYTES, help="of log files")
    add(
        "--max-batch-records",
        type=int,
        default=DEFAULT_BATCH_RECORDS,
        help="of a Kafka topic",
    )
    add(
        "--kafka",
        nargs="+",
        type=pair,
        default=[],
        metavar="NAME=VALUE",
        help="such as acks=all",
    )
    add(
        "--kafka-config",
        type=Path,
        help="file of such client settings, for those that are secret",
    )
    add("--drain", action="store_true", help="handle what is there, then stop")
    add("--console", action="store_true", help="also print every row, on the executors")
    add("--quarantine", help="folder for records that cannot be used")
    return parser


def add_table_options(
    parser: ArgumentParser, default_key: str = "id"
) -> ArgumentParser:
    add = parser.add_argument
    add("--databases", nargs="+", default=[".*"], help="patterns of database names")
    add("--tables", nargs="+", default=[], help="patterns of db.table")
    add(
        "--key",
        nargs="+",
        action="extend",
        default=[default_key],
        metavar="[DB.TABLE=]COLUMNS",
        help="the primary key of one table or of all others: comma-separated, or empty for none",
    )
    add(
        "--types",
        nargs="+",
        type=pair,
        default=[],
        metavar="DB.TABLE.COLUMN=TYPE",
        help="declared SQL types; an envelope's DATETIME is in milliseconds, DATETIME(6) in micros",
    )
    return parser


def add_time_options(parser: ArgumentParser) -> ArgumentParser:
    parser.add_argument(
        "--zone", default=DEFAULT_ZONE, help="zone in which instants are printed"
    )
    parser.add_argument(
        "--strict", action="store_true", help="fail on a TIME outside one day"
    )
    return parser


def pair(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError("expected NAME=VALUE")
    return name.strip(), value.strip()


def seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def get_secret(env_var: str) -> str:
    if env_var not in os.environ:
        raise SystemExit(f"set the environment variable {env_var}")
    return os.environ[env_var]


def job_options(args: Namespace) -> JobOptions:
    return JobOptions(
        checkpoint=args.checkpoint,
        interval=args.interval,
        drain=args.drain,
        console=args.console,
        quarantine=args.quarantine,
    )


def build_temporal_format(args: Namespace) -> TemporalFormat:
    return TemporalFormat(args.zone, args.strict)


def build_table_keys(args: Namespace) -> TableKeys:
    entries = (key_spec.rpartition("=") for key_spec in args.key)
    keys = {
        table: list(filter(None, columns.split(","))) for table, _, columns in entries
    }
    default_key = keys.pop("")
    return TableKeys(keys, default_key)


def column_types(args: Namespace) -> dict[str, dict[str, str]]:
    types_by_table: dict[str, dict[str, str]] = {}
    for qualified_column, sql_type in args.types:
        table, _, column = qualified_column.rpartition(".")
        types_by_table.setdefault(table, {})[column] = sql_type
    return types_by_table


def topic(spark: SparkSession, args: Namespace, uri: str) -> Topic:
    if not uri.startswith(_KAFKA):
        return FolderTopic(spark, uri)
    brokers, _, topic_name = uri.removeprefix(_KAFKA).partition("/")
    config_lines = (
        args.kafka_config.read_text().splitlines() if args.kafka_config else []
    )
    settings = [
        pair(line) for line in map(str.strip, config_lines) if line and line[0] != "#"
    ]
    options = {f"kafka.{key}": value for key, value in [*settings, *args.kafka]}
    return KafkaTopic(spark, brokers, topic_name, options, args.max_batch_records)


def lines(spark: SparkSession, args: Namespace) -> Log:
    """Build a log source that reads JSON lines from text files or Kafka."""
    if not args.log.startswith(_KAFKA):
        return TextLog(spark, args.log, args.max_batch_bytes)
    return topic(spark, args, args.log).reshaped(
        lambda df: df.selectExpr(*_KAFKA_LINE_COLUMNS)
    )
