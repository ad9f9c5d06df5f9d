"""Command-line interface. Run ``python -m changeflow <command> --help`` for details on each job.

A topic is a directory or ``kafka://brokers/topic``. Secrets are read from environment variables,
never from arguments: CHANGEFLOW_WEBHOOK_URL for the webhook, CHANGEFLOW_JDBC_URL for the database.
"""

from __future__ import annotations

import re
import tomllib
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from changeflow import arguments
from changeflow.arguments import (
    add_job_options,
    add_table_options,
    add_time_options,
    job_options,
)
from changeflow.jobs.alert import DEFAULT_ROUTE, Route, route_alerts
from changeflow.jobs.capture import (
    capture_to_folder,
    capture_to_topic,
    capture_window_counts,
)
from changeflow.jobs.database_capture import CapturedTables, capture_databases
from changeflow.jobs.erasure import erase_deleted
from changeflow.jobs.mirror import maintain_mirror
from changeflow.jobs.overdue import Deadline, OverdueAlerts
from changeflow.jobs.replicate import replicate, replicate_envelopes, replicate_inserts
from changeflow.jobs.topic_split import SplitRule, split_topic
from changeflow.jobs.typed_mirror import maintain_typed_mirror
from changeflow.operators.alerts import DEFAULT_MENTIONS
from changeflow.operators.changelog import KeyedSchema, build_log_schema
from changeflow.operators.filters import Subscription, filter_captured_tables
from changeflow.queries.registry import all_queries
from changeflow.session import build_session
from changeflow.sinks.stand_ins import accept_everything
from changeflow.sinks.webhook import Webhook
from changeflow.sources.catalog import (
    columns_to_df,
    collect_declared_types,
    collect_table_names,
)
from changeflow.sources.change_records import RECORD_SCHEMA
from changeflow.sources.databases import CaptureSource, KeyedSource
from changeflow.sources.dataset import load
from changeflow.sources.envelope_adapters import as_change_records, as_keyed_log
from changeflow.sources.jdbc import JdbcTable
from changeflow.sources.logs import FolderLog, Log, TextLog

_ENVELOPES_HELP = (
    "the log is standard envelopes in text files or Kafka, not Parquet records"
)

Command = Callable[[SparkSession, Namespace], None]


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(
        f"changeflow {args.command}"
    )
    args.run(spark, args)


def _run_capture(spark: SparkSession, args: Namespace) -> None:
    """Snapshot tables, stream their changes, and write flat envelopes or windowed counts."""
    source, tables = _build_capture_source(spark, args)
    options = job_options(args)
    time_format = arguments.build_temporal_format(args)
    if args.topic:
        capture_to_topic(
            source,
            tables,
            arguments.topic(spark, args, args.topic),
            options,
            time_format,
        )
    elif args.counts:
        window = args.window, args.slide
        capture_window_counts(source, tables, args.counts, options, *window, args.zone)
    else:
        capture_to_folder(source, tables, args.output, options, time_format)


def _run_capture_databases(spark: SparkSession, args: Namespace) -> None:
    """Flatten and publish standard envelopes for entire databases, without an initial snapshot."""
    tables = CapturedTables(
        Subscription(args.databases, args.tables),
        arguments.build_table_keys(args),
        arguments.column_types(args),
    )
    log = arguments.lines(spark, args)
    topic = arguments.topic(spark, args, args.topic)
    time_format = arguments.build_temporal_format(args)
    capture_databases(log, tables, topic, args.output, job_options(args), time_format)


def _run_mirror(spark: SparkSession, args: Namespace) -> None:
    """Keep a mirror in sync with the source tables."""
    source, tables = _build_capture_source(spark, args)
    if unkeyed_tables := [
        name for name in tables if not arguments.build_table_keys(args).of(name)
    ]:
        raise SystemExit(f"a mirror needs a key for {', '.join(unkeyed_tables)}")
    mirror_job = maintain_typed_mirror if args.typed else maintain_mirror
    mirror_job(source, tables, args.output, job_options(args))


def _run_replicate(spark: SparkSession, args: Namespace) -> None:
    """Replicate a keyed table to a topic and read the topic back."""
    table_name = args.table
    schema = args.source_schema
    target_schema = KeyedSchema(args.target_schema, args.key)
    topic = arguments.topic(spark, args, args.topic)
    options = job_options(args)
    if args.no_snapshot:
        if args.append_only or args.running_result:
            raise SystemExit("--no-snapshot reads the topic back only as a table")
        envelope_log = arguments.lines(spark, args)
        replicate_envelopes(
            envelope_log, table_name, schema, target_schema, topic, args.output, options
        )
        return
    log = _build_log_source(
        spark,
        args,
        build_log_schema(schema),
        partial(as_keyed_log, table=table_name, schema=schema),
    )
    if args.live:
        table = JdbcTable(
            spark, arguments.get_secret("CHANGEFLOW_JDBC_URL"), table_name, args.live
        )
        source = KeyedSource.live(table, schema, log)
    else:
        path, position = args.snapshot
        source = KeyedSource.stored(
            spark.read.schema(schema).parquet(path), int(position), log
        )
    if args.append_only:
        replicate_inserts(source, target_schema, topic, options, args.strict)
    else:
        replicate(
            source, target_schema, topic, args.output, options, args.running_result
        )


def _run_alert(spark: SparkSession, args: Namespace) -> None:
    """Post each after image from the selected tables to one or more chat webhooks."""

    def build_route(
        name: str,
        tables: Sequence[str],
        url_variable: str = "CHANGEFLOW_WEBHOOK_URL",
        mentions: Sequence[str] = args.mentions,
    ) -> Route:
        if args.dry_run:
            return Route(
                name, tables, Webhook("", transport=accept_everything), mentions
            )
        webhook = Webhook(
            arguments.get_secret(url_variable), args.timeout, args.concurrency
        )
        return Route(name, tables, webhook, mentions)

    if args.routes:
        routes = [
            build_route(name, **config)
            for name, config in _load_config_sections(args.routes).items()
        ]
    else:
        routes = [build_route(DEFAULT_ROUTE, args.tables or [re.escape(args.table)])]
    route_alerts(arguments.lines(spark, args), routes, args.output, job_options(args))


def _run_overdue(spark: SparkSession, args: Namespace) -> None:
    """Write an alert to an outbox when a row stays in a given state past its deadline."""
    deadline = Deadline(args.table, *args.state, args.wait)
    log = arguments.lines(spark, args)
    OverdueAlerts(log, deadline, args.output, job_options(args), args.mentions).run()


def _run_split(spark: SparkSession, args: Namespace) -> None:
    """Load a log of flat envelopes into one table per rule."""
    rules = [
        SplitRule(target, **config)
        for target, config in _load_config_sections(args.rules).items()
    ]
    log = arguments.lines(spark, args)
    message_log = log.reshaped(lambda df: df.withColumnRenamed("line_id", "msg_id"))
    split_topic(message_log, rules, args.output, job_options(args))


def _run_erase(spark: SparkSession, args: Namespace) -> None:
    """Copy a stored log, redacting the values of deleted rows and of rows that reference them."""
    lines_df = TextLog(spark, args.log).read()
    foreign_keys = dict(args.referring)
    erase_deleted(
        lines_df, args.table, foreign_keys, args.output, args.quarantine, args.key
    )


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query against a recorded dataset."""
    result_df = all_queries()[args.name](spark, args.data)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=80)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="changeflow", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, handler: Command) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    def add_job(name: str, handler: Command) -> ArgumentParser:
        return add_job_options(add_command(name, handler))

    _add_capture_options(
        add_time_options(_add_source_options(add_job("capture", _run_capture)))
    )
    _add_replicate_options(add_job("replicate", _run_replicate))
    _add_alert_options(add_job("alert", _run_alert))

    databases_parser = add_table_options(
        add_job("capture-databases", _run_capture_databases), default_key=""
    )
    add_time_options(databases_parser)
    databases_parser.add_argument(
        "--topic", required=True, help="topic for the envelopes"
    )
    databases_parser.add_argument(
        "--output", required=True, help="folder for them, with their keys"
    )

    mirror_parser = _add_source_options(add_job("mirror", _run_mirror))
    mirror_parser.add_argument("--output", required=True, help="folder for the mirror")
    mirror_parser.add_argument(
        "--typed", action="store_true", help="one typed table per source table"
    )

    overdue_parser = add_job("overdue", _run_overdue)
    overdue_parser.add_argument("--table", required=True, help="db.table")
    overdue_parser.add_argument(
        "--state", required=True, type=arguments.pair, metavar="FIELD=VALUE"
    )
    overdue_parser.add_argument(
        "--wait", required=True, type=arguments.seconds, help="in seconds"
    )
    overdue_parser.add_argument(
        "--output", required=True, help="folder for the outbox and the waits"
    )
    overdue_parser.add_argument("--mentions", nargs="*", default=DEFAULT_MENTIONS)

    split_parser = add_job("split", _run_split)
    split_parser.add_argument(
        "--rules", required=True, help="TOML: [target] tables, columns, upsert"
    )
    split_parser.add_argument("--output", required=True, help="folder for the tables")

    erase_parser = add_command("erase", _run_erase)
    erase_parser.add_argument(
        "--log", required=True, help="folder of text files with standard envelopes"
    )
    erase_parser.add_argument(
        "--table", required=True, help="the db.table whose deleted rows are erased"
    )
    erase_parser.add_argument(
        "--key", default="id", help="the integer key, which images keep"
    )
    erase_parser.add_argument(
        "--referring",
        nargs="+",
        type=arguments.pair,
        default=[],
        metavar="DB.TABLE=COLUMN",
    )
    erase_parser.add_argument(
        "--output", required=True, help="new folder for the rewritten log"
    )
    erase_parser.add_argument(
        "--quarantine", required=True, help="new folder for unreadable lines"
    )

    query_parser = add_command("query", _run_query)
    query_parser.add_argument(
        "name", choices=sorted(all_queries()), metavar="NAME", help="%(choices)s"
    )
    query_parser.add_argument("data", help="folder of recorded Parquet tables")
    query_parser.add_argument(
        "--output", help="new folder for the whole result; else print its start"
    )
    return parser


def _add_source_options(parser: ArgumentParser) -> ArgumentParser:
    snapshot_group = parser.add_mutually_exclusive_group(required=True)
    snapshot_group.add_argument(
        "--source", help="folder with a stored catalog and snapshots"
    )
    snapshot_group.add_argument(
        "--live", nargs="+", metavar="DB.TABLE", help="tables to read over JDBC"
    )
    parser.add_argument("--envelopes", action="store_true", help=_ENVELOPES_HELP)
    return add_table_options(parser)


def _add_capture_options(parser: ArgumentParser) -> None:
    sink_group = parser.add_mutually_exclusive_group(required=True)
    sink_group.add_argument("--output", help="folder for the envelopes")
    sink_group.add_argument("--topic", help="topic for the envelopes")
    sink_group.add_argument(
        "--counts", help="folder for the counts per window and table"
    )
    parser.add_argument(
        "--window", type=arguments.seconds, default="600", help="size in seconds"
    )
    parser.add_argument(
        "--slide", type=arguments.seconds, help="seconds; by default the size"
    )


def _add_replicate_options(parser: ArgumentParser) -> None:
    snapshot_group = parser.add_mutually_exclusive_group(required=True)
    snapshot_group.add_argument(
        "--snapshot", nargs=2, metavar=("PATH", "SEQ"), help="a stored snapshot"
    )
    snapshot_group.add_argument(
        "--live", metavar="COLUMN", help="read over JDBC, split by this column"
    )
    snapshot_group.add_argument(
        "--no-snapshot", action="store_true", help="from envelopes alone"
    )
    parser.add_argument("--table", required=True, help="the source's db.table")
    parser.add_argument("--envelopes", action="store_true", help=_ENVELOPES_HELP)
    parser.add_argument(
        "--source-schema", required=True, help="such as 'id INT, name STRING'"
    )
    parser.add_argument("--target-schema", required=True, help="filled by position")
    parser.add_argument(
        "--key", nargs="+", required=True, help="the target's key columns"
    )
    parser.add_argument("--topic", required=True)
    mode_group = parser.add_mutually_exclusive_group(required=True)
    mode_group.add_argument(
        "--output", help="folder for what is read back from the upsert topic"
    )
    mode_group.add_argument(
        "--append-only", action="store_true", help="write only inserts, unkeyed"
    )
    parser.add_argument(
        "--running-result", action="store_true", help="read back a changelog"
    )
    parser.add_argument(
        "--strict", action="store_true", help="if append-only, fail on updates"
    )


def _add_alert_options(parser: ArgumentParser) -> None:
    tables_group = parser.add_mutually_exclusive_group(required=True)
    tables_group.add_argument("--table", help="one db.table")
    tables_group.add_argument("--tables", nargs="+", help="patterns of db.table")
    tables_group.add_argument(
        "--routes", help="TOML: [route] tables, url_variable, mentions"
    )
    parser.add_argument("--output", required=True, help="folder for the delivery table")
    parser.add_argument("--mentions", nargs="*", default=DEFAULT_MENTIONS)
    parser.add_argument(
        "--timeout", type=float, default=Webhook.timeout, help="seconds per post"
    )
    parser.add_argument(
        "--concurrency", type=int, default=1, help="posts in flight per task"
    )
    parser.add_argument(
        "--dry-run", action="store_true", help="record alerts without posting"
    )


def _load_config_sections(path: str) -> dict[str, dict]:
    return tomllib.loads(Path(path).read_text("utf-8"))


def _build_log_source(
    spark: SparkSession,
    args: Namespace,
    schema: StructType | str,
    convert_envelopes: Callable[[DataFrame], DataFrame],
) -> Log:
    """Build a log source from Parquet files in the job's schema, or envelopes converted to it."""
    if args.envelopes:
        return arguments.lines(spark, args).reshaped(convert_envelopes)
    return FolderLog(spark, args.log, schema, max_batch_bytes=args.max_batch_bytes)


def _build_capture_source(
    spark: SparkSession, args: Namespace
) -> tuple[CaptureSource, list[str]]:
    keys = arguments.build_table_keys(args)
    load_table = partial(load, spark, args.source)
    if args.live:
        url = arguments.get_secret("CHANGEFLOW_JDBC_URL")
        jdbc_tables = {
            name: JdbcTable(spark, url, name, keys.of(name)) for name in args.live
        }
        types_by_table = {
            name: table.sql_types() for name, table in jdbc_tables.items()
        }
    else:
        types_by_table = collect_declared_types(load_table("source_columns"))
    for name, sql_types in arguments.column_types(args).items():
        types_by_table.setdefault(name, {}).update(sql_types)
    columns_df = columns_to_df(spark, types_by_table)
    log = _build_log_source(
        spark,
        args,
        RECORD_SCHEMA,
        partial(as_change_records, columns=columns_df, keys=keys),
    )
    if args.live:
        return (
            replace(CaptureSource.live(jdbc_tables, log), columns=columns_df),
            args.live,
        )
    tables_df = filter_captured_tables(
        load_table("source_tables"), args.databases, args.tables
    )
    return CaptureSource.stored(
        tables_df, columns_df, load_table("snapshot_rows"), log
    ), collect_table_names(tables_df)
