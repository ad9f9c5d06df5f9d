"""Route a topic of flat envelopes to warehouse tables, appending facts and upserting dimensions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, when

from changeflow.functions.json_values import field_path, text_at
from changeflow.plans.frames import as_schema, cached, make_unique_name
from changeflow.sources.catalog import is_table
from changeflow.sources.envelope_lines import changed_image, changed_row_id
from changeflow.sources.flat_messages import with_flat_fields
from changeflow.sources.logs import Log
from changeflow.storage.tables import BatchFolder, KeyedTable
from changeflow.streaming.runner import JobOptions, Stream, run_streams

# Metadata columns that precede the data columns in every target table.
ORIGIN_SCHEMA = "msg_id BIGINT, db_name STRING, op STRING, row_id BIGINT"


@dataclass(frozen=True)
class SplitRule:
    """A rule that loads ``columns`` from ``tables`` (``db.table``) into ``target`` as strings.

    With ``upsert``, the target stores the latest message per row; otherwise it is append-only.
    """

    target: str
    tables: Sequence[str]
    columns: Sequence[str]
    upsert: bool = False

    def matches(self) -> Column:
        return reduce(or_, map(is_table, self.tables), lit(False))


class TargetTable:
    """A rule's output table. ``columns`` lists the rule's columns, renamed to avoid collisions."""

    def __init__(self, spark: SparkSession, output: str, rule: SplitRule):
        self.rule = rule
        self._origin = as_schema(ORIGIN_SCHEMA).names
        self.columns: list[str] = []
        for name in rule.columns:
            self.columns.append(
                make_unique_name(name, [*self._origin, "batch", *self.columns])
            )
        schema = ORIGIN_SCHEMA + "".join(f", `{name}` STRING" for name in self.columns)
        path = f"{output}/{quote(rule.target, safe='')}"
        if rule.upsert:
            self._stored = KeyedTable(spark, path, schema, ["row_id"], ["msg_id"])
        else:
            self._stored = BatchFolder(spark, path, schema)

    def load(self, valid_df: DataFrame, batch: int) -> None:
        string_columns = [
            text_at("image", field_path(field)).alias(name)
            for field, name in zip(self.rule.columns, self.columns, strict=True)
        ]
        write = self._stored.upsert if self.rule.upsert else self._stored.append
        write(
            valid_df.filter(self.rule.matches()).select(*self._origin, *string_columns),
            batch,
        )

    def read(self) -> DataFrame:
        """Read the table, excluding the tombstones that dimensions retain to reject older messages."""
        rows = self._stored.read()
        return rows.filter("op <> 'd'") if self.rule.upsert else rows.drop("batch")


def split_topic(
    messages: Log, rules: Sequence[SplitRule], output: str, options: JobOptions
) -> list[TargetTable]:
    """Load one table per rule from messages with ``msg_id`` and ``payload``, parsing each once.

    Messages that are invalid or match no rule are quarantined with a rejection reason.
    """
    if len({rule.target for rule in rules}) < len(rules):
        raise ValueError("each rule needs a target of its own")
    targets = [TargetTable(messages.spark, output, rule) for rule in rules]
    quarantine = options.quarantine_folder(messages.spark)
    reason = (
        when(isnull("db_name") | isnull("table_name"), "no_table")
        .when(isnull("op") | ~col("op").isin("c", "u", "d", "read"), "bad_op")
        .when(isnull("row_id"), "no_id")
        .when(~reduce(or_, [rule.matches() for rule in rules], lit(False)), "no_rule")
    )

    def load_batch(batch_df: DataFrame, batch: int) -> None:
        parsed_df = with_flat_fields(batch_df).withColumns(
            {"image": changed_image(), "row_id": changed_row_id()}
        )
        with cached(
            parsed_df.drop("before", "after").withColumn("reason", reason)
        ) as classified_df:
            rejected_df = classified_df.filter("reason IS NOT NULL")
            valid_df = classified_df.filter("reason IS NULL")
            quarantine.append(rejected_df.select(*batch_df.columns, "reason"), batch)
            for target in targets:
                target.load(valid_df, batch)
            options.echo(lambda _batch: valid_df.drop("payload", "reason"), batch)

    run_streams(options, Stream.of("messages", messages, load_batch))
    return targets
