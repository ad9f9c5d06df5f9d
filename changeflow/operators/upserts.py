"""Upsert topics: each record has a JSON key and a full-row JSON value, or null for a tombstone.

Decoded records have the same format as the output of ``changelog.changes_to_upserts``: the table's
columns plus ``is_tombstone``. ``order_by`` lists the columns that order a key's records, such as
``OFFSET_ORDER``.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    isnull,
    lit,
    min_by,
    negative,
    pmod,
    struct,
    unix_micros,
    when,
)

from changeflow.functions.clock import timedelta_to_micros
from changeflow.functions.json_values import (
    to_json,
    extract_typed_field,
    parse_json_objects,
)
from changeflow.operators.changelog import KeyedSchema
from changeflow.plans.frames import latest_per_key
from changeflow.plans.ordered import lag_value, with_window_measures, sum_before
from changeflow.plans.skew import SkewProfile, salted_join

OFFSET_ORDER = ("msg_offset", "partition_no")


def encode_upserts(upserts: DataFrame, table: KeyedSchema) -> DataFrame:
    """Encode upserts as ``seq``, ``msg_key`` and ``msg_value``; equal keys encode identically."""
    row_json = to_json(struct(*table.as_declared()), keep_nulls=True)
    return upserts.select(
        "seq",
        to_json(struct(*table.as_declared(table.keys))).alias("msg_key"),
        when(~col("is_tombstone"), row_json).alias("msg_value"),
    )


def decode_upserts(records: DataFrame, table: KeyedSchema) -> DataFrame:
    """Add the table's columns, ``is_tombstone`` and ``is_usable`` to topic records.

    Key columns are read only from ``msg_key``. A record is valid if no key column is null and its
    value is null or a JSON object, so a malformed value neither replaces nor deletes a row.
    """
    columns = {
        name: extract_typed_field("_key" if name in table.keys else "_value", field)
        for name, field in zip(table.schema.names, table.declared, strict=True)
    }
    has_key = " AND ".join(f"`{key}` IS NOT NULL" for key in table.keys)
    parsed = parse_json_objects(
        records, _key="msg_key", _value="msg_value"
    ).withColumns(columns)
    return parsed.selectExpr(
        "* EXCEPT (_key, _value)",
        "msg_value IS NULL AS is_tombstone",
        f"{has_key} AND (msg_value IS NULL OR _value IS NOT NULL) AS is_usable",
    )


def get_valid_upserts(records: DataFrame, table: KeyedSchema) -> DataFrame:
    return decode_upserts(records, table).filter("is_usable").drop("is_usable")


def get_invalid_upserts(records: DataFrame, table: KeyedSchema) -> DataFrame:
    return (
        decode_upserts(records, table).filter("NOT is_usable").select(*records.columns)
    )


def split_stale_upserts(
    upserts: DataFrame,
    last_applied: DataFrame,
    table: KeyedSchema,
    order_by: Sequence[str],
    skew: SkewProfile | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split upserts into those newer than their key's ``last_applied`` position and stale ones.

    Stale upserts include their position, the ``row`` they would have written, and a ``reason``.
    """
    position = struct(*order_by)
    last_position = col("_reached")
    applied_positions = last_applied.select(*table.keys, position.alias("_reached"))
    joined = salted_join(
        upserts, applied_positions, table.keys, order_by[0], "left", skew
    )
    reason = (
        when(position == last_position, "repeated")
        .otherwise("after_newer_change")
        .alias("reason")
    )
    row = struct(*table.as_declared()).alias("row")
    return (
        joined.filter(isnull(last_position) | (position > last_position)).drop(
            "_reached"
        ),
        joined.filter(position <= last_position).select(
            *order_by, row, "is_tombstone", reason
        ),
    )


def partition_for_key(key: Column | str, n_partitions: int) -> Column:
    return pmod(F.hash(key), lit(n_partitions))


def assign_offsets(records: DataFrame, n_partitions: int) -> DataFrame:
    """Assign ``partition_no`` by key hash, and ``msg_offset`` by ``seq`` within each partition."""
    partitioned = records.withColumns(
        {"partition_no": partition_for_key("msg_key", n_partitions), "_one": lit(1)}
    )
    with_offsets = with_window_measures(
        partitioned,
        ["partition_no"],
        ["seq", "msg_key"],
        drop_copies=True,
        msg_offset=sum_before("_one"),
    )
    return with_offsets.drop("_one")


def upsert_materialize(
    upserts: DataFrame, keys: Sequence[str], order_by: Sequence[str] = OFFSET_ORDER
) -> DataFrame:
    """Return the current table state: the latest record per key, unless it is a tombstone."""
    return (
        latest_per_key(upserts, keys, order_by)
        .filter("NOT is_tombstone")
        .drop("is_tombstone")
    )


def upserts_to_changelog(
    upserts: DataFrame, table: KeyedSchema, order_by: Sequence[str] = OFFSET_ORDER
) -> DataFrame:
    """Convert upserts to a changelog, reconstructing the before images that the topic omits.

    A value emits ``+I`` for an absent key, or else ``-U`` with the previous row and ``+U``. A
    tombstone emits ``-D`` with the previous row, or nothing for an absent key. ``upserts`` is read
    more than once, so save or cache it if it has just been decoded.
    """
    state = struct(when(~col("is_tombstone"), struct(*table.schema.names)).alias("row"))
    with_state = upserts.withColumn("_new", state).drop("is_tombstone", *table.values)
    with_previous = with_window_measures(
        with_state, table.keys, order_by, _old=lag_value("_new")
    ).drop(*table.keys)
    changelog = with_previous.selectExpr(
        "* EXCEPT (_old, _new)",
        """stack(2,
             if(_new.row IS NULL, '-D', '-U'), _old.row,
             if(_old.row IS NULL, '+I', '+U'), _new.row
           ) AS (row_kind, _row)""",
    )
    return changelog.filter("_row IS NOT NULL").selectExpr("* EXCEPT (_row)", "_row.*")


def compact_topic(
    records: DataFrame, table: KeyedSchema, tombstone_retention: timedelta
) -> DataFrame:
    """Return the latest valid record per key, with the key columns added.

    A tombstone is kept only if it was sent within ``tombstone_retention`` of the topic's latest
    record, which gives slow consumers time to see the delete.
    """
    upserts = get_valid_upserts(records, table).drop(*table.values)
    max_sent_micros = records.agg(F.max(unix_micros("sent_at"))).scalar()
    within_retention = unix_micros("sent_at") >= max_sent_micros - timedelta_to_micros(
        tombstone_retention
    )
    latest = latest_per_key(upserts, table.keys, OFFSET_ORDER)
    return latest.filter(~col("is_tombstone") | within_retention).drop("is_tombstone")


def compute_partition_stats(records: DataFrame, table: KeyedSchema) -> DataFrame:
    """Report each partition's live keys, tombstones, invalid records and most frequent key."""
    key_stats = (
        decode_upserts(records, table)
        .groupBy("partition_no", "is_usable", *table.keys)
        .agg(
            expr("count(*) AS _records"),
            expr("zeroifnull(sum(octet_length(msg_value))) AS _bytes"),
            expr("count_if(is_usable AND is_tombstone) AS _tombstones"),
            expr("NOT max_by(is_tombstone, msg_offset) AS _live"),
        )
    )
    sort_key = struct(negative("_records"), *table.keys)
    return key_stats.groupBy("partition_no").agg(
        expr("sum(_records) AS n_records"),
        expr("sum(if(is_usable, 0, _records)) AS n_unusable"),
        expr("sum(_bytes) AS value_bytes"),
        expr("sum(_tombstones) AS n_tombstones"),
        expr("count_if(is_usable) AS n_keys"),
        expr("count_if(is_usable AND _live) AS n_live_keys"),
        min_by(struct(*table.keys), when(col("is_usable"), sort_key)).alias("top_key"),
        expr("max(if(is_usable, _records, 0)) AS top_records"),
    )
