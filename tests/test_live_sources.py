"""Tests for JDBC snapshots and change logs in the CDC connector envelope format."""

import json
import uuid
from contextlib import closing
from dataclasses import replace
from decimal import Decimal

import pytest
from pyspark.sql.functions import spark_partition_id

from changeflow.cli import main
from changeflow.operators.mirror import drop_tombstones
from changeflow.sources.envelope_adapters import as_keyed_log
from changeflow.sources.jdbc import JdbcTable
from changeflow.storage.tables import KeyedTable
from tests.helpers import (
    as_dicts,
    assert_rows_equal,
    changes,
    declared,
    make_df,
    make_envelope_line,
)


@pytest.fixture
def database(spark, tmp_path):
    """Return the JDBC URL of an embedded in-memory Derby database, which needs no server."""
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    return f"jdbc:derby:memory:test{uuid.uuid4().hex};create=true"


def test_jdbc_partitions_are_balanced_with_sparse_ids(spark, database):
    ids = [(n,) for n in [*range(390), *range(3_000_000_000, 3_000_000_010)]]
    make_df(spark, "ID BIGINT", ids).coalesce(1).write.jdbc(database, "members")
    df = JdbcTable(spark, database, "members", "id", chunks=4).read()
    assert_rows_equal(df, ids)
    partition_sizes = [
        row["count"] for row in as_dicts(df.groupBy(spark_partition_id()).count())
    ]
    assert len(partition_sizes) == 4
    assert max(partition_sizes) <= 110


def test_live_capture_serializes_snapshot_and_log_rows_consistently(
    spark, database, tmp_path, monkeypatch
):
    with closing(
        spark._jvm.java.sql.DriverManager.getConnection(database)
    ) as connection:
        for statement in (
            "CREATE TABLE shop.users (id INT, born DATE, wakes TIME, seen TIMESTAMP, nick CLOB)",
            "INSERT INTO shop.users "
            "VALUES (1, '1970-01-02', '00:00:02', '1970-01-01 00:00:00.5', NULL)",
        ):
            connection.createStatement().execute(statement)
    monkeypatch.setenv("CHANGEFLOW_JDBC_URL", database)
    paths = {
        name: tmp_path / name for name in ("log", "output", "checkpoint", "quarantine")
    }
    paths["log"].mkdir()
    image = {"ID": 1, "BORN": 1, "WAKES": 2_000_000, "SEEN": 500_000, "NICK": None}
    update_line = make_envelope_line(0, 9, "u", after=image)[2]
    for batch_id, lines in enumerate(
        [
            [make_envelope_line(0, 5, after=image)[2]],
            [update_line, update_line, "noise"],
        ]
    ):
        (paths["log"] / f"{batch_id}.txt").write_text("\n".join(lines))
        path_args = [f"--{name}={path}" for name, path in paths.items()]
        main(
            [
                "capture",
                "--live",
                "shop.users",
                "--key",
                "ID",
                "--envelopes",
                "--drain",
                *path_args,
            ]
        )
    output_rows = spark.read.parquet(str(paths["output"])).orderBy("seq").collect()
    expected_image = {
        "ID": 1,
        "BORN": "1970-01-02",
        "WAKES": "00:00:02",
        "SEEN": "1970-01-01 00:00:00.5",
    }
    envelopes = [json.loads(row.envelope) for row in output_rows]
    assert [(envelope["op"], envelope["after"]) for envelope in envelopes] == [
        ("read", expected_image),
        ("u", expected_image),
    ]
    quarantined_df = spark.read.parquet(str(paths["quarantine"]))
    assert_rows_equal(
        quarantined_df.select("topic", "after_image"), [("not_object", "noise")]
    )


def test_envelopes_convert_to_keyed_log_in_position_order(spark):
    lines = [
        make_envelope_line(1, 4, "d", before={"id": 3}, file="log.10"),
        make_envelope_line(2, 2**32, "u", {"id": 1}, {"id": 3}, file="log.9", row=1),
        make_envelope_line(3, 2**32, "r", after={"id": 1}, file="log.9"),
        make_envelope_line(4, 5, after={"id": 1}, table="other.table"),
    ]
    log_df = as_keyed_log(
        make_df(spark, "envelope_lines", lines), "shop.users", "id INT"
    ).orderBy("seq")
    changes = [(row.op, row.before_id, row.after_id) for row in log_df.collect()]
    assert changes == [("c", None, 1), ("u", 1, 3), ("d", 3, None)]


def test_mirror_supports_string_and_composite_keys_and_preserves_decimal_precision(
    spark, database, tmp_path, monkeypatch
):
    with closing(
        spark._jvm.java.sql.DriverManager.getConnection(database)
    ) as connection:
        for statement in (
            "CREATE TABLE shop.users (mail VARCHAR(20), fee DECIMAL(20, 10))",
            "INSERT INTO shop.users VALUES ('a@x', 1), ('o''hara@x', 0.0123456789), ('Z', 2)",
            "CREATE TABLE shop.lines (cart INT, item INT, n INT)",
            "INSERT INTO shop.lines VALUES (1, 1, 5), (1, 2, 6)",
        ):
            connection.createStatement().execute(statement)
    monkeypatch.setenv("CHANGEFLOW_JDBC_URL", database)
    (tmp_path / "log").mkdir()
    change_lines = [
        make_envelope_line(0, 1, "d", before={"MAIL": "a@x"}),
        make_envelope_line(
            0, 2, "u", after={"CART": 1, "ITEM": 2, "N": 7}, table="shop.lines"
        ),
    ]
    table_args = [
        "--live",
        "shop.users",
        "shop.lines",
        "--key",
        "MAIL",
        "shop.lines=CART,ITEM",
    ]
    path_args = [
        f"--{name}={tmp_path / name}" for name in ("log", "output", "checkpoint")
    ]
    for batch_id, lines in enumerate([[], change_lines]):
        (tmp_path / "log" / f"{batch_id}.txt").write_text(
            "\n".join(text for *_, text in lines)
        )
        main(["mirror", "--typed", "--envelopes", "--drain", *table_args, *path_args])

    def read_mirror(table_name, *columns):
        mirror_table = KeyedTable.open(
            spark, f"{tmp_path}/output/tables/shop.{table_name}"
        )
        return drop_tombstones(mirror_table.read()).select(*columns)

    assert_rows_equal(
        read_mirror("users", "MAIL", "FEE"),
        [("o'hara@x", Decimal("0.0123456789")), ("Z", 2)],
    )
    assert_rows_equal(read_mirror("lines", "ITEM", "N"), [(1, 5), (2, 7)])
