import json
import subprocess
import sys
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from changeflow.cli import main
from changeflow.operators.mirror import drop_tombstones
from changeflow.storage.tables import KeyedTable
from tests.helpers import (
    Inbox,
    assert_rows_equal,
    make_catalog,
    declared,
    make_df,
    make_envelope_line,
    make_member_change,
    make_change_record,
    snapshot,
)


def run(tmp_path, command, log_path, *extra_args):
    path_args = ["--checkpoint", tmp_path / "checkpoint", "--output", tmp_path / "out"]
    main([command, *map(str, ["--log", log_path, "--drain", *path_args, *extra_args])])


@pytest.fixture
def records(spark, tmp_path):
    tables = {
        "source_tables": make_catalog(spark, {"shop.items": 0, "shop.carts": 0}),
        "source_columns": declared(spark, seen="TIMESTAMP"),
        "snapshot_rows": snapshot(spark, ("shop.carts", 1, {})),
    }
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    inbox = Inbox(spark, tmp_path, "change_records")
    inbox.deliver(make_change_record(1, after={"seen": 0}))
    return inbox.log.path


def test_capture(spark, tmp_path, records):
    run(
        tmp_path,
        "capture",
        records,
        "--source",
        tmp_path,
        "--tables",
        ".*items",
        "--zone",
        "Asia/Tokyo",
    )
    (row,) = spark.read.parquet(str(tmp_path / "out")).collect()
    assert json.loads(row.envelope)["after"] == {"seen": "1970-01-01 09:00:00"}


def test_mirror(spark, tmp_path, records):
    run(tmp_path, "mirror", records, "--source", tmp_path, "--max-batch-bytes", 10**6)
    mirror_df = drop_tombstones(KeyedTable.open(spark, str(tmp_path / "out")).read())
    assert_rows_equal(
        mirror_df.select("table_name", "last_seq"), [("carts", 0), ("items", 1)]
    )


def test_replicate(spark, tmp_path, printed):
    make_df(spark, "members", [(1, "old")]).write.parquet(str(tmp_path / "members"))
    inbox = Inbox(spark, tmp_path, "member_changes")
    inbox.deliver(make_member_change(6, "u", (1, None), (1, "new")))
    source_args = [
        "--snapshot",
        tmp_path / "members",
        5,
        "--source-schema",
        "id BIGINT, name STRING",
    ]
    target_args = [
        "--target-schema",
        "k BIGINT, v STRING",
        "--key",
        "k",
        "--topic",
        tmp_path / "topic",
    ]
    mode_args = ["--table", "shop.users", "--running-result", "--console"]
    run(tmp_path, "replicate", inbox.log.path, *source_args, *target_args, *mode_args)
    result_df = spark.read.parquet(str(tmp_path / "out")).select("row_kind", "k", "v")
    assert_rows_equal(result_df, [("+I", 1, "old"), ("-U", 1, "old"), ("+U", 1, "new")])
    assert sorted(json.loads(text)["row_kind"] for text in printed()) == [
        "+I",
        "+U",
        "-U",
    ]


def test_alert_processes_new_text_files(spark, tmp_path):
    log_dir = tmp_path / "log"
    log_dir.mkdir()
    for position in (1, 2):
        (log_dir / f"{position}.txt").write_text(
            make_envelope_line(0, position, after={"id": position})[2] + "\n"
        )
        run(
            tmp_path,
            "alert",
            log_dir,
            "--table",
            "shop.users",
            "--dry-run",
            "--mentions",
        )
    (row,) = spark.read.parquet(str(tmp_path / "out")).collect()
    assert json.loads(row.body)["text"] == {"content": '{"id":2}', "mentioned_list": []}


def test_alert_requires_webhook_url_env_var(spark, tmp_path, monkeypatch):
    monkeypatch.delenv("CHANGEFLOW_WEBHOOK_URL", raising=False)
    with pytest.raises(SystemExit, match="CHANGEFLOW_WEBHOOK_URL"):
        run(tmp_path, "alert", tmp_path, "--table", "shop.users")


def test_query(spark, data_dir, capsys):
    main(["query", "table_change_totals", data_dir])
    assert "n_messages" in capsys.readouterr().out


@pytest.fixture
def text_log(spark, tmp_path):
    """Yield a text log directory, with Spark set to split files into partitions of a few lines."""
    (tmp_path / "log").mkdir()
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    yield tmp_path / "log"
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def write_duplicate_and_malformed_lines(log_dir):
    """Write 60 changes, then a duplicate at each position, then two intentionally malformed lines."""
    change_lines = [
        make_envelope_line(0, n, after={"id": n, "v": v})[2]
        for v in ("first", "resend")
        for n in range(60)
    ]
    malformed_lines = [
        make_envelope_line(0, 1, "x", file="")[2],
        make_envelope_line(0, 2, after={"id": 99}, file="")[2],
    ]
    (log_dir / "changes.txt").write_text("\n".join(change_lines + malformed_lines))


def test_alert_keeps_first_line_per_position_across_file_splits(
    spark, tmp_path, text_log
):
    alert_args = ["--tables", "shop[.].*", "--dry-run", "--concurrency", 2]
    (text_log / "history.txt").write_text(
        make_envelope_line(0, 0, after={}, file="log.0")[2]
    )
    run(tmp_path, "alert", text_log, *alert_args)
    write_duplicate_and_malformed_lines(text_log)
    run(tmp_path, "alert", text_log, *alert_args)
    alerts = spark.read.parquet(str(tmp_path / "out")).orderBy("line_id").collect()
    assert [row.line_id - alerts[0].line_id for row in alerts] == [
        row.log_pos for row in alerts
    ]
    assert len(alerts) == 60 and all("first" in row.body for row in alerts)


def test_envelope_capture_quarantines_malformed_lines_and_continues(
    spark, tmp_path, records, text_log
):
    write_duplicate_and_malformed_lines(text_log)
    make_catalog(spark, {"shop.users": 0}).write.parquet(
        f"{tmp_path}/source_tables.parquet", "append"
    )
    run(
        tmp_path,
        "capture",
        text_log,
        "--source",
        tmp_path,
        "--tables",
        ".*users",
        "--envelopes",
    )
    output_rows = spark.read.parquet(str(tmp_path / "out")).collect()
    assert len(output_rows) == 60 and all(
        "first" in row.envelope for row in output_rows
    )
    quarantined_df = spark.read.parquet(f"{tmp_path}/checkpoint/quarantine")
    assert_rows_equal(quarantined_df.select("topic"), [("bad_op",), ("bad_position",)])


def test_envelope_replication_quarantines_malformed_lines_and_continues(
    spark, tmp_path, text_log
):
    write_duplicate_and_malformed_lines(text_log)
    make_df(spark, "id INT, v STRING", [(-1, "first")]).write.parquet(
        str(tmp_path / "users")
    )
    source_args = [
        "--snapshot",
        tmp_path / "users",
        0,
        "--source-schema",
        "id INT, v STRING",
    ]
    target_args = [
        "--target-schema",
        "seq INT, op STRING",
        "--key",
        "seq",
        "--topic",
        tmp_path / "topic",
    ]
    run(
        tmp_path,
        "replicate",
        text_log,
        *source_args,
        *target_args,
        "--table",
        "shop.users",
        "--envelopes",
    )
    replica_df = KeyedTable.open(spark, str(tmp_path / "out")).read()
    assert_rows_equal(
        replica_df.select("seq_", "op_"), [(n, "first") for n in range(-1, 60)]
    )
    quarantined_df = spark.read.parquet(f"{tmp_path}/checkpoint/quarantine-log")
    assert_rows_equal(quarantined_df.select("reason"), [("bad_op",), ("bad_position",)])


def test_kafka_options_are_passed_to_writer(tmp_path, text_log, monkeypatch):
    captured_options = {}
    original_options = DataFrameWriter.options
    monkeypatch.setattr(
        DataFrameWriter,
        "options",
        lambda writer, **kwargs: captured_options.update(kwargs)
        or original_options(writer, **kwargs),
    )
    monkeypatch.setattr(DataFrameWriter, "save", lambda writer: None)
    (text_log / "one.txt").write_text(make_envelope_line(0, 1, after={})[2])
    (tmp_path / "client.properties").write_text("# Security\nsecurity.protocol = SSL\n")
    kafka_args = [
        "--kafka",
        "acks=all",
        "--kafka-config",
        tmp_path / "client.properties",
    ]
    run(
        tmp_path,
        "capture-databases",
        text_log,
        "--topic",
        "kafka://b.invalid:1/flat",
        *kafka_args,
    )
    expected = {
        "acks": "all",
        "security.protocol": "SSL",
        "max.request.size": "10485760",
    }
    assert {name: captured_options[f"kafka.{name}"] for name in expected} == expected
    assert (captured_options["topic"], captured_options["kafka.bootstrap.servers"]) == (
        "flat",
        "b.invalid:1",
    )


def test_split_overdue_and_erase(spark, tmp_path, text_log):
    flat_message = json.dumps(
        {"database": "a", "table": "b", "op": "c", "after": {"id": 1, "x": 2}}
    )
    (text_log / "one.txt").write_text(
        f"{flat_message}\n{make_envelope_line(0, 1, 'd', before={'id': 1, 'x': 2})[2]}"
    )
    (tmp_path / "rules.toml").write_text('[facts]\ntables = ["a.b"]\ncolumns = ["x"]')
    run(tmp_path, "split", text_log, "--rules", tmp_path / "rules.toml")
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/out/facts").select("row_id", "x"), [(1, "2")]
    )
    run(
        tmp_path / "due",
        "overdue",
        text_log,
        "--table",
        "shop.users",
        "--state",
        "x=2",
        "--wait",
        1,
    )
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/due/out/outbox"), [])
    path_args = [
        f"--{name}={tmp_path}/erased-{name}" for name in ("output", "quarantine")
    ]
    main(["erase", f"--log={text_log}", "--table=shop.users", *path_args])
    (erased_row,) = spark.read.parquet(f"{tmp_path}/erased-output").collect()
    assert json.loads(erased_row.payload)["before"] == {"id": 1}


def test_console_prints_one_json_line_per_envelope_for_large_batch(tmp_path, text_log):
    for file_index in range(4):
        lines = [
            make_envelope_line(0, n, after={"id": n, "note": "é" * n})[2]
            for n in range(file_index, 3_000, 4)
        ]
        (text_log / f"{file_index}.txt").write_text("\n".join(lines))
    path_args = [
        f"--{name}={tmp_path / name}"
        for name in ("log", "checkpoint", "topic", "output")
    ]
    command = [
        sys.executable,
        "-m",
        "changeflow",
        "capture-databases",
        "--drain",
        "--console",
    ]
    result = subprocess.run(
        [*command, *path_args],
        cwd=Path(__file__).parents[1],
        capture_output=True,
        timeout=300,
    )
    printed_envelopes = [
        json.loads(text) for text in result.stderr.splitlines() if b'"database"' in text
    ]
    assert sorted(envelope["after"]["id"] for envelope in printed_envelopes) == [
        *range(3_000)
    ]
