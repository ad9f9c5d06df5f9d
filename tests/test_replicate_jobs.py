import json
from dataclasses import replace

import pytest
from changeflow.jobs.topic_readers import build_changelog_reader, build_table_reader
from changeflow.operators.changelog import KeyedSchema
from changeflow.queries.inputs import users_schema
from changeflow.sinks.topics import FolderTopic, from_kafka_records, to_kafka_records
from changeflow.sources.databases import KeyedSource
from changeflow.streaming.runner import run_streams
from tests.helpers import (
    Inbox,
    as_dicts,
    assert_rows_equal,
    crash_after_each_write,
    make_df,
    upsert,
)


@pytest.fixture
def inbox(spark, tmp_path):
    return Inbox(spark, tmp_path, "member_changes")


@pytest.fixture
def source(spark, inbox):
    return KeyedSource.stored(
        make_df(spark, "members", [(1, "one"), (2, None)]), 10, inbox.log
    )


@pytest.fixture
def topic(spark, tmp_path):
    return FolderTopic(spark, str(tmp_path / "topic"))


def test_stale_record_does_not_overwrite_tombstone(spark, tmp_path, options):
    upsert_inbox = Inbox(spark, tmp_path, "upsert_records")
    for batch in (
        [upsert(5, 1, None)],
        [upsert(3, 1, {"user_name": "stale"}), upsert(6, 1, "")],
    ):
        upsert_inbox.deliver(*batch)
        reader = build_table_reader(
            upsert_inbox.log, users_schema(), str(tmp_path / "out"), options
        )
        run_streams(options, reader.stream)
    assert_rows_equal(reader.output.read().drop("proc_time"), [(1, None, 5, 0, True)])
    assert_rows_equal(
        options.quarantine_folder(spark).read().select("msg_offset"), [(6,)]
    )


def test_streaming_changelog_retains_state_and_quarantines_stale_records(
    spark, tmp_path, options, monkeypatch
):
    options = crash_after_each_write(monkeypatch, options)
    upsert_inbox = Inbox(spark, tmp_path, "upsert_records")
    insert_record = upsert(5, 1, {"user_name": "held"})
    for batch in (
        [insert_record],
        [upsert(4, 1, None), insert_record, upsert(6, 1, {}), upsert(7, 1, None)],
    ):
        upsert_inbox.deliver(*batch)
        reader = build_changelog_reader(
            upsert_inbox.log, users_schema(), str(tmp_path / "out"), options
        )
        run_streams(options, reader.stream)
    assert_rows_equal(
        reader.output.read().select("msg_offset", "row_kind", "user_name"),
        [(5, "+I", "held"), (6, "-U", "held"), (6, "+U", None), (7, "-D", None)],
    )
    stale_df = (
        options.quarantine_folder(spark, "stale").read().select("msg_offset", "reason")
    )
    assert_rows_equal(stale_df, [(4, "after_newer_change"), (5, "repeated")])


def test_kafka_round_trip_preserves_per_key_order_and_log_position(spark):
    rows = [(3, "a", None), (1, "a", json.dumps("é")), (2, "a", "{}")]
    produced_df = to_kafka_records(
        make_df(spark, "seq BIGINT, msg_key STRING, msg_value STRING", rows), keyed=True
    )
    consumed_df = produced_df.selectExpr(
        "binary(key) AS key",
        "binary(value) AS value",
        "if(value = '{}', NULL, headers) AS headers",
        "0 AS partition",
        "77L AS offset",
        "now() AS timestamp",
    )
    records = [
        list(row.values())[:3] for row in as_dicts(from_kafka_records(consumed_df))
    ]
    assert records == [[1, "a", json.dumps("é")], [77, "a", "{}"], [3, "a", None]]
