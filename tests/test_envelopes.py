import json
from changeflow.operators.filters import (
    Subscription,
    filter_captured_tables,
    fan_out_to_subscriptions,
)
from changeflow.operators.validation import validate_records
from changeflow.queries import capture, upserts
from changeflow.queries.expected import build_expected_sql
from changeflow.sources.change_records import normalize_op, with_table_from_topic
from changeflow.sources.envelope_lines import parse_lines
from changeflow.sources.flat_messages import parse_flat_messages
from tests.helpers import (
    START,
    assert_rows_equal,
    make_catalog,
    changes,
    declared,
    make_df,
    make_envelope_line,
    parse_json_lossless,
    make_change_record,
    drop_null_fields,
)


def test_database_and_table_are_parsed_from_second_and_third_topic_segments(spark):
    table_by_topic = {
        "srv.shop.carts": ("shop", "carts"),
        ".Shop. carts.retry": ("Shop", " carts"),
    }
    table_by_topic |= dict.fromkeys(
        ["", "srv", "srv.shop", "srv.shop.", "srv..carts"], (None, None)
    )
    topics_df = make_df(spark, "topic STRING", [(topic,) for topic in table_by_topic])
    assert_rows_equal(
        with_table_from_topic(topics_df),
        [(topic, *table) for topic, table in table_by_topic.items()],
    )


def test_normalize_op_maps_known_ops_and_lowercases_others(spark):
    expected = [
        ("CREATE", "c", "create"),
        ("Insert", "c", "create"),
        ("update", "u", "update"),
        ("DELETE", "d", "delete"),
        ("READ", "read", "other"),
        ("D", "d", "other"),
        (" delete", " delete", "other"),
        (None, None, "other"),
    ]
    assert_rows_equal(
        normalize_op(make_df(spark, "op_name STRING", [row[:1] for row in expected])),
        expected,
    )


def test_validate_records_reports_first_failed_check(spark):
    record_by_status = {
        "bad_topic": make_change_record(1, row_id=None, table="shop"),
        "unknown_table": make_change_record(2, row_id=None, table="Shop.items"),
        "no_key": make_change_record(3, row_id=None, op=None),
        "bad_op": make_change_record(4, op="DDL"),
        "bad_image": make_change_record(5, before='{"id":', after={}),
        "ok": make_change_record(6, op="DELETE", before={}, after="ignored", ts=None),
    }
    records_df = make_df(spark, "change_records", record_by_status.values())
    statuses_df = validate_records(
        records_df, make_catalog(spark, {"shop.items": 0})
    ).select("status", "seq")
    assert_rows_equal(
        statuses_df, [(status, row[0]) for status, row in record_by_status.items()]
    )


def test_patterns_require_case_sensitive_full_match(spark):
    names = [
        ("shop", "a"),
        ("shop", "ab"),
        ("shop2", "a"),
        ("Shop", "a"),
        ("shop\n", "a"),
    ]
    tables_df = make_df(spark, "db_name STRING, table_name STRING", names)
    assert_rows_equal(filter_captured_tables(tables_df, ["shop"]), names[:2])
    assert_rows_equal(
        filter_captured_tables(tables_df, ["x|shop.?"], [".*[.]a"]),
        [names[0], names[2]],
    )
    overlapping_subscriptions = {
        "one": Subscription(["shop2", "shop\\d"]),
        "other": Subscription([".*2"]),
    }
    assert_rows_equal(
        fan_out_to_subscriptions(tables_df, overlapping_subscriptions),
        [("shop2", "a", "one"), ("shop2", "a", "other")],
    )


def test_parse_lines_reports_first_rejection_reason(spark):
    # Synthetic payloads; all but the last are intentionally malformed.
    expected = [
        (None, "empty"),
        ("  ", "empty"),
        ("\t", "not_object"),
        ("null", "not_object"),
        (make_envelope_line(0, 1, after={})[2][:-1], "not_object"),
        (make_envelope_line(0, 1, op="C", after={})[2], "bad_op"),
        (make_envelope_line(0, "1", after={})[2], "bad_source"),
        (make_envelope_line(0, 1, after={}, file=7)[2], "bad_source"),
        (make_envelope_line(0, 1, op="d", after={})[2], "no_image"),
        (make_envelope_line(0, 1, after=[1])[2], "no_image"),
        (make_envelope_line(0, 1, after={})[2], None),
    ]
    lines_df = make_df(spark, "payload STRING", [row[:1] for row in expected])
    assert_rows_equal(parse_lines(lines_df).select("payload", "reason"), expected)


def test_messages_without_top_level_table_string_are_skipped(spark):
    payloads = [
        '{"after":{"table":"inner"}}',
        '{"table":1}',
        None,
        '{"table":"", "ts":"1"}',
    ]
    messages_df = make_df(
        spark, "flat_messages", [(1, START, payload) for payload in payloads]
    )
    assert_rows_equal(
        parse_flat_messages(messages_df).select("table_name", "ts"), [("", None)]
    )


def load_recorded_payloads(sql):
    rows = sql("SELECT line_id, payload FROM envelope_lines")
    return {row["line_id"]: parse_json_lossless(row["payload"]) for row in rows}


def test_captured_envelopes_match_source_images_with_formatted_temporals(
    result_of, sql
):
    expected_images = {
        (row["seq"], side): parse_json_lossless(row[f"{side}_image"])
        for row in sql("SELECT seq, before_image, after_image FROM change_records")
        for side in ("before", "after")
    }
    for field in sql(build_expected_sql("normalize_image_temporals")):
        expected_images[field["seq"], field["side"]][field["column_name"]] = field[
            "value_text"
        ]
    batch_rows = result_of(capture.flat_envelope)
    assert len(batch_rows) == sum(
        row["n_written"] for row in sql(build_expected_sql("checkpoint_resume"))
    )
    for row in batch_rows + [
        row for row in result_of(capture.capture_job) if row["op"] != "read"
    ]:
        envelope = parse_json_lossless(row["envelope"])
        for side in ("before", "after"):
            assert envelope[side] == drop_null_fields(expected_images[row["seq"], side])


def test_upsert_topic_writes_each_key_to_one_partition_in_order(result_of):
    routing_by_user = {}
    next_offsets = dict.fromkeys(range(8), 0)
    for row in sorted(
        result_of(upserts.upsert_topic_write),
        key=lambda row: (row["seq"], row["msg_offset"]),
    ):
        key_and_partition = (row["msg_key"], row["partition_no"])
        assert (
            routing_by_user.setdefault(row["user_id"], key_and_partition)
            == key_and_partition
        )
        assert row["msg_offset"] == next_offsets[row["partition_no"]]
        next_offsets[row["partition_no"]] += 1
        expected_value = {"user_id": row["user_id"], "user_name": row["user_name"]}
        assert parse_json_lossless(row["msg_value"]) == (
            None if row["is_tombstone"] else expected_value
        )
