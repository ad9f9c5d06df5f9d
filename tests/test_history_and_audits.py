"""Edge-case histories the recorded log may not contain. Truncated images are intentional."""

from datetime import UTC, date, timedelta

from changeflow.operators import (
    audits,
    history,
    lineage,
    mirror,
    recovery,
    startup,
    traffic,
)
from changeflow.operators.changelog import to_typed_changes
from changeflow.queries.inputs import members_schema
from changeflow.sources.envelope_lines import parse_lines, get_valid_lines
from tests.helpers import (
    assert_rows_equal,
    time_at,
    make_catalog,
    changes,
    declared,
    to_epoch_seconds,
    make_df,
    make_envelope_line,
    make_member_change,
    make_change_record,
    snapshot,
)

ITEMS, OWNERS = "shop.items", "shop.owners"
OWNER_FOREIGN_KEY = history.ForeignKey(ITEMS, "owner", OWNERS)


def test_scd2_version_numbers_continue_across_deletes(spark):
    changes_df = changes(
        spark,
        *[
            make_change_record(seq, op=op)
            for seq, op in enumerate(["READ", "DELETE", "delete", "DDL"])
        ]
        * 2
    )
    assert_rows_equal(
        history.build_scd2_history(changes_df).select(
            "from_seq", "to_seq", "version_no", "ended_by_delete"
        ),
        [(0, 1, 1, True), (3, None, 2, False)],
    )


def test_daily_row_counts_ignore_late_stale_changes(spark):
    catalog = make_catalog(spark, {ITEMS: 0, OWNERS: 0})
    changes_df = changes(
        spark,
        make_change_record(1, 2, "CREATE", read=time_at(days=-3)),
        make_change_record(5, 1, "DELETE", read=time_at(days=1)),
        make_change_record(4, 1, "UPDATE", read=time_at(days=2)),
        make_change_record(6, 1, "CREATE", read=time_at(days=3)),
    )
    events_df = startup.startup_initial(
        snapshot(spark, (ITEMS, 1, {})), changes_df, catalog
    )
    row_counts_df = mirror.compute_daily_row_counts(
        events_df, catalog, date(2024, 1, 3)
    )
    assert_rows_equal(
        row_counts_df.selectExpr("table_name", "day(size_day)", "n_rows", "growth"),
        [
            ("items", 1, 2, 1),
            ("items", 2, 1, -1),
            ("items", 3, 1, 0),
            *[("owners", day, 0, 0) for day in (1, 2, 3)],
        ],
    )


def test_enrich_as_of_joins_parent_version_at_change_position(spark, workspace):
    catalog = make_catalog(spark, {ITEMS: 0, OWNERS: 10})
    changes_df = changes(
        spark,
        make_change_record(5, after={"owner": 1}),
        make_change_record(11, 1, after={"name": "renamed"}, table=OWNERS),
        make_change_record(12, op="DELETE", before={"owner": 1}),
        make_change_record(13, 1, after='{"name":', table=OWNERS),
        make_change_record(14, after={"owner": 1}),
        make_change_record(15, 1, "DELETE", table=OWNERS),
        make_change_record(16, after={"owner": 1}),
        make_change_record(17, after={"owner": "1"}),
    )
    snapshot_changes_df = startup.get_snapshot_changes(
        snapshot(spark, (OWNERS, 1, {"name": "first"})), catalog
    )
    assert_rows_equal(
        history.enrich_as_of(
            snapshot_changes_df, changes_df, OWNER_FOREIGN_KEY, ["name"], workspace
        ).drop("row_id"),
        [
            (5, 1, (10, "first")),
            (12, 1, (11, "renamed")),
            (14, 1, (13, None)),
            (16, 1, None),
            (17, None, None),
        ],
    )


def test_recovery_falls_back_to_first_valid_image(spark, workspace):
    changes_df = changes(
        spark,
        make_change_record(1, 1, "DELETE", before='{"from":"delete"}'),
        make_change_record(2, 2, after='{"from":"log"}'),
        make_change_record(3, 2, after='{"cut":'),
        make_change_record(
            4, 2, "DELETE", before='{"cut":', after='{"from":"the delete itself"}'
        ),
        make_change_record(5, 3, "DELETE"),
        make_change_record(6, 4, "DELETE"),
        make_change_record(7, 5, "DELETE"),
        make_change_record(8, 5, "READ"),
    )
    snapshot_df = snapshot(
        spark, (ITEMS, 2, {}), (ITEMS, 3, '{"from":"snapshot"}'), (ITEMS, 4, "[]")
    )
    assert_rows_equal(
        recovery.find_recoverable_rows(changes_df, snapshot_df, workspace).select(
            "row_id", "image_source", "row_image"
        ),
        [
            (1, "delete", '{"from":"delete"}'),
            (2, "log", '{"from":"log"}'),
            (3, "snapshot", '{"from":"snapshot"}'),
            (4, "none", None),
        ],
    )


def test_rollback_window_includes_start_and_excludes_end(spark):
    start_ts = to_epoch_seconds(time_at(0))
    end_ts = to_epoch_seconds(time_at(30))
    changes_df = changes(
        spark,
        make_change_record(1, 1, before="first", ts=start_ts),
        make_change_record(2, 1, "DELETE", before="second", ts=end_ts - 1),
        make_change_record(3, 1, "CREATE", ts=end_ts),
        make_change_record(4, 2, "INSERT", before="none", ts=start_ts),
        make_change_record(5, 2, "READ", ts=None),
        make_change_record(6, 3, "CREATE", ts=start_ts),
        make_change_record(7, 3, "DELETE", ts=start_ts),
    )
    rollback_df = recovery.build_rollback_changes(
        changes_df, time_at(0).replace(tzinfo=UTC), time_at(30).replace(tzinfo=UTC)
    )
    assert_rows_equal(
        rollback_df.drop("db_name", "table_name"),
        [(1, "c", 2, True, "first"), (2, "d", 1, False, None)],
    )


def test_field_changes_compare_values_as_text(spark):
    before = '{"same":1.50,"typed":3,"gone":null,"big":0.12345678901234567891,"blank":"","up":"a"}'
    after = '{"up": "A", "big": 0.12345678901234567892, "typed": "3", "same": 1.5, "new": false}'
    changes_df = changes(
        spark,
        make_change_record(1, before=before, after=after),
        make_change_record(2, before=before, after="{"),
    )
    assert_rows_equal(
        audits.find_field_changes(changes_df).select(
            "field_name", "old_text", "new_text"
        ),
        [
            ("big", "0.12345678901234567891", "0.12345678901234567892"),
            ("blank", "", None),
            ("up", "a", "A"),
            ("new", None, "false"),
        ],
    )


def test_gap_detection_compares_only_shared_fields_of_valid_images(spark):
    changes_df = changes(
        spark,
        make_change_record(1, op="DELETE"),
        make_change_record(2, after={"a": 1, "b": 2}),
        make_change_record(3, before={"a": "1", "c": 3}, after={"a": None}),
        make_change_record(4, op="READ", after={"a": 5}),
        make_change_record(5, before={"a": 5}, after='{"a":'),
        make_change_record(6, before={"a": 6}, after={"a": 7}),
        make_change_record(7, op="INSERT"),
        make_change_record(8, op="DELETE"),
        make_change_record(9, op="CREATE"),
    )
    assert_rows_equal(
        audits.detect_change_gaps(changes_df).select("seq", "prev_seq", "finding"),
        [
            (2, 1, "change_on_deleted"),
            (5, 3, "image_mismatch"),
            (7, 6, "create_on_live"),
        ],
    )


def test_reconcile_snapshot_reports_each_verdict(spark):
    cases = {
        "match": ("UPDATE", '{"a":1.0,"b":null}', '{"a": 1}'),
        "different": ("UPDATE", '{"a":1,"b":""}', '{"a": 1}'),
        "unreadable": ("UPDATE", '{"a":', '{"a":'),
        "missing": ("UPDATE", None, None),
        "unexpected": ("DELETE", None, "{}"),
    }
    indexed_cases = list(enumerate(cases.values()))
    changes_df = changes(
        spark,
        *[
            make_change_record(i, i, op, after=image)
            for i, (op, image, _) in indexed_cases
        ]
    )
    snapshot_df = snapshot(
        spark, *[(ITEMS, i, image) for i, (_, _, image) in indexed_cases if image]
    )
    assert_rows_equal(
        audits.reconcile_snapshot(snapshot_df, changes_df).select("row_id", "verdict"),
        enumerate(cases),
    )


def test_schema_changes_mark_fields_absent_when_latest_image_is_empty(spark, workspace):
    changes_df = changes(
        spark,
        make_change_record(1, after={"a": 1}),
        make_change_record(2, after={"a": [], "A": None}),
        make_change_record(3, after={}),
    )
    assert_rows_equal(
        audits.detect_schema_changes(
            changes_df, declared(spark, a="int"), workspace
        ).select("field_name", "json_type", "declared_type", "in_latest"),
        [
            ("a", "number", "INT", False),
            ("a", "array", "INT", False),
            ("A", "null", None, False),
        ],
    )


def test_key_lineage_resets_on_create_but_not_on_delete(spark, workspace):
    key_changes = [
        ("u", 1, 2),
        ("d", 2, None),
        ("u", 2, 1),
        ("u", 1, 3),
        ("c", None, 3),
        ("u", 3, 4),
        ("u", 2, 5),
    ]
    records = [
        make_member_change(seq, op, (old_id, None), (new_id, None))
        for seq, (op, old_id, new_id) in enumerate(key_changes)
    ]
    typed_df = to_typed_changes(
        make_df(spark, "member_changes", records * 2),
        members_schema().schema,
        members_schema(),
    )
    assert_rows_equal(
        lineage.trace_key_changes(typed_df, "id", workspace),
        [
            (0, 2, 1, 0, 1),
            (2, 1, 1, 0, 2),
            (3, 3, 1, 0, 3),
            (5, 4, 3, 5, 1),
            (6, 5, 1, 0, 2),
        ],
    )


def test_cascade_delete_stops_at_nearest_root_and_ignores_cycles(spark, workspace):
    foreign_keys = {
        1: (9, 3),
        2: (1, 1),
        3: (1, 2),
        4: (9, 3),
        5: (None, 99),
        6: (1, 7),
        7: (1, 6),
        8: (1, None),
    }
    rows = [
        (ITEMS, row_id, {"owner": owner_id, "up": parent_id})
        for row_id, (owner_id, parent_id) in foreign_keys.items()
    ]
    assert_rows_equal(
        lineage.find_cascade_deleted_rows(
            snapshot(spark, (OWNERS, 1, "{"), *rows), OWNER_FOREIGN_KEY, "up", workspace
        ),
        [
            (1, 1, 0, "owner"),
            (2, 1, 1, "owner"),
            (3, 1, 2, "owner"),
            (4, 4, 0, "owner"),
            (5, 5, 0, "up"),
        ],
    )


def test_statements_are_grouped_only_by_shared_rows_in_same_table(spark, workspace):
    lines = [
        make_envelope_line(1, 10, after={"id": 1}),
        make_envelope_line(2, 20, after={"id": 2}),
        make_envelope_line(3, 30, "u", {"id": 2}, {"id": 3}),
        make_envelope_line(4, 5, after={"id": 3}, file="log.2"),
        make_envelope_line(5, 5, after={"id": 1}, file="log.2", row=1),
        make_envelope_line(6, 40, after={"id": 1}, table="audit.users"),
        make_envelope_line(7, 50, after={}),
        make_envelope_line(8, 60, after={}),
        make_envelope_line(9, 60, after={"id": 1}),
    ]
    groups_df = lineage.group_dependent_statements(
        get_valid_lines(parse_lines(make_df(spark, "envelope_lines", lines))), workspace
    )
    assert_rows_equal(
        groups_df.select("log_pos", "group_pos", "n_statements"),
        [
            (10, 10, 4),
            (20, 10, 4),
            (30, 10, 4),
            (5, 10, 4),
            (40, 40, 1),
            (50, 50, 1),
            (60, 60, 1),
        ],
    )


def test_inactivity_gap_can_extend_to_end_of_feed(spark, workspace):
    arrivals = [
        ("a", time_at(0)),
        ("a", time_at(29)),
        ("a", time_at(50)),
        ("b", time_at(5)),
        ("b", time_at(30)),
        ("b", time_at(30)),
    ]
    messages_df = make_df(spark, "table_name STRING, arrived_at TIMESTAMP", arrivals)
    assert_rows_equal(
        traffic.find_inactivity_gaps(messages_df, timedelta(minutes=10), 2, workspace),
        [
            ("a", time_at(30), time_at(50), 2, 2),
            ("b", time_at(10), time_at(30), 2, 1),
            ("b", time_at(40), time_at(60), 2, 1),
        ],
    )
