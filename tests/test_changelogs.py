from datetime import date, timedelta

import pytest

from changeflow.jobs.maintenance import merge_into_replica, store_replica
from changeflow.operators import upserts
from changeflow.operators.changelog import (
    KeyedSchema,
    insert_select,
    build_keyed_changelog,
    changes_to_upserts,
    to_typed_changes,
)
from changeflow.operators.mirror import drop_tombstones
from changeflow.queries.inputs import users_schema
from tests.helpers import (
    assert_rows_equal,
    time_at,
    make_df,
    make_member_change,
    upsert,
)

EDGE_CASE_CHANGES = [
    make_member_change(1, "c", after=(1, None)),
    make_member_change(2, "u", (1, "a"), (1, "a")),
    make_member_change(3, "u", (1, "a"), (2, "b")),
    make_member_change(4, "u", after=(2, "c")),
    make_member_change(5, "u", before=(2, "c"), after=(None, "keyless")),
    make_member_change(6, "d", (3, None), (4, "ignored")),
    make_member_change(7, "r", after=(5, "ignored")),
]


def build_user_changes(spark, rows):
    return to_typed_changes(
        make_df(spark, "member_changes", rows), "id BIGINT, name STRING", users_schema()
    )


def get_usable_upserts(spark, *records):
    return upserts.get_valid_upserts(
        make_df(spark, "upsert_records", records), users_schema()
    )


def test_changelog_converts_each_change_independently(spark):
    changelog_df = build_keyed_changelog(
        build_user_changes(spark, EDGE_CASE_CHANGES), ["user_id"]
    )
    assert_rows_equal(
        changelog_df.drop("changed_at", "read_at"),
        [
            (1, 1, "+I", 1, None),
            (2, 0, "-U", 1, "a"),
            (2, 1, "+U", 1, "a"),
            (3, 0, "-D", 1, "a"),
            (3, 1, "+I", 2, "b"),
            (4, 1, "+U", 2, "c"),
            (5, 0, "-U", 2, "c"),
            (6, 0, "-D", 3, None),
        ],
    )


def test_change_emits_one_upsert_or_tombstone_per_key(spark):
    assert_rows_equal(
        changes_to_upserts(
            build_user_changes(spark, EDGE_CASE_CHANGES), users_schema()
        ),
        [
            (1, False, 1, None),
            (2, False, 1, "a"),
            (3, True, 1, None),
            (3, False, 2, "b"),
            (4, False, 2, "c"),
            (5, True, 2, None),
            (6, True, 3, None),
        ],
    )


def test_insert_select_maps_columns_by_position_and_widens_types(spark):
    result_df = insert_select(
        make_df(spark, "b INT, a STRING", [(1, "x")]), "a BIGINT, b STRING"
    )
    assert result_df.schema.simpleString() == "struct<a:bigint,b:string>"
    assert_rows_equal(result_df, [(1, "x")])


@pytest.mark.parametrize(
    "target",
    [
        "a BIGINT",
        "a BIGINT, b DECIMAL(6,2), c INT",
        "a INT, b DECIMAL(6,2)",
        "a BIGINT, b DECIMAL(6,3)",
        "a STRING, b DECIMAL(6,2)",
    ],
)
def test_insert_select_rejects_incompatible_target_schema(spark, target):
    with pytest.raises(ValueError, match="columns|cannot copy"):
        insert_select(make_df(spark, "id BIGINT, fee DECIMAL(6,2)", []), target)


@pytest.mark.parametrize("keys", [[], ["no"]])
def test_keyed_schema_rejects_empty_or_unknown_keys(spark, keys):
    with pytest.raises(ValueError, match="key"):
        KeyedSchema("id INT", keys)


def test_keyed_schema_sanitizes_column_names_and_avoids_metadata_collisions(spark):
    keyed_schema = KeyedSchema("Seq INT, seq_ INT, `unit price` INT", ["Seq"])
    assert (keyed_schema.schema.names, keyed_schema.keys) == (
        ["Seq_", "seq__", "unit_price"],
        ["Seq_"],
    )


def test_materialization_ignores_invalid_upserts(spark):
    # The values at offsets 2 to 4 and the keys at offsets 5 and 6 are intentionally invalid.
    valid_upserts_df = get_usable_upserts(
        spark,
        upsert(1, 1, {"user_id": 99, "user_name": "kept"}),
        upsert(2, 1, "null"),
        upsert(3, 1, ""),
        upsert(4, 1, '{"user_name":"cut'),
        upsert(5, '{"user_id":"1"}', None),
        upsert(6, None, None),
        upsert(7, 2, {"user_name": "deleted"}),
        upsert(8, '{ "user_id" : 2 }', None),
        upsert(9, 3, None),
        upsert(9, 3, {"user_name": 5}, partition=1),
    )
    materialized_df = upserts.upsert_materialize(valid_upserts_df, ["user_id"])
    assert_rows_equal(
        materialized_df.select("user_id", "user_name"), [(1, "kept"), (3, None)]
    )


def test_upserts_to_changelog_reconstructs_before_images(spark):
    values = [None, {}, {"user_name": "a"}, None, None, {"user_name": "b"}]
    valid_upserts_df = get_usable_upserts(
        spark, *[upsert(offset, 1, value) for offset, value in enumerate(values)]
    )
    assert_rows_equal(
        upserts.upserts_to_changelog(valid_upserts_df, users_schema()).select(
            "msg_offset", "row_kind", "user_name"
        ),
        [
            (1, "+I", None),
            (2, "-U", None),
            (2, "+U", "a"),
            (3, "-D", "a"),
            (5, "+I", "b"),
        ],
    )


def test_compaction_keeps_tombstones_for_exact_retention_period(spark):
    records = [
        upsert(1, 1, {}, sent=time_at(0)),
        upsert(2, 2, None, sent=time_at(40, microseconds=-1)),
        upsert(3, 3, None, sent=time_at(40)),
        upsert(4, None, {}, sent=time_at(100)),
    ]
    topic_df = make_df(spark, "upsert_records", records)
    compacted_df = upserts.compact_topic(topic_df, users_schema(), timedelta(hours=1))
    assert_rows_equal(compacted_df.select("msg_offset"), [(1,), (3,)])


def test_partition_without_valid_records_has_no_top_key(spark):
    records = [
        upsert(1, None, "é"),
        upsert(1, 9, {}, partition=1),
        upsert(2, 8, None, partition=1),
    ]
    assert_rows_equal(
        upserts.compute_partition_stats(
            make_df(spark, "upsert_records", records), users_schema()
        ),
        [(0, 1, 1, 2, 0, 0, 0, None, 0), (1, 2, 0, 2, 1, 2, 1, (8,), 1)],
    )


def test_merge_is_idempotent_and_preserves_newer_rows(spark, tmp_path):
    replica_rows = [
        (1, "newer", 9),
        (2, "equal", 5),
        (3, "unknown", None),
        (4, "a", 1),
        (4, "b", 1),
        (5, "x", 1),
    ]
    replica = store_replica(
        make_df(spark, "member_replica", replica_rows), users_schema(), str(tmp_path)
    )
    changes = [
        make_member_change(4, "d", (1, None)),
        make_member_change(5, "u", (2, None), (2, "same position")),
        make_member_change(6, "u", (3, None), (3, "set")),
        make_member_change(7, "u", (5, None), (6, "moved")),
    ]
    for _ in range(2):
        merge_into_replica(replica, build_user_changes(spark, changes), users_schema())
        assert_rows_equal(
            drop_tombstones(replica.read()),
            [
                (1, "newer", 9),
                (2, "equal", 5),
                (3, "set", 6),
                (4, "b", 1),
                (6, "moved", 7),
            ],
        )
    assert_rows_equal(replica.written_by(2), [])
