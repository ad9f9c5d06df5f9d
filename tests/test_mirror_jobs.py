"""Mirrors and views must converge to the same state despite out-of-order or duplicate changes."""

import random
from collections import defaultdict
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest

from changeflow.jobs.mirror import maintain_mirror
from changeflow.jobs.typed_mirror import TypedMirror, maintain_typed_mirror
from changeflow.jobs.views import (
    maintain_history,
    maintain_joined_view,
    maintain_totals,
)
from changeflow.operators.history import ForeignKey
from changeflow.operators.mirror import drop_tombstones
from changeflow.queries.inputs import members_schema
from changeflow.sources.databases import CaptureSource, KeyedSource
from tests.helpers import (
    START,
    Inbox,
    assert_rows_equal,
    time_at,
    make_catalog,
    changes,
    crash_after_each_write,
    declared,
    make_df,
    make_member_change,
    make_change_record,
    snapshot,
)

ITEMS, OWNERS = "shop.items", "shop.owners"


class RandomChangeScenario:
    """Random out-of-order and duplicate changes to two small tables, with the expected final rows."""

    def __init__(self, spark, base_dir):
        rng = random.Random(3)
        self.rows = {
            ITEMS: {1: {"kind": "first", "price": 1, "owner": 1}},
            OWNERS: {1: {"kind": "first"}},
        }
        snapshot_rows = [(table, 1, rows[1]) for table, rows in self.rows.items()]
        self._records = [make_change_record(0, 1, "DELETE")]
        for seq in range(1, 150):
            table = rng.choice([ITEMS, ITEMS, OWNERS])
            row_id = rng.randrange(40 if table == ITEMS else 8)
            if rng.random() < 0.3:
                self.rows[table].pop(row_id, None)
                self._records.append(
                    make_change_record(seq, row_id, "Delete", table=table)
                )
                continue
            image = {
                "kind": rng.choice(["a", "A", "", None]),
                "price": rng.choice([0.125, 2, None]),
                "owner": rng.choice([*range(9), None]),
            }
            self.rows[table][row_id] = image
            self._records.append(
                make_change_record(
                    seq, row_id, before={"price": 1000}, after=image, table=table
                )
            )
        self._records += rng.sample(self._records, 20)
        rng.shuffle(self._records)
        self._inbox = Inbox(spark, base_dir, "change_records")
        self.source = CaptureSource.stored(
            make_catalog(spark, {ITEMS: 0, OWNERS: 0}),
            declared(spark),
            snapshot(spark, *snapshot_rows),
            self._inbox.log,
        )

    def deliveries(self):
        """Deliver a large batch, then a small one that leaves most rows unchanged."""
        for records in (self._records[15:], self._records[:15]):
            yield self._inbox.deliver(*records)


@pytest.fixture
def scenario(spark, tmp_path):
    return RandomChangeScenario(spark, tmp_path)


def test_mirror_converges_to_source_state(scenario, tmp_path, options):
    for _ in scenario.deliveries():
        mirror = maintain_mirror(
            scenario.source, [ITEMS], str(tmp_path / "out"), options
        )
    kinds_df = drop_tombstones(mirror.read()).selectExpr(
        "row_id", "from_json(row_image, 'kind STRING').kind"
    )
    assert_rows_equal(
        kinds_df,
        [(row_id, image["kind"]) for row_id, image in scenario.rows[ITEMS].items()],
    )


def test_totals_retract_previous_values(scenario, tmp_path, options, monkeypatch):
    options = crash_after_each_write(monkeypatch, options)
    for _ in scenario.deliveries():
        totals = maintain_totals(
            scenario.source, ITEMS, "kind", "price", str(tmp_path / "out"), options
        )
    prices_by_kind = defaultdict(list)
    for image in scenario.rows[ITEMS].values():
        prices_by_kind[image["kind"]].append(
            Decimal("0.13") if image["price"] == 0.125 else image["price"] or 0
        )
    expected = [
        (kind, len(prices), sum(prices)) for kind, prices in prices_by_kind.items()
    ]
    assert_rows_equal(totals.read().filter("n_rows <> 0 OR total <> 0"), expected)


def test_joined_view_reflects_changes_to_both_tables(
    scenario, tmp_path, options, monkeypatch
):
    options = crash_after_each_write(monkeypatch, options)
    foreign_key = ForeignKey(ITEMS, "owner", OWNERS)
    for _ in scenario.deliveries():
        view = maintain_joined_view(
            scenario.source,
            foreign_key,
            ["kind"],
            ["kind"],
            str(tmp_path / "out"),
            options,
        )
    owner_kinds = {
        row_id: image["kind"] for row_id, image in scenario.rows[OWNERS].items()
    }
    expected = [
        (
            row_id,
            item["kind"],
            item["owner"],
            item["owner"] in owner_kinds,
            owner_kinds.get(item["owner"]),
        )
        for row_id, item in scenario.rows[ITEMS].items()
    ]
    assert_rows_equal(drop_tombstones(view.read()).drop("last_seq"), expected)


def test_late_change_splits_scd2_validity_interval(spark, tmp_path, options):
    inbox = Inbox(spark, tmp_path, "member_changes")
    source = KeyedSource.stored(
        make_df(spark, "members", [(1, "first")]), 10, inbox.log
    )
    delete = make_member_change(30, "d", (1, None), changed=time_at(30))
    create = make_member_change(50, "c", after=(1, "back"), changed=time_at(50))
    late_changes = [
        make_member_change(20, "u", (1, None), (1, "late"), changed=time_at(20)),
        make_member_change(40, "u", (2, None), (1, None), changed=time_at(40)),
    ]
    for batch in ([delete, create], [*late_changes, delete]):
        inbox.deliver(*batch)
        history = maintain_history(
            source,
            members_schema(),
            START.replace(tzinfo=UTC),
            str(tmp_path / "out"),
            options,
        )
    assert_rows_equal(
        drop_tombstones(history.read()),
        [
            (1, "first", 10, time_at(0), 20, time_at(20)),
            (1, "late", 20, time_at(20), 30, time_at(30)),
            (1, None, 40, time_at(40), 50, time_at(50)),
            (1, "back", 50, time_at(50), None, None),
        ],
    )


def test_typed_mirror_handles_schema_evolution(spark, tmp_path, options):
    inbox = Inbox(spark, tmp_path, "change_records")
    source = CaptureSource.stored(
        make_catalog(spark, {ITEMS: 0}),
        declared(spark, grade="int", code="VARCHAR"),
        snapshot(spark, (ITEMS, 1, {"grade": 3, "code": "x"}), (ITEMS, 9, {})),
        inbox.log,
    )
    new_column_batch = [
        make_change_record(1, 2, after={"grade": 4, "code": "y", "rank": 1.50}),
        make_change_record(2, 9, "DELETE"),
    ]
    for batch in (
        new_column_batch,
        [make_change_record(3, 3, after={"grade": "B+", "rank": None})],
    ):
        inbox.deliver(*batch)
        mirror = maintain_typed_mirror(source, [ITEMS], str(tmp_path / "out"), options)
    items_df = mirror.read(ITEMS).drop("last_seq")
    assert items_df.columns == ["row_id", "grade", "code", "rank", "grade_text"]
    assert_rows_equal(
        items_df,
        [
            (1, 3, "x", None, None),
            (2, 4, "y", "1.5", None),
            (3, None, None, None, "B+"),
        ],
    )
    assert_rows_equal(
        mirror.column_usage([ITEMS]).select(
            "column_name", "origin", "n_values", "last_value_seq"
        ),
        [
            ("grade", "declared", 2, 1),
            ("code", "declared", 2, 1),
            ("rank", "added", 1, 1),
            ("grade_text", "rescue", 1, 3),
        ],
    )


def test_column_type_change_keeps_stored_type_and_rescues_mismatched_values(
    spark, tmp_path
):
    for batch_id, (sql_type, grade) in enumerate([("INT", 3), ("VARCHAR", "B+")]):
        mirror = TypedMirror(
            str(tmp_path), declared(spark, grade=sql_type), rescue=True
        )
        mirror.merge(
            changes(
                spark, make_change_record(batch_id, batch_id, after={"grade": grade})
            ),
            batch_id,
        )
    assert_rows_equal(
        mirror.read(ITEMS).select("grade", "grade_text"), [(3, None), (None, "B+")]
    )


def test_typed_mirror_enforces_types_and_sanitizes_column_names(spark, tmp_path):
    declared_columns = declared(
        spark,
        n="INT",
        fee="Decimal",
        day="DATE",
        opens="TIME",
        made="DATETIME",
        on="BOOLEAN",
    )
    valid_image = {
        "n": 1,
        "fee": 0.5,
        "day": -1,
        "opens": 5,
        "made": 0,
        "on": True,
        "N": 2,
        "row_id": 3,
        "a.`b": 4,
    }
    invalid_image = {
        "n": 2**31,
        "fee": "1",
        "day": "0000-00-00",
        "opens": -1,
        "made": 2**62,
        "on": 1,
    }
    mirror = TypedMirror(str(tmp_path), declared_columns)
    mirror.merge(
        changes(
            spark,
            make_change_record(1, 1, after=valid_image),
            make_change_record(2, 2, after=invalid_image),
            make_change_record(3, 3, after="{"),
        ),
        0,
    )
    items_df = mirror.read(ITEMS).drop("last_seq")
    assert items_df.columns[-3:] == ["N_", "a__b", "row_id_"]
    expected_row = (
        1,
        1,
        Decimal("0.5"),
        date(1969, 12, 31),
        5,
        datetime(1970, 1, 1),
        True,
        "2",
        "4",
        "3",
    )
    assert_rows_equal(items_df, [expected_row, (2, *[None] * 9), (3, *[None] * 9)])
