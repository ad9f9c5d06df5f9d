"""Check that the cost of a small batch of scattered keys is roughly independent of state size."""

from datetime import UTC, datetime

import pytest

from changeflow.jobs.alert import alert_with_cooldown
from changeflow.jobs.topic_readers import build_changelog_reader
from changeflow.jobs.views import (
    maintain_history,
    maintain_joined_view,
    maintain_totals,
)
from changeflow.operators.history import ForeignKey
from changeflow.plans import lookup
from changeflow.queries.inputs import members_schema, users_schema
from changeflow.sources.databases import CaptureSource, KeyedSource
from changeflow.storage import tables
from changeflow.streaming.runner import JobOptions, run_streams
from tests.helpers import (
    Inbox,
    make_catalog,
    declared,
    make_envelope_line,
    make_member_change,
    make_change_record,
    count_rows_read,
    upsert,
)

LATER = 10**9


def setup_parent_child_tables(spark, base_dir, size):
    snapshot_df = spark.range(size).selectExpr(
        "id AS row_id",
        "'shop' AS db_name",
        "explode(array('items', 'carts')) AS table_name",
        "to_json(named_struct('cart', id, 'name', string(id), 'cost', 1)) AS row_image",
    )
    inbox = Inbox(spark, base_dir, "change_records")
    positions = {"shop.items": 0, "shop.carts": 0}
    source = CaptureSource.stored(
        make_catalog(spark, positions), declared(spark), snapshot_df, inbox.log
    )

    def make_change(key):
        table = "shop.items" if key % 2 else "shop.carts"
        return make_change_record(
            LATER + key, key, after={"cart": key, "name": "new"}, table=table
        )

    return inbox, source, make_change


def joined_view(spark, base_dir, size, options):
    inbox, source, make_change = setup_parent_child_tables(spark, base_dir, size)
    foreign_key = ForeignKey("shop.items", "cart", "shop.carts")
    output_path = str(base_dir / "out")
    return (
        inbox,
        make_change,
        lambda: maintain_joined_view(
            source, foreign_key, [], ["name"], output_path, options
        ),
    )


def totals(spark, base_dir, size, options):
    inbox, source, make_change = setup_parent_child_tables(spark, base_dir, size)
    job_args = "shop.items", "name", "cost", str(base_dir / "out"), options
    return inbox, make_change, lambda: maintain_totals(source, *job_args)


def history(spark, base_dir, size, options):
    inbox = Inbox(spark, base_dir, "member_changes")
    source = KeyedSource.stored(
        spark.range(size).selectExpr("id", "'old' AS name"), 0, inbox.log
    )
    job_args = members_schema(), datetime.now(UTC), str(base_dir / "out"), options

    def make_change(key):
        return make_member_change(LATER + key, "c", after=(key, "new"))

    return inbox, make_change, lambda: maintain_history(source, *job_args)


def changelog(spark, base_dir, size, options):
    inbox = Inbox(spark, base_dir, "upsert_records")
    inbox.deliver(*[upsert(key, key, {}) for key in range(size)])
    reader = build_changelog_reader(
        inbox.log, users_schema(), str(base_dir / "out"), options
    )
    return (
        inbox,
        lambda key: upsert(LATER + key, key, {}),
        lambda: run_streams(options, reader[0]),
    )


def cooldown_and_ledger(spark, base_dir, size, options):
    inbox = Inbox(spark, base_dir, "envelope_lines")

    def make_change(key, pos=2):
        return make_envelope_line(
            pos * LATER + key, pos, after={"id": key}, file=f"log.{key:09d}"
        )

    inbox.deliver(*[make_change(key, 1) for key in range(size)])
    job_args = "shop.users", str(base_dir / "out"), options
    return inbox, make_change, lambda: alert_with_cooldown(inbox.log, *job_args)


@pytest.mark.parametrize(
    "job", [joined_view, totals, history, changelog, cooldown_and_ledger]
)
def test_rows_read_scale_sublinearly_with_state_size(spark, tmp_path, monkeypatch, job):
    # Scale down the Parquet page size to match the small test state.
    monkeypatch.setitem(
        tables._SMALL_PAGE_OPTIONS, "parquet.page.row.count.limit", "100"
    )
    monkeypatch.setattr(lookup, "_MIN_PRUNED_BYTES", 0)

    def measure_rows_read(size):
        base_dir = tmp_path / str(size)
        base_dir.mkdir()
        inbox, make_change, run_job = job(
            spark, base_dir, size, JobOptions(f"{base_dir}/state", drain=True)
        )
        run_job()
        inbox.deliver(*[make_change(n * size // 10 + n) for n in range(10)])
        return count_rows_read(spark, run_job, base_dir / "events")

    rows_read_small = measure_rows_read(10_000)
    rows_read_large = measure_rows_read(100_000)
    assert 0 < rows_read_large <= 2 * rows_read_small and rows_read_large < 20_000
