import json
import random
from collections import Counter
from dataclasses import replace
from datetime import UTC, datetime, timedelta

import pytest

from changeflow.jobs.window_counts import (
    count_by_message_time,
    count_by_processing_time,
    count_closed_windows,
)
from changeflow.operators import windows
from changeflow.storage.tables import BatchFolder
from tests.helpers import (
    Inbox,
    as_dicts,
    assert_rows_equal,
    time_at,
    crash_before_commit,
    to_epoch_seconds,
    make_df,
)

EPOCH = datetime(1970, 1, 1)


def make_message(event_time, arrival_time):
    return (
        0,
        arrival_time,
        json.dumps({"table": "t", "ts": to_epoch_seconds(event_time)}),
    )


@pytest.mark.parametrize(("size", "slide"), [(300, 5), (10, 3), (10, 10), (5000, 1)])
def test_window_counts_match_brute_force_enumeration(spark, size, slide):
    rng = random.Random(size)
    seconds = [0, 0, size, -1, *(rng.randrange(-12000, 12000) for _ in range(40))]
    events = [(rng.choice("ab"), second) for second in seconds]
    expected = Counter(
        (
            EPOCH + timedelta(seconds=start),
            EPOCH + timedelta(seconds=start + size),
            table,
        )
        for table, second in events
        for start in range(second // slide * slide, second - size, -slide)
    )
    rows = [(table, EPOCH + timedelta(seconds=second)) for table, second in events]
    counts_df = windows.count_by_window(
        make_df(spark, "table_name STRING, time TIMESTAMP", [*rows, ("a", None)]),
        "time",
        timedelta(seconds=size),
        timedelta(seconds=slide),
    )
    assert_rows_equal(counts_df, [(*window, n) for window, n in expected.items()])


def test_window_labels_are_truncated_to_seconds(spark):
    bounds = [(time_at(milliseconds=990), time_at(seconds=1))]
    labels_df = make_df(
        spark, "window_start TIMESTAMP, window_end TIMESTAMP", bounds
    ).select(
        windows.format_window_label(),
        windows.format_window_label(windows.HALF_OPEN_LABEL_FORMAT, "UTC"),
    )
    assert_rows_equal(
        labels_df,
        [
            (
                "[2024-01-01 08:00:00-2024-01-01 08:00:01]",
                "窗口[ 2024-01-01 00:00:00,2024-01-01 00:00:01 ) ",
            )
        ],
    )


def test_late_message_updates_window_count_after_crash(
    spark, tmp_path, options, monkeypatch
):
    crash_before_commit(monkeypatch)
    inbox = Inbox(spark, tmp_path, "flat_messages")
    for minutes in ([1, 5000], [2, 10]):
        inbox.deliver(
            *[make_message(time_at(minute), time_at(9000)) for minute in minutes]
        )
        counts = count_by_message_time(inbox.log, str(tmp_path / "counts"), options)
    assert_rows_equal(
        counts.read().select("window_start", "n"),
        [(time_at(0), 2), (time_at(10), 1), (time_at(5000), 1)],
    )


def test_collect_in_parts_keeps_all_distinct_items_for_hot_key(spark):
    rows = [(7, n, time_at(0)) for n in [*range(250), 3, 4]] + [
        (8, 1, time_at(0)),
        (7, 999, time_at(10)),
    ]
    changes_df = make_df(spark, "key INT, seq BIGINT, time TIMESTAMP", rows)
    parts_df = windows.collect_by_window_in_parts(
        changes_df, "time", windows.TEN_MINUTES, ["key"], ["seq"], 100
    )
    expected = [
        (time_at(0), 7, n, [*range(250)][100 * n : 100 * n + 100]) for n in range(3)
    ]
    expected += [(time_at(0), 8, 0, [1]), (time_at(10), 7, 0, [999])]
    assert_rows_equal(
        parts_df.select("window_start", "key", "part", "items.seq"), expected
    )


def test_processing_time_uses_wall_clock(spark, tmp_path, options):
    inbox = Inbox(spark, tmp_path, "flat_messages")
    inbox.deliver(
        make_message(time_at(0), time_at(0)), make_message(time_at(900), time_at(900))
    )
    start_time = datetime.now(UTC).replace(tzinfo=None)
    (row,) = as_dicts(
        count_by_processing_time(inbox.log, str(tmp_path / "counts"), options).read()
    )
    assert row["n"] == 2
    assert (
        start_time <= row["first_proc_time"] <= datetime.now(UTC).replace(tzinfo=None)
    )
    assert row["window_start"] <= row["last_proc_time"] < row["window_end"]


def test_closed_window_is_emitted_once_and_evicted_from_state(
    spark, tmp_path, options, monkeypatch
):
    crash_before_commit(monkeypatch)
    inbox = Inbox(spark, tmp_path, "flat_messages")
    input_batches = [
        [make_message(time_at(1), time_at(2)), make_message(time_at(9000), time_at(3))],
        [
            make_message(time_at(9), time_at(20, microseconds=-1)),
            (0, time_at(20), "only moves the clock"),
        ],
        [
            make_message(time_at(5), time_at(20)),
            make_message(time_at(6), time_at(7)),
            make_message(time_at(10), time_at(29)),
        ],
    ]
    for messages in input_batches:
        inbox.deliver(*messages)
        counts, late_messages = count_closed_windows(
            inbox.log, str(tmp_path / "out"), str(tmp_path / "late"), options
        )
    assert_rows_equal(
        counts.read().select("batch", "window_start", "n"), [(1, time_at(0), 2)]
    )
    assert_rows_equal(
        late_messages.read().select("arrived_at"), [(time_at(20),), (time_at(7),)]
    )
    state_df = BatchFolder(spark, options.state_path("open")).read().filter("batch = 2")
    assert_rows_equal(
        state_df.select("window_start"), [(time_at(10),), (time_at(9000),)]
    )


def test_long_run_keeps_no_state_for_closed_windows(spark, tmp_path, options):
    inbox = Inbox(spark, tmp_path, "flat_messages")
    for n in range(50):
        inbox.deliver(make_message(time_at(10 * n), time_at(10 * n)))
    file_per_batch_log = replace(inbox.log, max_batch_bytes=1)
    counts, _ = count_closed_windows(
        file_per_batch_log, f"{tmp_path}/out", f"{tmp_path}/late", options
    )
    assert len(counts.batches()) == 50 and counts.read().count() == 48
    state = BatchFolder(spark, options.state_path("open"))
    assert state.batches() == [48, 49]
    assert_rows_equal(
        state.read().select("window_start").distinct(),
        [(time_at(n),) for n in (470, 480, 490)],
    )
    assert len(list((tmp_path / "checkpoint" / "notes").glob("clock-*"))) == 2


def test_expired_processing_time_windows_are_evicted_from_state(
    spark, tmp_path, options
):
    inbox = Inbox(spark, tmp_path, "flat_messages")
    one_ms = timedelta(milliseconds=1)
    for _ in range(4):
        inbox.deliver(make_message(time_at(0), time_at(0)))
    file_per_batch_log = replace(inbox.log, max_batch_bytes=1)
    output_path = str(tmp_path / "counts")
    counts = count_by_processing_time(
        file_per_batch_log, output_path, options, one_ms, clock_slack=one_ms
    )
    assert_rows_equal(counts.read().select("n"), [(1,)] * 4)
    assert (
        spark.read.format("statestore")
        .load(options.state_path("streams/counts"))
        .count()
        == 1
    )
