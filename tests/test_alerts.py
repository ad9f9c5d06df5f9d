import http.client
import json
import random
import urllib.error
from datetime import timedelta
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import spark_partition_id

from changeflow.jobs.alert import (
    Route,
    alert_digest,
    alert_on_changes,
    alert_with_cooldown,
    deliver_backlog,
    route_alerts,
)
from changeflow.jobs.overdue import Deadline, OverdueAlerts
from changeflow.operators.alerts import with_alert_payload
from changeflow.operators.cooldown import throttle
from changeflow.sinks.stand_ins import fail_by_row_id
from changeflow.sinks.webhook import HttpTransport, Webhook, post_messages
from tests.helpers import (
    Inbox,
    as_dicts,
    assert_rows_equal,
    time_at,
    crash_after_each_write,
    make_df,
    make_envelope_line,
    count_rows_read,
)

# Dummy URL and key, used only in these tests.
WEBHOOK_URL = "https://chat.invalid/send?key=made-up"


def test_payload_is_valid_single_line_json_for_any_text(spark):
    texts = [
        "",
        'a "quote" and \\ and \\"',
        "line\nbreak\r\x00\x1f",
        "窗口 🚀 é",
        "x" * 100_000,
    ]
    for row in as_dicts(
        with_alert_payload(
            make_df(spark, "content STRING", [(t,) for t in texts]), ["@all"]
        )
    ):
        expected_text = {"content": row["content"], "mentioned_list": ["@all"]}
        assert json.loads(row["body"]) == {"msgtype": "text", "text": expected_text}
        assert "\n" not in row["body"]


def test_transport_posts_json_and_reuses_connection_until_closed(monkeypatch):
    connections = []

    class FakeConnection:
        def __init__(self, host, timeout):
            assert (host, timeout) == ("chat.invalid", 2.5)
            self.bodies = []
            connections.append(self)

        def request(self, method, target, body, headers):
            assert (method, target) == ("POST", "/send?key=made-up")
            assert headers["Content-Type"] == "application/json; charset=utf-8"
            if len(self.bodies) == 2:
                raise http.client.RemoteDisconnected
            self.bodies.append(body)

        def getresponse(self):
            return SimpleNamespace(status=int(self.bodies[-1]), read=bytes)

        def close(self):
            pass

    monkeypatch.setattr(http.client, "HTTPSConnection", FakeConnection)
    transport = HttpTransport()
    assert [transport(WEBHOOK_URL, body, 2.5) for body in (b"204", b"429", b"200")] == [
        204,
        429,
        200,
    ]
    assert [connection.bodies for connection in connections] == [
        [b"204", b"429"],
        [b"200"],
    ]


def test_messages_are_repartitioned_by_posts_per_task(spark):
    messages_df = spark.range(100, numPartitions=1).selectExpr("string(id) AS body")
    deliveries_df = post_messages(
        messages_df, Webhook(WEBHOOK_URL, transport=lambda *_: 200, posts_per_task=20)
    )
    assert_rows_equal(
        deliveries_df.groupBy(spark_partition_id()).count().select("count"), [(20,)] * 5
    )


@pytest.mark.parametrize("concurrency", [1, 4])
def test_records_every_outcome_and_continues_after_failures(spark, concurrency):
    def fake_transport(url, body, timeout):
        if body == "慢".encode():
            raise urllib.error.URLError(TimeoutError())
        if body == b"down":
            raise ConnectionError(url)
        return int(body)

    messages_df = make_df(
        spark, "body STRING", [("200",), ("慢",), ("down",), ("500",)]
    ).coalesce(1)
    assert_rows_equal(
        post_messages(
            messages_df,
            Webhook(WEBHOOK_URL, concurrency=concurrency, transport=fake_transport),
        ),
        [
            ("200", "delivered", 200, None),
            ("慢", "timeout", None, "TimeoutError"),
            ("down", "failed", None, "ConnectionError"),
            ("500", "refused", 500, None),
        ],
    )
    assert "made-up" not in repr(Webhook(WEBHOOK_URL))


def test_backlog_is_posted_once_across_repeated_actions(spark, tmp_path):
    post_count = spark.sparkContext.accumulator(0)

    def counting_transport(url, body, timeout):
        post_count.add(1)
        return 200

    lines = [
        make_envelope_line(1, 1, after={}),
        make_envelope_line(2, 1, after={}),
        make_envelope_line(3, 2, "d", before={}),
        make_envelope_line(4, 3, after={}),
    ]
    deliveries_df = deliver_backlog(
        make_df(spark, "envelope_lines", lines),
        Webhook(WEBHOOK_URL, transport=counting_transport),
        str(tmp_path / "out"),
    )
    for _ in range(2):
        assert_rows_equal(deliveries_df.select("line_id"), [(1,), (4,)])
    assert post_count.value == 2


@pytest.mark.parametrize(
    ("time_range", "max_walked"), [(400, 0), (5000, 100), (400, 1500)]
)
def test_throttle_matches_sequential_reference(
    spark, workspace, time_range, max_walked
):
    rng, cooldown = random.Random(time_range), 10
    rows = [
        (7 if n % 2 else rng.randrange(20), rng.randrange(time_range), n, 1)
        for n in range(1500)
    ]
    expected = []
    for row_id, time, origin, _ in sorted(rows):
        if expected and expected[-1][0] == row_id and time < expected[-1][1] + cooldown:
            expected[-1][3] += 1
        else:
            expected.append([row_id, time, origin, 1])
    candidates_df = make_df(
        spark, "row_id BIGINT, time BIGINT, origin BIGINT, weight BIGINT", rows
    )
    assert_rows_equal(
        throttle(candidates_df, cooldown, workspace, max_walked), expected
    )


@pytest.mark.parametrize("max_walked", [0, 10])
def test_throttle_prefers_null_origin_on_tie(spark, workspace, max_walked):
    rows = [(1, 0, 5, 1), (1, 0, None, 3), (1, 10, 6, 1)]
    candidates_df = make_df(
        spark, "row_id BIGINT, time BIGINT, origin BIGINT, weight BIGINT", rows
    )
    assert_rows_equal(
        throttle(candidates_df, 10, workspace, max_walked),
        [(1, 0, None, 4), (1, 10, 6, 1)],
    )


def test_alerts_start_at_latest_log_position_and_persist_it(
    spark, tmp_path, options, monkeypatch
):
    options = crash_after_each_write(monkeypatch, options)
    inbox = Inbox(spark, tmp_path, "envelope_lines")
    webhook = Webhook(WEBHOOK_URL, transport=fail_by_row_id)
    historical_lines = [
        make_envelope_line(1, 10, after={"id": 1}),
        make_envelope_line(2, 20, after={"id": 2}, table="other.table"),
    ]
    new_lines = [
        make_envelope_line(3, 15, after={"id": 3}),
        make_envelope_line(4, 20, after={"id": 17}, row=1),
        make_envelope_line(5, 5, after={"id": 5}, file="log.2"),
        make_envelope_line(6, 5, after={"id": 6}, file="log.2"),
        make_envelope_line(7, 30, "d", before={"id": 5}),
        make_envelope_line(8, 40, after={"id": 8}, table="other.table"),
        make_envelope_line(9, 40, after={"id": 9}),
        (10, time_at(0), "not a change"),
    ]
    for batch in (historical_lines, new_lines):
        inbox.deliver(*batch)
        deliveries = alert_on_changes(
            inbox.log, "shop.users", webhook, str(tmp_path / "out"), options
        )
    assert_rows_equal(
        deliveries.read().select("line_id", "outcome"),
        [(4, "timeout"), (5, "delivered")],
    )
    assert_rows_equal(
        options.quarantine_folder(spark).read().select("line_id", "reason"),
        [(10, "not_object")],
    )


def test_job_started_on_empty_log_treats_all_changes_as_new(spark, tmp_path, options):
    inbox = Inbox(spark, tmp_path, "envelope_lines")
    webhook = Webhook(WEBHOOK_URL, transport=fail_by_row_id)
    deliveries = alert_on_changes(
        inbox.log, "shop.users", webhook, str(tmp_path / "out"), options
    )
    assert_rows_equal(deliveries.read().select("status"), [])
    inbox.deliver(make_envelope_line(1, 1, after={"id": 10}))
    deliveries = alert_on_changes(
        inbox.log, "shop.users", webhook, str(tmp_path / "out"), options
    )
    assert_rows_equal(deliveries.read().select("status"), [(500,)])


def test_cooldown_persists_across_restarts(spark, tmp_path, options):
    inbox = Inbox(spark, tmp_path, "envelope_lines")
    # The change at minute 3 arrives out of order.
    for minutes in ([0, 4], [9, 10, 19], [3, 20]):
        inbox.deliver(
            *[
                make_envelope_line(n, n, after={"id": 7}, arrived=time_at(n))
                for n in minutes
            ]
        )
        outbox = alert_with_cooldown(
            inbox.log, "shop.users", str(tmp_path / "out"), options
        )
    assert_rows_equal(
        outbox.read().select("line_id", "n_held"), [(0, 0), (10, 2), (20, 1)]
    )
    assert_rows_equal(
        options.quarantine_folder(spark, "late").read().select("line_id"), [(3,)]
    )
    assert json.loads(outbox.read().first().body)["text"]["content"] == '{"id":7}'


def test_digest_counts_each_row_once_across_batches_and_crashes(
    spark, tmp_path, options, monkeypatch
):
    options = crash_after_each_write(monkeypatch, options)
    inbox = Inbox(spark, tmp_path, "envelope_lines")
    first_batch = [
        make_envelope_line(1, 1, after={"id": 1}),
        make_envelope_line(2, 2, after={}),
    ]
    second_batch = [
        make_envelope_line(3, 1, after={"id": 9}),
        make_envelope_line(4, 3, "d", before={"id": 1}),
        make_envelope_line(5, 4, after={"id": 2}),
    ]
    for batch in (first_batch, second_batch):
        inbox.deliver(*batch)
        outbox = alert_digest(inbox.log, str(tmp_path / "out"), options)
    (row,) = as_dicts(outbox.read())
    assert (
        row["content"]
        == "[2024-01-01 08:00:00-2024-01-01 08:10:00] shop.users changes=4 rows=2"
    )
    assert json.loads(row["body"])["text"]["content"] == row["content"]


@pytest.mark.parametrize(
    ("batches", "sent", "late"),
    [
        ([[(1, 5), (2, 0), (3, 12)]], [(2, 0), (3, 1)], []),
        ([[(1, 5)], [(2, 0), (3, 12)]], [(1, 0)], [(2, "after_later_alert")]),
        ([[(1, 0), (2, 8)], [(3, 4), (4, 12)]], [(1, 0), (4, 2)], []),
    ],
)
def test_late_candidate_matches_single_batch_result_or_is_quarantined(
    spark, tmp_path, options, batches, sent, late
):
    inbox = Inbox(spark, tmp_path, "envelope_lines")
    for batch in batches:
        inbox.deliver(
            *[
                make_envelope_line(n, n, after={"id": 7}, arrived=time_at(minute))
                for n, minute in batch
            ]
        )
        outbox = alert_with_cooldown(
            inbox.log, "shop.users", str(tmp_path / "out"), options
        )
    assert_rows_equal(outbox.read().select("line_id", "n_held"), sent)
    assert_rows_equal(
        options.quarantine_folder(spark, "late").read().select("line_id", "reason"),
        late,
    )


def test_initial_run_scans_history_once(spark, tmp_path, options):
    inbox = Inbox(spark, tmp_path, "envelope_lines")
    webhook = Webhook(WEBHOOK_URL)
    inbox.deliver(*[make_envelope_line(n, n, after={"id": n}) for n in range(5_000)])

    def run_job():
        alert_on_changes(
            inbox.log, "shop.users", webhook, str(tmp_path / "out"), options
        )

    assert 5_000 <= count_rows_read(spark, run_job, tmp_path / "events") < 5_100


def test_new_route_starts_at_latest_position_while_existing_route_resumes(
    spark, tmp_path, options, monkeypatch
):
    options = crash_after_each_write(monkeypatch, options)
    inbox = Inbox(spark, tmp_path, "envelope_lines")
    users_route = Route(
        "users", [".*[.]users"], Webhook(WEBHOOK_URL, transport=lambda *_: 500), ["a"]
    )
    shop_route = Route(
        "shop", ["shop[.].*"], Webhook(WEBHOOK_URL, transport=lambda *_: 200), []
    )
    for run_index, routes in enumerate(
        [[users_route], [users_route, shop_route], [users_route, shop_route]]
    ):
        tables = enumerate(
            ["shop.users", "shop.users_old", "audit.users"], 10 * run_index
        )
        inbox.deliver(
            *[make_envelope_line(n, n, after={}, table=table) for n, table in tables]
        )
        deliveries = route_alerts(inbox.log, routes, str(tmp_path / "out"), options)
    assert_rows_equal(
        deliveries.read().select("route", "line_id", "status"),
        [("users", n, 500) for n in (10, 12, 20, 22)]
        + [("shop", n, 200) for n in (20, 21)],
    )


def test_overdue_alert_fires_without_row_change_and_records_resolution(
    spark, tmp_path, options, monkeypatch
):
    def make_status_change(line_id, row_id, status, minute, pos=None):
        return make_envelope_line(
            line_id,
            pos or line_id,
            after={"id": row_id, "s": status},
            arrived=time_at(minute),
        )

    options = crash_after_each_write(monkeypatch, options)
    inbox = Inbox(spark, tmp_path, "envelope_lines")
    deadline = Deadline("shop.users", "s", "new", timedelta(minutes=10))
    batches = [
        [
            make_status_change(10, 1, "new", 0),
            make_status_change(11, 2, "new", 1),
            make_status_change(12, 3, "new", 2),
        ],
        [
            make_status_change(13, 1, "new", 5),
            make_status_change(14, 2, None, 6),
            make_status_change(15, 3, "paid", 7, pos=1),
        ]
        + [(16, time_at(12), "only moves the clock")],
        [
            make_status_change(17, 1, "paid", 3),
            make_status_change(18, 1, "paid", 13),
            make_status_change(19, 2, "new", 14),
        ],
    ]
    for batch in batches:
        inbox.deliver(*batch)
        job = OverdueAlerts(inbox.log, deadline, str(tmp_path / "out"), options)
        job.run()
    assert_rows_equal(
        job.overdue(), [(time_at(10), 10, 1, time_at(13)), (time_at(12), 12, 3, None)]
    )
    assert_rows_equal(job.outbox.read().select("batch", "row_id"), [(1, 1), (1, 3)])
    quarantined_df = options.quarantine_folder(spark, "late").read()
    assert_rows_equal(
        quarantined_df.select("line_id", "reason"),
        [(15, "stale"), (17, "out_of_order")],
    )
