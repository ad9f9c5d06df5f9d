"""Test sketches against exact counts and models against held-out data."""

import bisect
from collections import Counter, defaultdict
from datetime import UTC, timedelta
from statistics import fmean

import pytest
from pyspark.sql.functions import col

from changeflow.operators import sketches
from changeflow.operators.rewrite_risk import predict_rewrite_risk
from changeflow.operators.volume_models import (
    ForecastHorizon,
    detect_volume_anomalies,
    forecast_volume,
)
from changeflow.queries import monitoring
from changeflow.queries.inputs import RecordedDataset
from changeflow.queries.monitoring import TRAINING_END, VOLUME_HORIZON, WEEK
from changeflow.sources.change_records import ROW_KEY
from tests.helpers import (
    as_dicts,
    assert_rows_equal,
    time_at,
    changes,
    to_epoch_seconds,
    make_df,
    make_change_record,
)

CUTOFF = TRAINING_END.replace(tzinfo=None)


@pytest.fixture(scope="module")
def recording(spark, data_dir):
    return RecordedDataset(spark, data_dir)


@pytest.fixture(scope="module")
def log(recording):
    return as_dicts(
        recording.changes().select(*ROW_KEY, "seq", "action", "ts_sec", "read_at")
    )


def table_of(row):
    return row["db_name"], row["table_name"]


def key_of(row):
    return *table_of(row), row["row_id"]


def test_distinct_changed_row_estimates_are_within_five_percent(result_of, log):
    changed_row_ids = defaultdict(set)
    for change in log:
        changed_row_ids[table_of(change), change["read_at"].date()].add(
            change["row_id"]
        )
    estimates = result_of(monitoring.approx_rows_touched)
    assert sorted((table_of(row), row["read_day"]) for row in estimates) == sorted(
        changed_row_ids
    )
    for row in estimates:
        daily_row_ids = [
            changed_row_ids[table_of(row), row["read_day"] - timedelta(days=n)]
            for n in range(7)
        ]
        assert row["rows_day"] == pytest.approx(len(daily_row_ids[0]), rel=0.05, abs=2)
        assert row["rows_week"] == pytest.approx(
            len(set().union(*daily_row_ids)), rel=0.05, abs=2
        )


def test_lag_quantiles_are_observed_values_within_rank_tolerance(result_of, log):
    lags_by_table = defaultdict(dict)
    for change in log:
        if change["ts_sec"] is not None:
            seconds = to_epoch_seconds(change["read_at"]) - change["ts_sec"]
            millis = change["read_at"].microsecond // 1000
            lags_by_table[table_of(change)][change["seq"]] = seconds * 1000 + millis
    estimates = result_of(monitoring.approx_lag_quantiles)
    assert sorted(map(table_of, estimates)) == sorted(lags_by_table)
    for row in estimates:
        sorted_lags = sorted(lags_by_table[table_of(row)].values())
        assert (row["n_changes"], row["max_ms"]) == (len(sorted_lags), sorted_lags[-1])
        for quantile, value in (
            (0.5, row["p50_ms"]),
            (0.95, row["p95_ms"]),
            (0.99, row["p99_ms"]),
        ):
            assert value in sorted_lags
            assert (
                bisect.bisect_left(sorted_lags, value) / len(sorted_lags)
                <= quantile + 0.002
            )
            assert (
                bisect.bisect_right(sorted_lags, value) / len(sorted_lags)
                >= quantile - 0.002
            )


def assert_hot_keys(estimates, exact_counts, total):
    estimates_by_key = {key_of(row): row for row in estimates}
    assert {key for key, n in exact_counts.items() if n > 0.002 * total} <= set(
        estimates_by_key
    )
    for key, row in estimates_by_key.items():
        assert row["n_total"] == total
        assert exact_counts[key] >= 0.001 * total
        assert abs(row["est_records"] - exact_counts[key]) <= 0.001 * total


def test_hot_key_estimates_are_within_tolerance_on_recorded_log(result_of, log):
    assert_hot_keys(
        result_of(monitoring.approx_hot_keys), Counter(map(key_of, log)), len(log)
    )


def test_hot_keys_are_detected_when_cardinality_exceeds_sketch_capacity(spark):
    total = 300_000
    row_id_expr = "decode(0, id % 3, -1, id % 480 - 1, -2, id % 1200 - 2, -3, id)"
    skewed_df = spark.range(total).selectExpr(
        "'db' AS db_name", "'t' AS table_name", f"{row_id_expr} AS row_id"
    )
    exact_counts = Counter(
        {("db", "t", -1): 100_000, ("db", "t", -2): 625, ("db", "t", -3): 250}
    )
    assert_hot_keys(
        as_dicts(sketches.find_heavy_hitters(skewed_df, 0.002)), exact_counts, total
    )
    assert_rows_equal(sketches.find_heavy_hitters(changes(spark), 0.002), [])


def test_forecast_outperforms_mean_baseline_on_held_out_week(result_of, recording):
    training_df = recording.messages().filter(col("arrived_at") < TRAINING_END)
    table_volumes = as_dicts(
        training_df.groupBy("table_name").count().filter("count >= 500")
    )
    assert table_volumes
    forecast = result_of(monitoring.change_volume_forecast)
    assert all(0 <= row["n_forecast"] < float("inf") for row in forecast)
    for table in table_volumes:
        hourly_forecasts = [
            row for row in forecast if row["table_name"] == table["table_name"]
        ]
        assert len(hourly_forecasts) == 168
        mae = fmean(
            abs(row["n_actual"] - row["n_forecast"]) for row in hourly_forecasts
        )
        assert mae <= 0.9 * fmean(
            abs(row["n_actual"] - table["count"] / 336) for row in hourly_forecasts
        )


def test_forecast_has_no_data_leakage_past_cutoff(result_of, recording):
    training_df = recording.messages().filter(col("arrived_at") < TRAINING_END)
    full_data_forecast = result_of(monitoring.change_volume_forecast)
    assert_rows_equal(
        forecast_volume(training_df, VOLUME_HORIZON),
        [{**row, "n_actual": 0} for row in full_data_forecast],
    )


def test_rewrite_risk_meets_minimum_auc_on_held_out_week(result_of, log):
    history_by_key = defaultdict(dict)
    changed_keys = set()
    for change in log:
        if change["read_at"] < CUTOFF:
            history_by_key[key_of(change)][change["seq"]] = change["action"]
        elif change["read_at"] < CUTOFF + WEEK:
            changed_keys.add(key_of(change))
    predictions = result_of(monitoring.row_rewrite_risk)
    assert {
        key_of(row): (row["n_past"], row["changed_again"]) for row in predictions
    } == {
        key: (len(actions), key in changed_keys)
        for key, actions in history_by_key.items()
        if actions[max(actions)] != "delete"
    }
    assert all(0 <= row["risk"] <= 1 for row in predictions)
    positive_scores, negative_scores = (
        [row["risk"] for row in predictions if row["changed_again"] is label]
        for label in (True, False)
    )
    assert (
        fmean(
            (pos > neg) + (pos == neg) / 2
            for pos in positive_scores
            for neg in negative_scores
        )
        >= 0.6
    )


def test_rewrite_risk_has_no_data_leakage_past_cutoff(result_of, recording, workspace):
    training_df = recording.changes().filter(col("read_at") < TRAINING_END)
    full_data_predictions = result_of(monitoring.row_rewrite_risk)
    assert_rows_equal(
        predict_rewrite_risk(training_df, TRAINING_END, WEEK, workspace),
        [{**row, "changed_again": False} for row in full_data_predictions],
    )


def test_sketches_are_exact_on_small_edge_case_input(spark):
    now = to_epoch_seconds(time_at(0))
    changes_df = changes(
        spark,
        *[make_change_record(1, -(2**63), ts=now + 5)] * 3,
        make_change_record(2, 2**63 - 1, ts=None, read=time_at(days=6)),
        make_change_record(3, 2**63 - 1, ts=None, read=time_at(days=7)),
        make_change_record(4, None, ts=now),
    )
    distinct_counts_df = sketches.estimate_distinct_changed_rows(changes_df).selectExpr(
        "day(read_day)", "rows_day", "rows_trailing"
    )
    assert_rows_equal(distinct_counts_df, [(1, 1, 1), (7, 1, 2), (8, 1, 1)])
    assert_rows_equal(
        sketches.estimate_lag_quantiles(changes_df),
        [("shop", "items", 1, -5000, -5000, -5000, -5000)],
    )


def test_training_outlier_is_ignored_and_later_burst_is_flagged(spark):
    horizon = ForecastHorizon(
        *(time_at(days=day).replace(tzinfo=UTC) for day in (0, 14, 15)), zone="UTC"
    )
    baseline_rows = [("t", time_at(days=day, hours=9)) for day in range(14)] * 36
    burst_rows = [("t", time_at(days=day, hours=3)) for day in (2, 14)] * 500
    unseen_table_rows = [("new", time_at(days=14))]
    messages_df = make_df(
        spark,
        "table_name STRING, arrived_at TIMESTAMP",
        baseline_rows + burst_rows + unseen_table_rows,
    )
    nonzero_forecast_df = forecast_volume(messages_df, horizon).filter("n_forecast > 0")
    assert_rows_equal(nonzero_forecast_df, [("t", time_at(days=14, hours=9), 0, 36.0)])
    anomalies_df = detect_volume_anomalies(messages_df, horizon).filter(
        "verdict <> 'normal'"
    )
    assert_rows_equal(
        anomalies_df.select("n_actual", "score", "verdict"),
        [(500, 500, "burst"), (0, -6, "drop")],
    )


def test_rewrite_risk_defaults_to_half_without_training_examples(spark, workspace):
    changes_df = changes(
        spark,
        make_change_record(1),
        make_change_record(1),
        make_change_record(3, 2, "Delete"),
        make_change_record(2, 2, read=time_at(1)),
    )
    predictions_df = predict_rewrite_risk(
        changes_df, time_at(days=1).replace(tzinfo=UTC), WEEK, workspace
    )
    assert_rows_equal(predictions_df, [("shop", "items", 1, 1, False, 0.5)])
