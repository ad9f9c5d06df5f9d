"""Tests for physical plan properties that determine whether queries scale to large inputs."""

import re

import pytest

from changeflow.operators.history import build_scd2_history
from changeflow.operators.startup import startup_latest
from changeflow.queries import alerts, audits, capture, monitoring, temporals, upserts
from changeflow.queries.inputs import RecordedDataset


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_scanned_columns(df):
    scans = [line for line in get_executed_plan(df).splitlines() if "FileScan" in line]
    columns_per_scan = (
        scan.split("[", 1)[1].split("]", 1)[0].split(",") for scan in scans
    )
    return {column.split("#")[0] for columns in columns_per_scan for column in columns}


@pytest.mark.parametrize(
    ("query", "n_texts"),
    [
        (alerts.after_image, 1),
        (monitoring.table_change_totals, 1),
        (upserts.topic_partition_load, 2),
        (capture.flat_envelope, 2),
    ],
)
def test_each_json_column_is_parsed_once_without_python_udfs(
    spark, data_dir, query, n_texts
):
    plan = get_executed_plan(query(spark, data_dir))
    assert plan.count("parseJson") == n_texts
    assert "Python" not in plan


@pytest.mark.parametrize(
    "query", [alerts.after_image, alerts.alert_payloads, temporals.normalize_timestamps]
)
def test_row_level_transformations_do_not_shuffle(spark, data_dir, query):
    assert "Exchange" not in get_executed_plan(query(spark, data_dir))


@pytest.mark.parametrize(
    "query", [capture.capture_filter_patterns, monitoring.delivery_disorder_report]
)
def test_unused_image_columns_are_pruned(spark, data_dir, query):
    columns = get_scanned_columns(query(spark, data_dir))
    assert "topic" in columns
    assert not columns & {"before_image", "after_image"}


def test_filters_are_pushed_down_through_parsing_and_startup(spark, data_dir):
    dataset = RecordedDataset(spark, data_dir)
    assert "GreaterThan(line_id,5)" in get_executed_plan(
        dataset.envelopes().filter("line_id > 5")
    )
    new_changes_df = startup_latest(dataset["member_changes"], ["seq"], [5])
    assert "GreaterThanOrEqual(seq,5)" in get_executed_plan(new_changes_df)


def test_ordered_scan_shuffles_rows_once_by_slice(spark, data_dir):
    plan = get_executed_plan(upserts.upsert_changelog(spark, data_dir))
    exchanges = [
        line for line in plan.splitlines() if "Exchange hashpartitioning" in line
    ]
    assert "_slice" in exchanges[0]
    data_branch_exchanges = [
        line for line in exchanges if line.lstrip().startswith(":")
    ]
    assert data_branch_exchanges == exchanges[:1]


def test_hot_rows_applies_partial_top_n_before_shuffle_by_table(spark, data_dir):
    plan = get_executed_plan(monitoring.hot_rows(spark, data_dir))
    assert any(
        "WindowGroupLimit" in line and "Partial" in line for line in plan.splitlines()
    )


def get_formatted_plan(df):
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def test_changelog_scans_decoded_rows_without_reparsing_json(spark, data_dir):
    assert "parseJson" not in get_executed_plan(
        upserts.upsert_changelog(spark, data_dir)
    )


def versions_of_rows(spark, data_dir):
    return build_scd2_history(RecordedDataset(spark, data_dir).changes())


@pytest.mark.parametrize(
    "query", [versions_of_rows, audits.lost_change_audit, capture.startup_initial]
)
def test_image_columns_are_shuffled_once(spark, data_dir, query):
    plan = get_formatted_plan(query(spark, data_dir))
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    assert sum("_image" in columns for columns in exchange_inputs) == 1


def test_startup_initial_pushes_down_table_and_position_filters(spark, data_dir):
    plan = get_formatted_plan(capture.startup_initial(spark, data_dir))
    pushed_filters = " ".join(re.findall("PushedFilters: .*", plan))
    for expected in (
        "GreaterThan(seq,",
        "StringContains(topic,.plan.tasks)",
        "In(table_name,",
    ):
        assert expected in pushed_filters
