"""Change feed monitoring queries: exact traffic metrics, sketches and predictive models."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from changeflow.operators import sketches, traffic
from changeflow.operators.rewrite_risk import predict_rewrite_risk
from changeflow.operators.volume_models import (
    ForecastHorizon,
    detect_volume_anomalies,
    forecast_volume,
)
from changeflow.operators.windows import TEN_MINUTES
from changeflow.queries.inputs import RecordedDataset

WEEK = timedelta(days=7)
TRAINING_END = datetime(2024, 11, 4, tzinfo=UTC)
VOLUME_HORIZON = ForecastHorizon(
    TRAINING_END - 2 * WEEK, TRAINING_END, TRAINING_END + WEEK
)


def table_change_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the flat topic's messages by table and operation."""
    return traffic.count_operations(RecordedDataset(spark, data_dir).messages())


def table_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of at least an hour in which a table produced no messages."""
    data = RecordedDataset(spark, data_dir)
    return traffic.find_inactivity_gaps(
        data.messages(), TEN_MINUTES, min_windows=6, workspace=data.workspace
    )


def delivery_disorder_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often changes were duplicated, out of order, or more than a minute late."""
    return traffic.compute_delivery_metrics(
        RecordedDataset(spark, data_dir).changes(), timedelta(minutes=1)
    )


def hot_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequently changed rows in each table."""
    return traffic.get_most_changed_rows(
        RecordedDataset(spark, data_dir).changes(), top=10
    )


def approx_rows_touched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each table's distinct changed row count per day and per trailing week."""
    estimates = sketches.estimate_distinct_changed_rows(
        RecordedDataset(spark, data_dir).changes(), WEEK.days
    )
    return estimates.withColumnRenamed("rows_trailing", "rows_week")


def approx_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of each table's capture lag."""
    return sketches.estimate_lag_quantiles(RecordedDataset(spark, data_dir).changes())


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find row keys that account for more than 0.2% of all log traffic."""
    return sketches.find_heavy_hitters(
        RecordedDataset(spark, data_dir).changes(), share=0.002
    )


def change_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast one week of hourly volume per table from the previous two weeks."""
    return forecast_volume(RecordedDataset(spark, data_dir).messages(), VOLUME_HORIZON)


def change_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each hour of a week as burst, drop or normal against the previous two weeks."""
    return detect_volume_anomalies(
        RecordedDataset(spark, data_dir).messages(), VOLUME_HORIZON
    )


def row_rewrite_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each live row's probability of changing within a week and the actual outcome."""
    data = RecordedDataset(spark, data_dir)
    return predict_rewrite_risk(data.changes(), TRAINING_END, WEEK, data.workspace)
