"""Model each table's hourly seasonality for volume forecasting and anomaly detection.

Messages are first aggregated to one count per table and hour, so later steps run on small data.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    greatest,
    lit,
    median,
    sqrt,
    try_divide,
    weekday,
    when,
    zeroifnull,
)

from changeflow.functions import clock
from changeflow.functions.temporal_text import DEFAULT_ZONE

_HOUR = timedelta(hours=1)
_SLOT_COLUMNS = ["local_hour", "is_weekend"]
_TABLE_SLOT_COLUMNS = ["table_name", *_SLOT_COLUMNS]

# Cap training counts at the median plus this multiple of the spread, so bursts don't bias the fit.
_BURST_CAP = 3.0
# Weight of the feed-wide seasonal prior, as a pseudo-count of a table's own messages in a slot.
_SEASONAL_PRIOR_WEIGHT = 30.0


@dataclass(frozen=True)
class ForecastHorizon:
    """The training period ``[start, cutoff)`` and the evaluation period ``[cutoff, end)``.

    An hour's seasonal *slot* is its hour of day and weekend flag, both in time zone ``zone``.
    """

    start: datetime
    cutoff: datetime
    end: datetime
    zone: str = DEFAULT_ZONE


def detect_volume_anomalies(
    messages: DataFrame, horizon: ForecastHorizon, threshold: float = 5.0
) -> DataFrame:
    """Classify each hour after the cutoff by its robust z-score against its slot's median."""
    score = expr("(n_actual - expected) / spread")
    label = (
        when(score > threshold, "burst")
        .when(score < -threshold, "drop")
        .otherwise("normal")
    )
    return (
        _with_baseline(_compute_hourly_counts(messages, horizon))
        .filter("n_trained IS NULL")
        .select(
            "table_name",
            "hour_start",
            "n_actual",
            "expected",
            score.alias("score"),
            label.alias("verdict"),
        )
    )


def forecast_volume(messages: DataFrame, horizon: ForecastHorizon) -> DataFrame:
    """Return forecast and actual message counts per table for each hour after the cutoff.

    The prior rate for a table and slot is the table's mean level times the feed-wide seasonal
    factor. The estimate moves towards the table's own counts in that slot as they grow. The
    forecast is the Poisson median at that rate, which minimizes the absolute error.
    """

    def over_partition(aggregate: Column, *keys: str) -> Column:
        return aggregate.over(Window.partitionBy(*keys))

    capped_count = f"if(n_trained IS NULL, NULL, least(n_trained, expected + {_BURST_CAP} * spread))"
    hourly_counts = _with_baseline(
        _compute_hourly_counts(messages, horizon)
    ).withColumn("usual", expr(capped_count))
    hourly_counts = hourly_counts.withColumns(
        {
            "level": over_partition(avg("usual"), "table_name"),
            "seen": over_partition(F.sum(zeroifnull("usual")), *_TABLE_SLOT_COLUMNS),
            "n_hours": over_partition(count("usual"), *_TABLE_SLOT_COLUMNS),
        }
    )
    seasonality = try_divide(
        over_partition(avg("usual"), *_SLOT_COLUMNS),
        over_partition(avg("level"), *_SLOT_COLUMNS),
    )
    prior = col("level") * coalesce(seasonality, lit(1.0))
    weight = _SEASONAL_PRIOR_WEIGHT
    rate = prior * (col("seen") + weight) / (col("n_hours") * prior + weight)
    poisson_median = "if(rate < ln(2), 0D, double(floor(rate + 1 / 3 - 0.02 / rate)))"
    return (
        hourly_counts.withColumn("rate", rate)
        .filter("n_trained IS NULL")
        .selectExpr(
            "table_name", "hour_start", "n_actual", f"{poisson_median} AS n_forecast"
        )
    )


def _compute_hourly_counts(messages: DataFrame, horizon: ForecastHorizon) -> DataFrame:
    """Return zero-filled hourly counts for every table seen in training.

    ``n_trained`` is null from the cutoff onwards.
    """
    start_hour, cutoff_hour, end_hour = (
        clock.epoch_micros(timestamp) // clock.timedelta_to_micros(_HOUR)
        for timestamp in (horizon.start, horizon.cutoff, horizon.end)
    )
    hour = clock.period_index("arrived_at", _HOUR)
    counts = messages.filter(hour.between(start_hour, end_hour - 1)).groupBy(
        "table_name", hour.alias("hour")
    )
    counts = counts.count()
    grid = (
        counts.groupBy("table_name")
        .agg(expr(f"sum(if(hour < {cutoff_hour}, count, 0)) AS n_training"))
        .filter("n_training > 0")
        .selectExpr(
            "table_name", f"explode(sequence({start_hour}L, {end_hour - 1}L)) AS hour"
        )
    )
    local_time = clock.to_local_timestamp(
        col("hour") * clock.timedelta_to_micros(_HOUR), horizon.zone
    )
    return grid.join(counts, ["table_name", "hour"], "left").select(
        "table_name",
        clock.period_start(col("hour"), _HOUR).alias("hour_start"),
        F.hour(local_time).alias("local_hour"),
        (weekday(local_time) >= 5).alias("is_weekend"),
        expr("zeroifnull(count) AS n_actual"),
        expr(f"if(hour < {cutoff_hour}, zeroifnull(count), NULL) AS n_trained"),
    )


def _with_baseline(hourly_counts: DataFrame) -> DataFrame:
    """Add each slot's training median (``expected``) and median absolute deviation (``spread``).

    ``spread`` is floored at the greater of 1 and the Poisson standard deviation.
    """
    slot_window = Window.partitionBy(*_TABLE_SLOT_COLUMNS)
    median_abs_deviation = median(expr("abs(n_trained - expected)")).over(slot_window)
    return hourly_counts.withColumn(
        "expected", median("n_trained").over(slot_window)
    ).withColumn("spread", greatest(lit(1.0), sqrt("expected"), median_abs_deviation))
