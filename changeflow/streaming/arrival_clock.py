"""Track stream time as the latest arrival time seen, deterministically across batch replays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit, unix_micros

from changeflow.functions.clock import MIN_EPOCH_MICROS
from changeflow.storage.paths import SharedFolder
from changeflow.streaming.runner import JobOptions


class ArrivalClock:
    """Tracks the high-water mark of ``arrived_at`` after each batch, in epoch microseconds."""

    def __init__(self, spark: SparkSession, options: JobOptions):
        self._readings = SharedFolder(spark, options.state_path("notes"))

    def after(self, batch: int) -> int:
        return (
            self._readings.read_json(_clock_state_name(batch))
            if batch >= 0
            else MIN_EPOCH_MICROS
        )

    def advance(self, batch_df: DataFrame, batch: int) -> None:
        if not self._readings.exists(_clock_state_name(batch)):
            max_arrival = greatest(
                F.max(unix_micros("arrived_at")), lit(self.after(batch - 1))
            )
            self._readings.write_json(
                _clock_state_name(batch), batch_df.agg(max_arrival).first()[0]
            )
        # The previous batch is committed, so no replay can need the clock state from before it.
        self._readings.discard(_clock_state_name(batch - 2))


def _clock_state_name(batch: int) -> str:
    return f"clock-after-{batch}"
