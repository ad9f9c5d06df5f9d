"""Convert change events into chat alert messages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, struct

from changeflow.functions.json_values import to_json
from changeflow.operators.envelopes import row_image_json

DEFAULT_MENTIONS = ("oncall", "@all")
MESSAGE_SCHEMA = (
    "msgtype STRING, text STRUCT<content: STRING, mentioned_list: ARRAY<STRING>>"
)


def after_image(changes: DataFrame) -> DataFrame:
    """Add each parsed envelope's after image as JSON ``content``. Drop deletes, which have none."""
    return changes.filter("op <> 'd'").withColumn("content", row_image_json("after"))


def with_alert_payload(
    df: DataFrame, mentions: Sequence[str] = DEFAULT_MENTIONS
) -> DataFrame:
    """Add ``body``: a single-line JSON text message containing ``content`` and the mentions."""
    mentioned_list = lit(list(mentions)).cast("array<string>").alias("mentioned_list")
    message = struct(
        lit("text").alias("msgtype"), struct("content", mentioned_list).alias("text")
    )
    return df.withColumn("body", to_json(message))
