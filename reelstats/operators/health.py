"""Daily health of a message feed: how much arrived, how much twice, how much was unusable."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions.calendar import utc_date


def feed_health(feed: str, messages: DataFrame, classified: DataFrame, reason: str = "reject_reason") -> DataFrame:
    """Messages, redeliveries and rejects of ``feed`` per UTC arrival day.

    ``messages`` is the raw feed; ``classified`` holds one row per message with the column
    ``reason``, null for a usable one.  Copies of a message arrive as identical rows, so they
    count on its own day.
    """
    day = utc_date("ingest_ts").alias("arrival_day")
    rows = messages.groupBy(day).agg(F.count("*").alias("rows"))
    kinds = classified.groupBy(day).agg(F.count("*").alias("message_count"), F.count(reason).alias("rejected_count"))
    return rows.join(kinds, "arrival_day").select(
        F.lit(feed).alias("feed"), "arrival_day", "message_count",
        (F.col("rows") - F.col("message_count")).alias("redelivered_count"), "rejected_count")
