"""Continuous ingest of raw vote and catalogue messages with quarantine.

One query reads a feed, parses each new message once and routes it: valid votes go to a landing table partitioned by
vote month, rejects with their reason to a quarantine table.  Redelivered messages are recognised by ``arrivals``.
Each micro-batch writes folders of its own, which it replaces if it is processed again, so every message lands
exactly once in one of the two tables, also across restarts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelstats.functions.calendar import year_month
from reelstats.sinks.tables import MONTH_PARTITION
from reelstats.sources import csv_lines, json_votes
from reelstats.streaming.arrivals import BATCH, new_messages
from reelstats.streaming.common import trigger_options


def land_votes(votes: DataFrame, path: str, batch_id: int) -> None:
    """Write a micro-batch's votes by vote month, in place of what an earlier attempt at it wrote."""
    placed = votes.withColumns({MONTH_PARTITION: year_month("vote_date"), BATCH: F.lit(batch_id).cast("long")})
    (
        placed.hint("rebalance", MONTH_PARTITION)
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(MONTH_PARTITION, BATCH).parquet(path)
    )


def quarantine(rejects: DataFrame, path: str, batch_id: int) -> None:
    """Write a micro-batch's rejected messages to its own folder."""
    rejects.write.mode("overwrite").parquet(f"{path}/{BATCH}={batch_id:012d}")


def _start_router(messages: DataFrame, classify: Callable, valid: Callable, rejected: Callable, landing: str, rejects: str, checkpoint: str,
                  trigger: dict | None) -> StreamingQuery:
    def route(batch: DataFrame, batch_id: int) -> None:
        classified = classify(new_messages(batch, batch_id, f"{checkpoint}/arrivals")).persist()
        try:
            land_votes(valid(classified), landing, batch_id)
            quarantine(rejected(classified), rejects, batch_id)
        finally:
            classified.unpersist()

    return messages.writeStream.foreachBatch(route).option("checkpointLocation", checkpoint).trigger(**trigger_options(trigger)).start()


def start_vote_line_ingest(lines: DataFrame, landing: str, rejects: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Typed votes to ``landing`` (by month) and rejected lines to ``rejects``."""
    return _start_router(lines.select("seq", "ingest_ts", "line"), csv_lines.classify_vote_text, csv_lines.valid_votes, csv_lines.vote_rejects,
                         landing, rejects, checkpoint, trigger)


def start_json_vote_ingest(messages: DataFrame, landing: str, rejects: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Typed votes from JSON messages to ``landing`` (by month) and invalid messages to ``rejects``."""
    return _start_router(messages.select("seq", "ingest_ts", "payload"), json_votes.classify_vote_payloads, json_votes.valid_json_votes,
                         json_votes.json_vote_rejects, landing, rejects, checkpoint, trigger)


def read_landing(spark: SparkSession, path: str) -> DataFrame:
    """All votes landed so far."""
    return spark.read.parquet(path).drop(MONTH_PARTITION, BATCH)
