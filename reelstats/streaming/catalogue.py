"""The title catalogue maintained from the title change stream.

Each micro-batch upserts the movies it changes into a serving table keyed by
movie, so readers always see a complete catalogue.  The latest change per movie wins by
``(ingest_ts, seq)``, which makes redelivered changes and replays harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reelstats.schemas import CATALOGUE
from reelstats.sinks.serving import ServingTable, newer_rows
from reelstats.streaming.common import consume, trigger_options


def catalogue_table(spark: SparkSession, root: str) -> ServingTable:
    return ServingTable(spark, root, ["movie_id"], CATALOGUE)


def newer_titles(current: DataFrame, changes: DataFrame) -> DataFrame:
    """The latest change per movie that is newer than its row in the current catalogue."""
    return newer_rows(current, changes.select(*CATALOGUE.fieldNames()), ["movie_id"], ["ingest_ts", "seq"])


def start_catalogue(
    changes: DataFrame, root: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Fold the change stream (``seq, ingest_ts, movie_id, release_year, title``) into the catalogue."""
    spark = changes.sparkSession
    table = catalogue_table(spark, root)

    def publish(batch: DataFrame, batch_id: int) -> None:
        if table.applied((checkpoint, batch_id)):
            return consume(batch)
        table.upsert(newer_titles(table.read(), batch), (checkpoint, batch_id))

    return (
        changes.writeStream.foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_options(trigger))
        .start()
    )


def current_titles(spark: SparkSession, root: str) -> DataFrame:
    """``movie_id, release_year, title`` of the latest published catalogue."""
    return catalogue_table(spark, root).read().select("movie_id", "release_year", "title")
