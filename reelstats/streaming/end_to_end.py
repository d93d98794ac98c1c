"""The whole streaming job, from raw vote and catalogue lines to both serving tables.

One query for each feed, checkpointed on its own:

* catalogue lines -> quarantine of bad lines + the published catalogue;
* vote lines, each parsed once -> quarantine of bad lines + a month-partitioned landing table + monthly ratings (exact
  distinct voters) and popular movies, each upserted into its serving table.

Every output knows the micro-batches that it holds, so after a stop in the middle of one only what is missing is added.

``run_once`` drains the catalogue feed and then the vote feed; ``start`` runs them side by side for
continuously arriving feeds.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reelstats.plans.jobs import monthly_table, popular_table
from reelstats.sources import csv_lines
from reelstats.streaming.catalogue import catalogue_table, current_titles, newer_titles
from reelstats.streaming.arrivals import new_messages
from reelstats.streaming.common import await_all, trigger_options
from reelstats.streaming.ingest import land_votes, quarantine
from reelstats.streaming.monthly import monthly_updates
from reelstats.streaming.popular import popular_updates


@dataclass
class FeedLayout:
    """Where the job keeps its outputs and checkpoints, all under one root."""

    root: str

    @property
    def catalogue(self) -> str:
        return f"{self.root}/catalogue"

    @property
    def landing(self) -> str:
        return f"{self.root}/landing/votes"

    @property
    def monthly(self) -> str:
        return f"{self.root}/serving/monthly"

    @property
    def popular(self) -> str:
        return f"{self.root}/serving/popular"

    def quarantine(self, feed: str) -> str:
        return f"{self.root}/quarantine/{feed}"

    def checkpoint(self, stage: str) -> str:
        return f"{self.root}/checkpoints/{stage}"


def start_catalogue_from_lines(lines: DataFrame, layout: FeedLayout, trigger: dict | None = None) -> StreamingQuery:
    spark = lines.sparkSession
    table = catalogue_table(spark, layout.catalogue)
    checkpoint = layout.checkpoint("catalogue")

    def apply(batch: DataFrame, batch_id: int) -> None:
        if table.applied((checkpoint, batch_id)):
            return
        messages = new_messages(batch.select("seq", "ingest_ts", "line"), batch_id, f"{checkpoint}/arrivals")
        classified = csv_lines.classify_title_text(messages).persist()
        try:
            quarantine(csv_lines.title_rejects(classified), layout.quarantine("title_lines"), batch_id)
            table.upsert(newer_titles(table.read(), csv_lines.valid_titles(classified)), (checkpoint, batch_id))
        finally:
            classified.unpersist()

    return (
        lines.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_options(trigger))
        .start()
    )


def start_vote_jobs(lines: DataFrame, layout: FeedLayout, *, window_days: int, min_votes: int, min_average: float,
                    trigger: dict | None = None) -> StreamingQuery:
    """Land and quarantine vote lines and keep both serving tables up to date, in one query."""
    spark = lines.sparkSession
    checkpoint = layout.checkpoint("votes")

    def catalogue() -> DataFrame:
        return current_titles(spark, layout.catalogue)

    monthly = monthly_updates(spark, catalogue, monthly_table(spark, layout.monthly), checkpoint)
    popular = popular_updates(catalogue, popular_table(spark, layout.popular), checkpoint, window_days=window_days, min_votes=min_votes,
                              min_average=min_average)

    def apply(batch: DataFrame, batch_id: int) -> None:
        messages = csv_lines.classify_vote_text(new_messages(batch, batch_id, f"{checkpoint}/arrivals")).persist()
        try:
            quarantine(csv_lines.vote_rejects(messages), layout.quarantine("vote_lines"), batch_id)
            votes = csv_lines.valid_votes(messages)
            land_votes(votes, layout.landing, batch_id)
            monthly(votes, batch_id)
            popular(votes, batch_id)
        finally:
            messages.unpersist()

    return (
        lines.select("seq", "ingest_ts", "line").writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_options(trigger))
        .start()
    )


def run_once(vote_lines: DataFrame, title_lines: DataFrame, layout: FeedLayout, *, window_days: int = 30,
             min_votes: int = 100, min_average: float = 4.0) -> None:
    """Drain both feeds, catalogue first."""
    await_all([start_catalogue_from_lines(title_lines, layout)])
    await_all([start_vote_jobs(vote_lines, layout, window_days=window_days, min_votes=min_votes, min_average=min_average)])


def start(vote_lines: DataFrame, title_lines: DataFrame, layout: FeedLayout, *, trigger: dict,
          window_days: int = 30, min_votes: int = 100, min_average: float = 4.0) -> list[StreamingQuery]:
    """Run both queries continuously with the given trigger (e.g. ``{'processingTime': '10 seconds'}``).

    The catalogue messages that are there already are applied first, so that no vote is read before them.
    """
    await_all([start_catalogue_from_lines(title_lines, layout)])
    return [
        start_catalogue_from_lines(title_lines, layout, trigger),
        start_vote_jobs(vote_lines, layout, window_days=window_days, min_votes=min_votes, min_average=min_average, trigger=trigger),
    ]
