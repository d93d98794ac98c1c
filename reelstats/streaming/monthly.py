"""Monthly ratings maintained from the vote stream, with exact distinct voters.

Totals are kept per movie and month, and every micro-batch adds what it brings:

* each new counted vote adds one vote and its rating;
* the first vote of each (movie, month, user) adds one voter.

Which messages are new is looked up by arrival day and which votes are a voter's first by vote year (``arrivals``).
Both are kept as tables and not as stream state, which would hold every voter in memory.  They never expire:
votes of any age count and totals never close.

Each micro-batch upserts its changed keys, titled by the current catalogue, into the monthly serving table.  Both
tables know the micro-batches that they hold, so a replayed one is a no-op.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from reelstats.functions.calendar import month_start
from reelstats.operators.export import monthly_envelopes
from reelstats.operators.monthly import shape_monthly
from reelstats.sinks.serving import ServingTable
from reelstats.streaming.arrivals import FIRST, arrival_day, named_periods, new_messages, summed_voters
from reelstats.streaming.common import trigger_options
from reelstats.streaming.totals import RunningTotals

TOTALS = T.StructType(
    [
        T.StructField("movie_id", T.IntegerType()),
        T.StructField("month", T.DateType()),
        T.StructField("vote_count", T.LongType()),
        T.StructField("rating_sum", T.LongType()),
        T.StructField("unique_voter_count", T.LongType()),
    ]
)


def counted_year() -> Column:
    """The year of a vote that counts."""
    return F.when(F.col("rating").isNotNull(), F.year("vote_date"))


def monthly_increments(votes: DataFrame, batch_id: int, voters: str, *latest: str, years: str | None = None) -> DataFrame:
    """What the new ``votes`` of a micro-batch add to the totals of movies and months, a row per voter.

    ``voters`` is the folder where voters are kept.  Of the columns ``latest`` the greatest value is returned.
    ``years`` are the ``named_periods`` of ``counted_year`` in the micro-batch.  If they are not given, ``votes`` is
    worked out once more to find them.
    """
    counted = votes.filter(F.col("rating").isNotNull()).select("movie_id", month_start("vote_date").alias("month"), "user_id", "rating", *latest)
    sums = {"vote_count": F.count("rating"), "rating_sum": F.sum("rating").cast("long"), **{name: F.max(name) for name in latest}}
    summed = summed_voters(counted, ["movie_id", "month", "user_id"], sums, batch_id, voters, F.year("month"), years)
    return summed.select("movie_id", "month", "vote_count", "rating_sum", F.col(FIRST).cast("long").alias("unique_voter_count"), *latest)


def write_changelog(rows: DataFrame, changelog: str, batch_id: int) -> None:
    """Append one enveloped message per changed key under the batch's own folder."""
    msgs = monthly_envelopes(rows).withColumn("batch_id", F.lit(batch_id).cast("long"))
    msgs.write.mode("overwrite").parquet(f"{changelog}/batch={batch_id:012d}")


def read_changelog_latest(spark, changelog: str) -> DataFrame:
    """The changelog reduced to its last message per key (a later batch wins)."""
    msgs = spark.read.parquet(changelog)
    latest = msgs.groupBy("movie_id", "year_month").agg(
        F.max_by(F.struct("msg_key", "msg_value"), F.col("batch_id")).alias("m")
    )
    return latest.select("movie_id", "year_month", "m.msg_key", "m.msg_value")


def monthly_updates(
    spark: SparkSession,
    catalogue: Callable[[], DataFrame],
    table: ServingTable,
    checkpoint: str,
    *,
    changelog: str | None = None,
    legacy_label: bool = False,
) -> Callable[..., None]:
    """A function of ``(new votes, batch id)`` that brings totals and serving table up to date.

    It also takes the years of the votes, if they are known (see ``monthly_increments``).
    """
    totals = RunningTotals(spark, f"{checkpoint}/totals", ["movie_id", "month"], TOTALS)

    def apply(votes: DataFrame, batch_id: int, years: str | None = None) -> None:
        source = (checkpoint, batch_id)
        if table.applied(source):
            return
        sums = totals.add(monthly_increments(votes, batch_id, f"{checkpoint}/voters", years=years), source)
        rows = shape_monthly(sums.join(catalogue().select("movie_id", "title"), "movie_id"), legacy_label)
        if not changelog:
            table.upsert(rows, source)
            return
        rows = rows.persist()
        try:
            write_changelog(rows, changelog, batch_id)
            table.upsert(rows, source)
        finally:
            rows.unpersist()

    return apply


def start_monthly_serving(
    votes: DataFrame,
    catalogue: Callable[[], DataFrame],
    table: ServingTable,
    checkpoint: str,
    *,
    changelog: str | None = None,
    legacy_label: bool = False,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Upsert each micro-batch's changed monthly rows into ``table``.

    ``catalogue()`` is called in every micro-batch and returns the current
    ``movie_id, title``, so renames reach the rows updated afterwards.
    """
    update = monthly_updates(votes.sparkSession, catalogue, table, checkpoint, changelog=changelog, legacy_label=legacy_label)

    def apply(batch: DataFrame, batch_id: int) -> None:
        if table.applied((checkpoint, batch_id)):
            return
        days, years = named_periods(batch, arrival_day(), counted_year())
        update(new_messages(batch, batch_id, f"{checkpoint}/arrivals", days=days), batch_id, years)

    return (
        votes.writeStream.outputMode("append")
        .foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_options(trigger))
        .start()
    )
