"""Movie scores from the newest opinion of every voter, maintained from the vote stream.

A voter's newest rating of a movie replaces the earlier ones.  A table holds the standing vote of each voter and movie.
Each micro-batch joins its votes to it: where a newer one comes, the movie's running totals change by the difference.
A vote that comes late but is older than the standing one changes nothing, and neither does a redelivered one.
Standing votes never expire: no vote is too old to count.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from reelstats.sinks.serving import ServingTable
from reelstats.streaming.common import trigger_options
from reelstats.streaming.totals import RunningTotals

SCORES = T.StructType(
    [
        T.StructField("movie_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("voter_count", T.LongType()),
        T.StructField("rating_sum", T.LongType()),
        T.StructField("rating_average", T.DoubleType()),
    ]
)
TOTALS = T.StructType([T.StructField(name, T.LongType()) for name in ("movie_id", "voter_count", "rating_sum")])
#: A vote: what makes it newer than another, and its rating.
VOTE = ["day", "at", "seq", "rating"]
PAIR = ["movie_id", "user_id"]
STANDING = T.StructType([
    *[T.StructField(name, T.LongType()) for name in PAIR],
    T.StructField("newest", T.StructType([T.StructField(name, T.LongType()) for name in VOTE])),
])


def scores_table(spark: SparkSession, root: str) -> ServingTable:
    return ServingTable(spark, root, ["movie_id"], SCORES)


def newest_votes(votes: DataFrame) -> DataFrame:
    """``movie_id, user_id, newest``: the newest counted vote of each voter and movie in ``votes``."""
    day_at_seq = (F.unix_date("vote_date").cast("long"), F.unix_micros("ingest_ts"), F.col("seq").cast("long"))
    vote = F.struct(*[value.alias(name) for name, value in zip(VOTE, (*day_at_seq, F.col("rating").cast("long")))])
    counted = votes.filter(F.col("rating").isNotNull())
    return counted.groupBy(F.col("movie_id").cast("long").alias("movie_id"), F.col("user_id").cast("long").alias("user_id")).agg(F.max(vote).alias("newest"))


def replaced_votes(newest: DataFrame, standing: DataFrame) -> DataFrame:
    """Those of the ``newest`` votes that are newer than the ``standing`` one, with what they replace as ``old``."""
    known = standing.withColumnRenamed("newest", "old")
    order = lambda vote: F.struct(*[F.col(f"{vote}.{name}") for name in VOTE[:3]])
    return newest.join(known, PAIR, "left").filter(F.col("old").isNull() | (order("newest") > order("old")))


def opinion_changes(replaced: DataFrame) -> DataFrame:
    """``movie_id, voter_count, rating_sum``: changes of the movies' totals; a replaced rating is withdrawn."""
    return replaced.select(
        "movie_id", F.col("old").isNull().cast("long").alias("voter_count"),
        (F.col("newest.rating") - F.coalesce("old.rating", F.lit(0))).alias("rating_sum"))


def start_latest_opinions(
    votes: DataFrame, catalogue: Callable[[], DataFrame], table: ServingTable, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Upsert the scores of the movies that each micro-batch changes into ``table``, titled by the current catalogue."""
    spark = votes.sparkSession
    totals = RunningTotals(spark, f"{checkpoint}/totals", ["movie_id"], TOTALS)
    standing = ServingTable(spark, f"{checkpoint}/standing", PAIR, STANDING)

    def apply(batch: DataFrame, batch_id: int) -> None:
        source = (checkpoint, batch_id)
        if standing.applied(source):
            return
        replaced = replaced_votes(newest_votes(batch), standing.read(by_key=True)).persist()
        try:
            titles = catalogue().select(F.col("movie_id").cast("long").alias("movie_id"), "title")
            scores = totals.add(opinion_changes(replaced), source).join(titles, "movie_id")
            table.upsert(scores.withColumn("rating_average", F.col("rating_sum") / F.col("voter_count")), source)
            # last, so that a micro-batch that stopped before finds the same votes to replace
            standing.upsert(replaced.select(*PAIR, "newest"), source)
        finally:
            replaced.unpersist()

    return (
        votes.writeStream.outputMode("append").foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_options(trigger))
        .start()
    )
