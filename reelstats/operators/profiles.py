"""Profiles and audits of the vote feed: lateness, rating histograms, voter
activity, repeat voters, untitled movies and approximate dashboards.

Every distinct count is written as two groupings of sums, so partial
aggregation runs map-side and a hot movie or power user never arrives at a
task as raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions.calendar import month_start, utc_date, year_month
from reelstats.operators.dedup import counted_votes, distinct_messages
from reelstats.operators.monthly import stored_user_month_totals


def late_vote_profile(votes: DataFrame) -> DataFrame:
    """Vote count per UTC arrival day and lag in days (arrival day minus vote date).

    Counts distinct messages, null ratings included; a negative lag is a vote
    dated after its arrival.
    """
    messages = distinct_messages(votes.select("seq", "ingest_ts", "vote_date"))
    return (
        messages.select(utc_date("ingest_ts").alias("arrival_day"), "vote_date")
        .groupBy("arrival_day", F.datediff("arrival_day", "vote_date").alias("lag_days"))
        .agg(F.count("*").alias("vote_count"))
    )


def rating_distribution(votes: DataFrame) -> DataFrame:
    """Number of counted votes per movie and rating value."""
    counted = counted_votes(votes, "movie_id", "rating")
    return counted.groupBy(F.col("movie_id").cast("long").alias("movie_id"), "rating").agg(
        F.count("*").alias("vote_count")
    )


def voter_monthly_activity(votes: DataFrame) -> DataFrame:
    """Per voter and month: votes cast, distinct movies rated and rating sum."""
    counted = counted_votes(votes, "vote_date", "movie_id", "user_id", "rating")
    per_movie = counted.groupBy("user_id", month_start("vote_date").alias("month"), "movie_id").agg(
        F.count("*").alias("vote_count"), F.sum("rating").alias("rating_sum")
    )
    return per_movie.groupBy("user_id", "month").agg(
        F.sum("vote_count").alias("vote_count"),
        F.count("*").alias("movie_count"),
        F.sum("rating_sum").cast("long").alias("rating_sum"),
    ).select(
        F.col("user_id").cast("long").alias("user_id"),
        year_month("month").alias("year_month"),
        "vote_count",
        "movie_count",
        "rating_sum",
    )


def repeat_voter_months(votes: DataFrame) -> DataFrame:
    """Movie-months where a user voted twice or more: such users and extra votes."""
    per_user = stored_user_month_totals(votes)
    agg = per_user.groupBy("movie_id", "month").agg(
        F.sum((F.col("vote_count") >= 2).cast("long")).alias("repeat_voters"),
        (F.sum("vote_count") - F.count("*")).alias("extra_votes"),
    )
    return agg.filter(F.col("repeat_voters") > 0).select(
        F.col("movie_id").cast("long").alias("movie_id"),
        year_month("month").alias("year_month"),
        "repeat_voters",
        F.col("extra_votes").cast("long").alias("extra_votes"),
    )


def untitled_votes(votes: DataFrame, title_changes: DataFrame) -> DataFrame:
    """Movies with counted votes but no title change: the rows the title join drops.

    Votes are summed per movie before the anti-join, so the join sees one row
    per movie on each side.
    """
    counted = counted_votes(votes, "vote_date", "movie_id")
    per_movie = counted.groupBy("movie_id").agg(
        F.count("*").alias("vote_count"),
        F.min("vote_date").alias("first_vote_date"),
        F.max("vote_date").alias("last_vote_date"),
    )
    titled = title_changes.select("movie_id").distinct()
    return per_movie.join(titled, "movie_id", "left_anti").select(
        F.col("movie_id").cast("long").alias("movie_id"), "vote_count", "first_vote_date", "last_vote_date"
    )


def approx_unique_voters(votes: DataFrame, log2_buckets: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct voters per movie and month.

    Copies of a message cannot change a distinct count, so this skips the
    de-duplication shuffle entirely; sketches merge map-side and the key set is
    exact.  Small groups are counted nearly exactly, and with ``2**14`` buckets the
    standard error of large ones is below 1%.
    """
    counted = votes.filter(F.col("rating").isNotNull()).select("vote_date", "movie_id", "user_id")
    agg = counted.groupBy("movie_id", month_start("vote_date").alias("month")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", log2_buckets)).alias("approx_unique_voters")
    )
    return agg.select(
        F.col("movie_id").cast("long").alias("movie_id"),
        year_month("month").alias("year_month"),
        F.col("approx_unique_voters").cast("double").alias("approx_unique_voters"),
    )


def approx_rating_quantiles(votes: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of each movie's counted ratings.

    ``percentile_approx`` keeps a bounded quantile sketch per movie and merges
    sketches map-side; with ``accuracy=10000`` the rank error is at most
    0.0001 of the movie's votes, well inside a one-percent tolerance.
    """
    counted = counted_votes(votes, "movie_id", "rating")
    q = counted.groupBy("movie_id").agg(
        F.percentile_approx("rating", F.array(F.lit(0.5), F.lit(0.9)), accuracy).alias("q")
    )
    return q.select(
        F.col("movie_id").cast("long").alias("movie_id"),
        F.col("q")[0].cast("int").alias("rating_p50"),
        F.col("q")[1].cast("int").alias("rating_p90"),
    )
