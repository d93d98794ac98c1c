"""Exact distinct voters that add up: monthly totals kept as mergeable bitmaps of voter ids.

Sums of distinct counts are wrong, since a voter may return on another day.  A bitmap has one bit per voter id, so
the bitmaps of several days merge into the bitmap of all of them, and a daily run never reads older votes.  Ids are cut
into buckets of 64, whose bitmap is one long: scattered ids take no more room than a row each, neighbouring ids share one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions.calendar import month_start, utc_date
from reelstats.operators.dedup import counted_votes

MONTH = ["movie_id", "month"]


def daily_increments(votes: DataFrame) -> DataFrame:
    """Counted votes per arrival day, movie, month and bucket of voter ids, with the bitmap of the voters.

    Copies of a message share its arrival instant, so each day stands for itself.
    """
    counted = counted_votes(votes, "ingest_ts", "vote_date", "movie_id", "user_id", "rating")
    bucket = F.shiftright("user_id", 6).alias("bucket")
    bit = F.coalesce(F.expr("shiftleft(1L, user_id & 63)"), F.lit(0).cast("long"))
    return counted.groupBy(utc_date("ingest_ts").alias("arrival_day"), "movie_id", month_start("vote_date").alias("month"), bucket).agg(
        F.count("*").alias("vote_count"), F.sum("rating").cast("long").alias("rating_sum"),
        F.bit_or(bit).alias("voters"))


def merged_totals(increments: DataFrame) -> DataFrame:
    """``movie_id, month, vote_count, rating_sum, unique_voter_count`` over all ``increments``."""
    buckets = increments.groupBy(*MONTH, "bucket").agg(
        F.sum("vote_count").alias("vote_count"), F.sum("rating_sum").alias("rating_sum"),
        F.bit_count(F.bit_or("voters")).alias("voters"))
    return buckets.groupBy(*MONTH).agg(F.sum("vote_count").alias("vote_count"), F.sum("rating_sum").alias("rating_sum"),
                                       F.sum("voters").alias("unique_voter_count"))
