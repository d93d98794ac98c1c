"""Erasing voters: the vote history without them, and what that changes in the monthly totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions.calendar import year_month
from reelstats.operators.monthly import title_totals, user_month_totals


def without_voters(votes: DataFrame, requests: DataFrame) -> DataFrame:
    """``votes`` without any vote of the voters in ``requests(user_id)``, counted or not."""
    return votes.join(requests.select("user_id").distinct(), "user_id", "left_anti").select(*votes.columns)


def monthly_corrections(votes: DataFrame, title_changes: DataFrame, requests: DataFrame, unique_messages: bool = False) -> DataFrame:
    """One row per titled movie-month that holds a counted vote of a voter in ``requests(user_id)``.

    ``action`` is 'update' with the totals of the other voters, or 'delete' with null totals if nobody else voted.
    ``removed_votes`` counts the votes that go.  Votes are summed per voter first, so erased and remaining voters of
    a movie-month are told apart in one pass and no movie-month is gathered.
    """
    erased = requests.select("user_id").distinct().withColumn("erased", F.lit(True))
    per_user = user_month_totals(votes, unique_messages).join(erased, "user_id", "left")
    stays = F.col("erased").isNull()
    totals = per_user.groupBy("movie_id", "month").agg(
        F.sum(F.when(stays, F.col("vote_count"))).alias("vote_count"),
        F.sum(F.when(stays, F.col("rating_sum"))).cast("long").alias("rating_sum"),
        F.count(F.when(stays, F.lit(1))).alias("voters"),
        F.sum(F.when(~stays, F.col("vote_count"))).alias("removed_votes"),
    ).filter("removed_votes > 0")
    remains = F.col("voters") > 0
    return title_totals(totals, title_changes).select(
        F.col("movie_id").cast("long").alias("movie_id"), year_month("month").alias("year_month"),
        F.when(remains, F.lit("update")).otherwise(F.lit("delete")).alias("action"), "title", "vote_count", "rating_sum",
        F.when(remains, F.col("voters")).alias("unique_voter_count"), "removed_votes")
