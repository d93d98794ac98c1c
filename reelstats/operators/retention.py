"""Cohort retention: of the voters who started in a month, how many vote in each later month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.functions.calendar import month_start, year_month


def voter_retention(votes: DataFrame) -> DataFrame:
    """Active voters per cohort month and months since, with their share of the cohort.

    A voter's cohort is the month of their earliest counted vote.  Copies of a message cannot add a voter
    or a month, so votes are not de-duplicated: they are reduced map-side to one row per voter and month.
    """
    active = votes.filter(F.col("rating").isNotNull()).select("user_id", month_start("vote_date").alias("month")).distinct()
    since = (F.year("month") - F.year("cohort")) * 12 + F.month("month") - F.month("cohort")
    counts = (
        active.withColumn("cohort", F.min("month").over(Window.partitionBy("user_id")))
        .groupBy("cohort", since.alias("months_since")).agg(F.count("*").alias("active_voters"))
    )
    # The whole cohort votes in its first month, so that count is its size.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_voters"))).over(Window.partitionBy("cohort"))
    return counts.withColumn("cohort_size", size).select(
        year_month("cohort").alias("cohort_month"), "months_since", "cohort_size", "active_voters",
        (F.col("active_voters") / F.col("cohort_size")).alias("retention"))
