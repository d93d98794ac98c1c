"""Exports of result rows: unquoted CSV lines, plain JSON and envelopes.

All are column expressions over the result DataFrame, so exports run inside
the same whole-stage-generated stage as the final projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions.envelope import MONTHLY_KEY, MONTHLY_VALUE, POPULAR_KEY, POPULAR_VALUE, envelope


def _year_and_month(year_month_col: str = "year_month"):
    label = F.col(year_month_col)
    return F.substring(label, 1, 4).cast("int"), F.substring(label, 6, 2).cast("int")


def monthly_csv_lines(monthly: DataFrame) -> DataFrame:
    """``movie_id, year_month, line`` with 'year,month,title,votes,sum,voters'.

    The month is one-based without padding.  Nothing is quoted or escaped: a
    title with commas or quotes is written as it is.
    """
    year, month = _year_and_month()
    line = F.concat_ws(
        ",",
        year.cast("string"),
        month.cast("string"),
        F.col("title"),
        F.col("vote_count").cast("string"),
        F.col("rating_sum").cast("string"),
        F.col("unique_voter_count").cast("string"),
    )
    return monthly.select("movie_id", "year_month", line.alias("line"))


def monthly_json(monthly: DataFrame) -> DataFrame:
    """``movie_id, year_month, json`` with the record fields year, month, title and the measures."""
    year, month = _year_and_month()
    record = F.struct(
        year.alias("year"),
        month.alias("month"),
        F.col("title").alias("title"),
        F.col("vote_count").alias("voteCount"),
        F.col("rating_sum").alias("ratingSum"),
        F.col("unique_voter_count").alias("uniqueVoterCount"),
    )
    return monthly.select("movie_id", "year_month", F.to_json(record).alias("json"))


def monthly_envelopes(monthly: DataFrame) -> DataFrame:
    """Monthly rows as schema-carrying key and value messages."""
    return monthly.select(
        "movie_id", "year_month", envelope(MONTHLY_KEY).alias("msg_key"), envelope(MONTHLY_VALUE).alias("msg_value")
    )


def popular_envelopes(popular: DataFrame) -> DataFrame:
    """Popular-movie rows as schema-carrying key and value messages."""
    return popular.select(
        "movie_id",
        "window_start",
        "window_end",
        envelope(POPULAR_KEY).alias("msg_key"),
        envelope(POPULAR_VALUE).alias("msg_value"),
    )


def topic_messages(envelopes: DataFrame, topic: str, period_col: str) -> DataFrame:
    """Enveloped rows as messages for ``topic``: the ``topic``, ``key`` and ``value`` columns that Spark's
    Kafka writer takes, with the movie and period they are about."""
    return envelopes.select(
        F.lit(topic).alias("topic"), "movie_id", F.col(period_col).alias("period"),
        F.col("msg_key").alias("key"), F.col("msg_value").alias("value"),
    )
