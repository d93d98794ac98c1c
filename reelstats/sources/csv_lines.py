"""Typed ingest of raw CSV messages, with a quarantine of the lines that fail.

Vote lines read ``yyyy-M-d,movie_id,user_id,rating``; fields after the fourth
are ignored.  Catalogue lines read ``movie_id,release_year,title`` and are split
at their first two commas only, so a title keeps its commas, quotes, padding
and trailing characters.  Schemas are declared, never inferred.

Every message (one per ``seq``) gets exactly one outcome: a typed row or a
quarantine row with the first check it fails.  Both come from one classified
DataFrame, so good rows plus rejects always equal the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions.validation import strict_date, strict_int32
from reelstats.operators.dedup import distinct_messages

VOTE_HEADER = "date,film_id,user_id,rate"


def classify_vote_text(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Add typed vote columns and ``reject_reason`` (null for a valid line).

    Reasons, first failing check wins: 'empty' (null or empty), 'too_few_fields'
    (fewer than four comma-separated fields), 'bad_date', 'bad_integer'.
    """
    line = F.col(line_col)
    parts = F.split(line, ",", -1)
    f1, f2, f3, f4 = (F.get(parts, i) for i in range(4))
    typed = df.select(
        "*",
        strict_date(f1).alias("vote_date"),
        strict_int32(f2).alias("movie_id"),
        strict_int32(f3).alias("user_id"),
        strict_int32(f4).alias("rating"),
        F.size(parts).alias("_fields"),
    )
    reason = (
        F.when(line.isNull() | (line == ""), F.lit("empty"))
        .when(F.col("_fields") < 4, F.lit("too_few_fields"))
        .when(F.col("vote_date").isNull(), F.lit("bad_date"))
        .when(
            F.col("movie_id").isNull() | F.col("user_id").isNull() | F.col("rating").isNull(),
            F.lit("bad_integer"),
        )
    )
    return typed.withColumn("reject_reason", reason).drop("_fields")


def classify_vote_lines(vote_lines: DataFrame) -> DataFrame:
    """One classified row per vote message (``seq``)."""
    return classify_vote_text(distinct_messages(vote_lines.select("seq", "ingest_ts", "line")))


def valid_votes(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("reject_reason").isNull()).select(
        "seq", "ingest_ts", "vote_date", "movie_id", "user_id", "rating"
    )


def vote_rejects(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("reject_reason").isNotNull()).select("seq", "ingest_ts", "line", "reject_reason")


def classify_title_lines(title_lines: DataFrame, cut_title_at_comma: bool = False) -> DataFrame:
    """One classified row per catalogue message (``seq``)."""
    return classify_title_text(
        distinct_messages(title_lines.select("seq", "ingest_ts", "line")), cut_title_at_comma=cut_title_at_comma
    )


def classify_title_text(messages: DataFrame, line_col: str = "line", cut_title_at_comma: bool = False) -> DataFrame:
    """Add typed catalogue columns and ``reject_reason`` (null for a valid line).

    Reasons in order: 'empty', 'too_few_fields' (fewer than three fields),
    'bad_integer' (movie_id or release_year), 'empty_title'.  By default the
    title is everything after the second comma; ``cut_title_at_comma`` keeps
    only the text up to the title's own first comma, as older catalogue
    loaders did.
    """
    line = F.col(line_col)
    parts = F.split(line, ",", 3) if not cut_title_at_comma else F.split(line, ",", 4)
    typed = messages.select(
        "*",
        strict_int32(F.get(parts, 0)).alias("movie_id"),
        strict_int32(F.get(parts, 1)).alias("release_year"),
        F.get(parts, 2).alias("title"),
        F.size(parts).alias("_fields"),
    )
    reason = (
        F.when(line.isNull() | (line == ""), F.lit("empty"))
        .when(F.col("_fields") < 3, F.lit("too_few_fields"))
        .when(F.col("movie_id").isNull() | F.col("release_year").isNull(), F.lit("bad_integer"))
        .when(F.col("title") == "", F.lit("empty_title"))
    )
    return typed.withColumn("reject_reason", reason).drop("_fields")


def valid_titles(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("reject_reason").isNull()).select(
        "seq", "ingest_ts", "movie_id", "release_year", "title"
    )


def title_rejects(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("reject_reason").isNotNull()).select("seq", "ingest_ts", "line", "reject_reason")
