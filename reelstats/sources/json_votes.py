"""Typed ingest of JSON vote messages ``{"date", "movieId", "userId", "rating"}``.

A payload that is null, empty or not a complete JSON object is 'malformed'.
Otherwise each required field must be present and non-null: the date a
'yyyy-MM-dd' string that exists, the ids and rating JSON integers without
quotes, decimal point or exponent, within 32-bit range ('invalid_field').
Unknown extra fields, key order and spacing do not matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstats.functions.validation import ISO_DATE_TEXT, is_json_object, strict_date
from reelstats.operators.dedup import distinct_messages

VOTE_JSON_SCHEMA = T.StructType(
    [
        T.StructField("date", T.StringType()),
        T.StructField("movieId", T.IntegerType()),
        T.StructField("userId", T.IntegerType()),
        T.StructField("rating", T.IntegerType()),
    ]
)


def classify_vote_payloads(df: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Add typed vote columns and ``reject_reason`` (null when valid)."""
    payload = F.col(payload_col)
    parsed = F.from_json(payload, VOTE_JSON_SCHEMA)
    typed = df.select(
        "*",
        is_json_object(payload).alias("_object"),
        parsed.alias("_v"),
    ).select(
        *df.columns,
        "_object",
        strict_date(F.col("_v.date"), ISO_DATE_TEXT, "yyyy-MM-dd").alias("vote_date"),
        F.col("_v.movieId").alias("movie_id"),
        F.col("_v.userId").alias("user_id"),
        F.col("_v.rating").alias("rating"),
    )
    reason = F.when(~F.col("_object"), F.lit("malformed")).when(
        F.col("vote_date").isNull()
        | F.col("movie_id").isNull()
        | F.col("user_id").isNull()
        | F.col("rating").isNull(),
        F.lit("invalid_field"),
    )
    return typed.withColumn("reject_reason", reason).drop("_object")


def classify_vote_json(vote_json: DataFrame) -> DataFrame:
    """One classified row per JSON vote message (``seq``)."""
    return classify_vote_payloads(distinct_messages(vote_json.select("seq", "ingest_ts", "payload")))


def valid_json_votes(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("reject_reason").isNull()).select(
        "seq", "ingest_ts", "vote_date", "movie_id", "user_id", "rating"
    )


def json_vote_rejects(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("reject_reason").isNotNull()).select(
        "seq", "ingest_ts", "payload", "reject_reason"
    )
