"""Batch jobs that write their results: landing tables, quarantines, exports and serving tables.

Every job takes its input folder and output locations as arguments.  Reruns on
the same input leave the outputs unchanged: month partitions are overwritten
in place and serving tables publish a new version with the same rows.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstats.functions.calendar import midnight_utc, month_start
from reelstats.operators import monthly, serving, voter_bitmaps, windows
from reelstats.plans import feeds
from reelstats.sinks.serving import ServingTable
from reelstats.sinks.tables import read_by_month, write_by_month, write_quarantine, write_text_lines
from reelstats.sources import csv_lines, envelopes, json_votes
from reelstats.sources.tables import (
    RATINGS_SNAPSHOT,
    RESULT_CHANGELOG,
    TITLE_CHANGES,
    TITLE_LINES,
    VOTE_JSON,
    VOTE_LINES,
    VOTES,
    read_table,
)
from reelstats.streaming.serving import merge_results, monthly_rows_table, popular_rows_table

MONTHLY_SCHEMA = T.StructType(
    [
        T.StructField("movie_id", T.LongType()),
        T.StructField("year_month", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("vote_count", T.LongType()),
        T.StructField("rating_sum", T.LongType()),
        T.StructField("unique_voter_count", T.LongType()),
    ]
)
MONTHLY_SNAPSHOT_SCHEMA = T.StructType([*MONTHLY_SCHEMA.fields, T.StructField("updated_at", T.TimestampType())])
POPULAR_SCHEMA = T.StructType(
    [
        T.StructField("movie_id", T.LongType()),
        T.StructField("window_start", T.StringType()),
        T.StructField("window_end", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("vote_count", T.LongType()),
        T.StructField("rating_average", T.DoubleType()),
    ]
)
MONTHLY_KEY = ["movie_id", "year_month"]
POPULAR_KEY = ["movie_id", "window_start", "window_end"]

#: Votes in a file of the landing table, about.
VOTES_PER_FILE = 1_000_000


def monthly_table(spark: SparkSession, root: str) -> ServingTable:
    return ServingTable(spark, root, MONTHLY_KEY, MONTHLY_SCHEMA)


def popular_table(spark: SparkSession, root: str) -> ServingTable:
    return ServingTable(spark, root, POPULAR_KEY, POPULAR_SCHEMA)


def dedup_votes_job(spark: SparkSession, data_dir: str, out_path: str) -> None:
    """Write one row per vote message, partitioned by vote month.

    Votes are dealt out by month and message, where copies meet too, so that one shuffle does for both.
    """
    votes = read_table(spark, data_dir, VOTES)
    files = max(1, -(-votes.count() // VOTES_PER_FILE))
    month = votes.withColumn("month", month_start("vote_date")).repartitionByRange(files, "month", "seq")
    write_by_month(month.dropDuplicates(["month", "seq"]).drop("month"), out_path, in_order=True)


def _votes_source(spark: SparkSession, data_dir: str, landing: str | None):
    """The raw vote table, or a de-duplicated landing table (one row per message) when given."""
    if landing:
        return read_by_month(spark, landing), True
    return read_table(spark, data_dir, VOTES), False


def monthly_ratings_job(spark: SparkSession, data_dir: str, serving_root: str, landing: str | None = None) -> int:
    """Publish the monthly ratings as a new version of the monthly serving table.

    With ``landing`` (a table written by ``dedup_votes_job``) the votes are read
    from it and the de-duplication shuffle is skipped.
    """
    votes, unique = _votes_source(spark, data_dir, landing)
    titles = read_table(spark, data_dir, TITLE_CHANGES)
    return monthly_table(spark, serving_root).publish(monthly.monthly_ratings(votes, titles, unique_messages=unique))


def popular_movies_job(
    spark: SparkSession,
    data_dir: str,
    serving_root: str,
    window_days: int = 30,
    min_votes: int = 100,
    min_average: float = 4.0,
    landing: str | None = None,
) -> int:
    """Publish popular movies for ``D``, ``L`` and ``O`` to the popular serving table."""
    votes, unique = _votes_source(spark, data_dir, landing)
    titles = read_table(spark, data_dir, TITLE_CHANGES)
    result = windows.popular_movies(
        votes, titles, window_days=window_days, min_votes=min_votes, min_average=min_average, unique_messages=unique
    )
    return popular_table(spark, serving_root).publish(result)


def touched_months_job(spark: SparkSession, data_dir: str, serving_root: str) -> int:
    """Upsert the movie-months touched on the latest arrival day; other rows stay."""
    votes, titles = read_table(spark, data_dir, VOTES), read_table(spark, data_dir, TITLE_CHANGES)
    touched = monthly.monthly_ratings_touched(votes, titles)
    return monthly_table(spark, serving_root).upsert(touched)


def add_arrivals_job(spark: SparkSession, votes: DataFrame, root: str) -> DataFrame:
    """Add the arrival days that ``root`` lacks to the stored monthly totals; older votes are not read again.

    ``root`` holds a folder of increments per arrival day.  The newest stored day may have been incomplete, so it
    is worked out again and replaced.  Returns the totals of all stored days, titled or not.
    """
    try:
        newest = spark.read.parquet(root).agg(F.max("arrival_day").alias("day")).select(midnight_utc("day").alias("at")).first().at
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        newest = None  # the first run
    arrived = votes if newest is None else votes.filter(F.col("ingest_ts") >= F.lit(newest))
    (voter_bitmaps.daily_increments(arrived).hint("rebalance", "arrival_day").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("arrival_day").parquet(root))
    return voter_bitmaps.merged_totals(spark.read.parquet(root))


def touched_popular_job(spark: SparkSession, data_dir: str, serving_root: str, window_days: int = 30,
                        min_votes: int = 100, min_average: float = 4.0) -> int:
    """Replace the popular rows of every window touched on the latest arrival day; other rows stay."""
    votes, titles = read_table(spark, data_dir, VOTES), read_table(spark, data_dir, TITLE_CHANGES)
    keys, rows = windows.popular_movies_touched(
        votes, titles, window_days=window_days, min_votes=min_votes, min_average=min_average
    )
    return popular_table(spark, serving_root).upsert(rows, keys=keys)


def lines_job(spark: SparkSession, data_dir: str, out_root: str, window_days: int = 30, min_votes: int = 100,
              min_average: float = 4.0) -> None:
    """Raw vote and catalogue lines to quarantines, the monthly and the popular serving tables."""
    vote_classes = csv_lines.classify_vote_lines(read_table(spark, data_dir, VOTE_LINES))
    title_classes = csv_lines.classify_title_lines(read_table(spark, data_dir, TITLE_LINES))
    write_quarantine(csv_lines.vote_rejects(vote_classes), f"{out_root}/quarantine/vote_lines")
    write_quarantine(csv_lines.title_rejects(title_classes), f"{out_root}/quarantine/title_lines")
    votes = csv_lines.valid_votes(vote_classes)
    titles = csv_lines.valid_titles(title_classes)
    monthly_table(spark, f"{out_root}/monthly").publish(monthly.monthly_ratings(votes, titles))
    popular = windows.popular_movies(
        votes, titles, window_days=window_days, min_votes=min_votes, min_average=min_average
    )
    popular_table(spark, f"{out_root}/popular").publish(popular)


def ingest_job(spark: SparkSession, data_dir: str, out_root: str) -> None:
    """Typed landing tables and quarantines for the CSV vote, JSON vote and catalogue feeds."""
    vote_classes = csv_lines.classify_vote_lines(read_table(spark, data_dir, VOTE_LINES))
    write_by_month(csv_lines.valid_votes(vote_classes), f"{out_root}/votes_csv")
    write_quarantine(csv_lines.vote_rejects(vote_classes), f"{out_root}/quarantine/vote_lines")
    json_classes = json_votes.classify_vote_json(read_table(spark, data_dir, VOTE_JSON))
    write_by_month(json_votes.valid_json_votes(json_classes), f"{out_root}/votes_json")
    write_quarantine(json_votes.json_vote_rejects(json_classes), f"{out_root}/quarantine/vote_json")
    title_classes = csv_lines.classify_title_lines(read_table(spark, data_dir, TITLE_LINES))
    csv_lines.valid_titles(title_classes).write.mode("overwrite").parquet(f"{out_root}/title_changes")
    write_quarantine(csv_lines.title_rejects(title_classes), f"{out_root}/quarantine/title_lines")


def bulk_load_job(spark: SparkSession, folder: str, out_root: str):
    """Load a folder of headed CSV vote files into a month-partitioned table; quarantine bad lines.

    Returns the loaded table as written.
    """
    from reelstats.sinks.tables import read_by_month
    from reelstats.sources.bulk_csv import load_vote_csv_folder

    votes, rejects = load_vote_csv_folder(spark, folder)
    write_by_month(votes, f"{out_root}/votes")
    write_quarantine(rejects, f"{out_root}/quarantine")
    return read_by_month(spark, f"{out_root}/votes")


def rating_model_job(spark: SparkSession, data_dir: str, model_path: str):
    """Train the rating predictor on all counted votes and save it for later scoring."""
    from reelstats.operators.models import RatingPredictor

    model = RatingPredictor.fit(read_table(spark, data_dir, VOTES))
    model.save(model_path)
    return model


def export_job(spark: SparkSession, data_dir: str, out_root: str) -> None:
    """Monthly ratings as CSV text files, and both result topics as envelope message folders."""
    write_text_lines(feeds.csv_export(spark, data_dir), f"{out_root}/monthly_csv")
    feeds.envelope_export_monthly(spark, data_dir).write.mode("overwrite").parquet(f"{out_root}/topics/movie-ratings")
    feeds.envelope_export_popular(spark, data_dir).write.mode("overwrite").parquet(f"{out_root}/topics/popular-movies")


def serving_upsert_job(spark: SparkSession, data_dir: str, out_root: str) -> None:
    """Apply the result topics to both serving tables; quarantine unusable messages.

    Rows keep their message's ``ingest_ts`` and ``seq``, so a later run with older messages changes nothing.
    """
    classified = envelopes.classify_envelopes(read_table(spark, data_dir, RESULT_CHANGELOG))
    write_quarantine(envelopes.envelope_failures(classified), f"{out_root}/quarantine/results")
    merge_results(envelopes.envelope_rows(classified), monthly_rows_table(spark, f"{out_root}/monthly"),
                  popular_rows_table(spark, f"{out_root}/popular"))


def serving_merge_job(spark: SparkSession, data_dir: str, out_root: str) -> int:
    """Publish the stored snapshot with newer monthly messages merged in, as a new version."""
    classified = envelopes.classify_envelopes(read_table(spark, data_dir, RESULT_CHANGELOG))
    write_quarantine(envelopes.envelope_failures(classified), f"{out_root}/quarantine/results")
    merged = serving.merge_monthly_snapshot(
        read_table(spark, data_dir, RATINGS_SNAPSHOT), envelopes.envelope_rows(classified)
    )
    table = ServingTable(spark, f"{out_root}/monthly", MONTHLY_KEY, MONTHLY_SNAPSHOT_SCHEMA)
    return table.publish(merged)

