"""Whole jobs that write their tables and quarantines and return what they wrote.

``out_root`` is the folder to write to; without one, a fresh folder under the checkpoint folder is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.operators import erasure, export, monthly, serving, windows
from reelstats.operators.catalogue import latest_offers, master_catalogue
from reelstats.operators.models import BROADCAST_BUDGET_BYTES
from reelstats.operators.scalars import scalar
from reelstats.plans.jobs import MONTHLY_KEY, MONTHLY_SNAPSHOT_SCHEMA, add_arrivals_job
from reelstats.session import scratch_path
from reelstats.sinks.serving import ServingTable
from reelstats.sinks.tables import read_by_month, write_by_month, write_quarantine
from reelstats.sources import catalogue_files, csv_lines, envelopes
from reelstats.sources.envelopes import MONTHLY_TOPIC, POPULAR_TOPIC
from reelstats.sources.tables import RATINGS_SNAPSHOT, RESULT_CHANGELOG, TITLE_CHANGES, TITLE_FILES, TITLE_LINES, VOTE_LINES, VOTES, read_table

#: A requested voter id in a broadcast table.
REQUEST_BYTES = 32


def catalogue_file_load(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """The current title catalogue from downloaded files in Windows-1250, every letter right."""
    root = out_root or scratch_path(spark, "catalogue-files")
    classified = catalogue_files.classify_title_files(read_table(spark, data_dir, TITLE_FILES))
    write_quarantine(catalogue_files.title_file_rejects(classified), f"{root}/quarantine")
    catalogue_files.current_catalogue(classified).write.mode("overwrite").parquet(f"{root}/catalogue")
    return spark.read.parquet(f"{root}/catalogue")


def catalogue_master(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """One catalogue from the typed title changes, the raw catalogue lines and the downloaded files: the newest title wins."""
    root = out_root or scratch_path(spark, "catalogue-master")
    lines = csv_lines.classify_title_lines(read_table(spark, data_dir, TITLE_LINES))
    files = catalogue_files.classify_title_files(read_table(spark, data_dir, TITLE_FILES))
    write_quarantine(csv_lines.title_rejects(lines), f"{root}/quarantine/title_lines")
    write_quarantine(catalogue_files.title_file_rejects(files), f"{root}/quarantine/title_files")
    order = ["ingest_ts", "seq"]
    master_catalogue({
        "title_changes": latest_offers(read_table(spark, data_dir, TITLE_CHANGES).filter("title <> ''"), order),
        "title_lines": latest_offers(csv_lines.valid_titles(lines), order),
        "title_files": catalogue_files.latest_file_titles(files),
    }).write.mode("overwrite").parquet(f"{root}/catalogue")
    return spark.read.parquet(f"{root}/catalogue")


def lines_to_result_topics(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Monthly ratings and popular movies from the raw lines, as key and value messages in a folder per topic."""
    root = out_root or scratch_path(spark, "result-topics")
    vote_classes = csv_lines.classify_vote_lines(read_table(spark, data_dir, VOTE_LINES))
    title_classes = csv_lines.classify_title_lines(read_table(spark, data_dir, TITLE_LINES))
    write_quarantine(csv_lines.vote_rejects(vote_classes), f"{root}/quarantine/vote_lines")
    write_quarantine(csv_lines.title_rejects(title_classes), f"{root}/quarantine/title_lines")
    votes, titles = csv_lines.valid_votes(vote_classes), csv_lines.valid_titles(title_classes)
    months = export.monthly_envelopes(monthly.monthly_ratings(votes, titles, unique_messages=True))
    popular = export.popular_envelopes(windows.popular_movies(votes, titles, unique_messages=True))
    messages = export.topic_messages(months, MONTHLY_TOPIC, "year_month").unionByName(
        export.topic_messages(popular, POPULAR_TOPIC, "window_start"))
    messages.write.mode("overwrite").partitionBy("topic").parquet(f"{root}/topics")
    written = spark.read.schema(messages.schema).parquet(f"{root}/topics")
    return written.select(F.col("topic"), "movie_id", "period", "key", "value")


def monthly_ratings_by_day(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Monthly ratings from stored daily increments: everything before the newest arrival day, then that day added to it."""
    root = f"{out_root or scratch_path(spark, 'daily-increments')}/increments"
    votes = read_table(spark, data_dir, VOTES)
    today = scalar(monthly.start_of_latest_arrival_day(votes), "at")
    add_arrivals_job(spark, votes.filter(F.col("ingest_ts") < today), root)
    totals = add_arrivals_job(spark, votes, root)
    return monthly.shape_monthly(monthly.title_totals(totals, read_table(spark, data_dir, TITLE_CHANGES)))


def serving_daily_upsert(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Daily run of the monthly serving table: upsert the result messages, and log every change by arrival day.

    The first run starts the table from the stored snapshot.  A run writes the rows of changed keys only,
    messages applied before write nothing, and unusable messages go to a quarantine.  The log of a run is
    named after the table version it leads to: a run that stops before that version exists is
    repeated as a whole and writes the same log again.  Returns the log of all runs.
    """
    root = out_root or scratch_path(spark, "daily-upsert")
    table = ServingTable(spark, f"{root}/monthly", MONTHLY_KEY, MONTHLY_SNAPSHOT_SCHEMA)
    if table.latest_version() is None:
        table.publish(read_table(spark, data_dir, RATINGS_SNAPSHOT).distinct())
    classified = envelopes.classify_envelopes(read_table(spark, data_dir, RESULT_CHANGELOG)).persist()
    try:
        write_quarantine(envelopes.envelope_failures(classified), f"{root}/quarantine")
        changes = serving.daily_changes(table.read(), envelopes.envelope_rows(classified))
        log = f"{root}/changes/version={table.latest_version() + 1}"
        changes.write.mode("overwrite").parquet(log)
    finally:
        classified.unpersist()
    written = spark.read.schema(changes.schema).parquet(log)
    table.upsert(serving.latest_per_key(written, MONTHLY_KEY, serving.MONTHLY_VALUE_COLUMNS, ["updated_at"]))
    write_quarantine(table.expired(), f"{root}/expired")
    return spark.read.schema(changes.schema).parquet(f"{root}/changes").select(*changes.columns)


def erase_voters(
    history: str, title_changes: DataFrame, requests: DataFrame, monthly_serving: ServingTable, popular_serving: ServingTable,
    out_root: str, **popular_bounds: float,
) -> DataFrame:
    """Erase the voters in ``requests(user_id)`` from the stored votes and from both serving tables.

    ``history`` is a month-partitioned table with one row per message.  What remains of it is written to
    ``out_root/votes``, and only then are the serving tables corrected, so a run that stopped can be repeated.  Point
    readers to the new history and remove the old one afterwards; this job removes no data that it did not write.
    ``popular_bounds`` are those of ``windows.popular_movies``.  Returns the corrected movie-months; a run
    over the new history finds none.

    The requests are written to ``out_root/requests`` first.  While they are few enough to broadcast, the history is
    filtered where it lies; only more of them make it necessary to shuffle all votes by voter.
    """
    spark = title_changes.sparkSession
    requests.select("user_id").distinct().write.mode("overwrite").parquet(f"{out_root}/requests")
    requests = spark.read.parquet(f"{out_root}/requests")
    few = requests.count() * REQUEST_BYTES <= BROADCAST_BUDGET_BYTES
    requests = F.broadcast(requests) if few else requests
    votes = read_by_month(spark, history)
    erasure.monthly_corrections(votes, title_changes, requests, unique_messages=True).write.mode("overwrite").parquet(f"{out_root}/corrections")
    corrections = spark.read.parquet(f"{out_root}/corrections")
    write_by_month(erasure.without_voters(votes, requests), f"{out_root}/votes", in_order=few)
    remaining = read_by_month(spark, f"{out_root}/votes")
    left = remaining.join(requests, "user_id", "left_semi").limit(1).count()
    if left:
        raise RuntimeError(f"erased voters are still in {out_root}/votes")
    monthly_serving.upsert(corrections.filter("action = 'update'"), keys=corrections)
    touched = corrections.select("movie_id").distinct()
    popular = windows.popular_movies(remaining.join(touched, "movie_id", "left_semi"), title_changes, unique_messages=True, **popular_bounds)
    popular_serving.upsert(popular, keys=popular_serving.read().join(touched, "movie_id", "left_semi"))
    return corrections
