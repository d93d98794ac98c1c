"""Queries over the raw message feeds: CSV and JSON ingest, quarantines,
result envelopes, exports and serving-table maintenance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelstats.operators import export, monthly, serving, windows
from reelstats.operators.health import feed_health
from reelstats.operators.titles import latest_titles
from reelstats.sinks import database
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


def csv_ingest_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed votes from the valid raw CSV vote messages, one per message."""
    return csv_lines.valid_votes(csv_lines.classify_vote_lines(read_table(spark, data_dir, VOTE_LINES)))


def csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vote lines that fail parsing, with the first failing check."""
    return csv_lines.vote_rejects(csv_lines.classify_vote_lines(read_table(spark, data_dir, VOTE_LINES)))


def csv_ingest_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed title changes from valid catalogue lines, commas in titles kept."""
    return csv_lines.valid_titles(csv_lines.classify_title_lines(read_table(spark, data_dir, TITLE_LINES)))


def csv_title_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue lines that fail parsing, with the first failing check."""
    return csv_lines.title_rejects(csv_lines.classify_title_lines(read_table(spark, data_dir, TITLE_LINES)))


def json_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed votes from valid JSON vote messages."""
    return json_votes.valid_json_votes(json_votes.classify_vote_json(read_table(spark, data_dir, VOTE_JSON)))


def json_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """JSON vote messages that are malformed or carry an invalid field."""
    return json_votes.json_vote_rejects(json_votes.classify_vote_json(read_table(spark, data_dir, VOTE_JSON)))


def envelope_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of the usable result messages of both topics."""
    return envelopes.envelope_rows(envelopes.classify_envelopes(read_table(spark, data_dir, RESULT_CHANGELOG)))


def envelope_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Result messages that cannot be applied, with the failing side."""
    return envelopes.envelope_failures(envelopes.classify_envelopes(read_table(spark, data_dir, RESULT_CHANGELOG)))


def _monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly.monthly_ratings(read_table(spark, data_dir, VOTES), read_table(spark, data_dir, TITLE_CHANGES))


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly ratings as unquoted CSV lines."""
    return export.monthly_csv_lines(_monthly(spark, data_dir))


def json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly ratings as plain JSON records."""
    return export.monthly_json(_monthly(spark, data_dir))


def envelope_export_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly ratings as schema-carrying key and value messages."""
    return export.monthly_envelopes(_monthly(spark, data_dir))


def envelope_export_popular(spark: SparkSession, data_dir: str) -> DataFrame:
    """Popular movies (30 days, 100 votes, mean 4.0) as schema-carrying messages."""
    popular = windows.popular_movies(read_table(spark, data_dir, VOTES), read_table(spark, data_dir, TITLE_CHANGES))
    return export.popular_envelopes(popular)


def _results(spark: SparkSession, data_dir: str) -> DataFrame:
    return envelopes.envelope_rows(envelopes.classify_envelopes(read_table(spark, data_dir, RESULT_CHANGELOG)))


def serving_upsert_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly serving table from the results topic, last message per key."""
    return serving.upsert_monthly(_results(spark, data_dir))


def serving_upsert_popular(spark: SparkSession, data_dir: str) -> DataFrame:
    """Popular serving table from the results topic, mean rounded to two decimals."""
    return serving.upsert_popular(_results(spark, data_dir))


def serving_database_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of both relational serving tables after all result messages; ``database.write_rows`` upserts them."""
    fitting = database.with_misfit(_results(spark, data_dir)).filter("misfit IS NULL")
    return database.database_rows(fitting)


def serving_merge_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored monthly serving table with the newer monthly messages merged in."""
    return serving.merge_monthly_snapshot(read_table(spark, data_dir, RATINGS_SNAPSHOT), _results(spark, data_dir))


def serving_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys where the stored monthly serving table and recomputed totals disagree."""
    return serving.reconcile_monthly(read_table(spark, data_dir, RATINGS_SNAPSHOT), _monthly(spark, data_dir))


def lines_to_monthly_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly ratings built straight from the raw vote and catalogue lines."""
    votes = csv_lines.valid_votes(csv_lines.classify_vote_lines(read_table(spark, data_dir, VOTE_LINES)))
    titles = csv_lines.valid_titles(csv_lines.classify_title_lines(read_table(spark, data_dir, TITLE_LINES)))
    return monthly.monthly_ratings(votes, titles, unique_messages=True)


def feed_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages, redeliveries and rejected messages per raw feed and UTC arrival day."""
    votes, payloads, titles, results = (read_table(spark, data_dir, t) for t in (VOTE_LINES, VOTE_JSON, TITLE_LINES, RESULT_CHANGELOG))
    return (
        feed_health(VOTE_LINES, votes, csv_lines.classify_vote_lines(votes))
        .unionByName(feed_health(VOTE_JSON, payloads, json_votes.classify_vote_json(payloads)))
        .unionByName(feed_health(TITLE_LINES, titles, csv_lines.classify_title_lines(titles)))
        .unionByName(feed_health(RESULT_CHANGELOG, results, envelopes.classify_envelopes(results), "reason"))
    )
