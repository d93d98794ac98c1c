"""Raw-feed ingest, quarantine, envelope and serving queries against their reference SQL."""

import pytest
from tests.oracle import sf_dir

FEED_QUERIES = [
    "csv_ingest_votes",
    "csv_rejects",
    "csv_ingest_titles",
    "csv_title_rejects",
    "json_ingest",
    "json_rejects",
    "envelope_ingest",
    "envelope_validation",
    "serving_upsert_monthly",
    "serving_upsert_popular",
    "serving_merge_snapshot",
    "serving_reconcile",
    "serving_database_upsert",
    "csv_export",
    "lines_to_monthly_ratings",
]


def test_every_message_has_one_outcome(spark):
    from reelstats.sources import csv_lines, json_votes
    from reelstats.sources.tables import read_table

    d = sf_dir("odd")
    for table, classify in [
        ("vote_lines", csv_lines.classify_vote_lines),
        ("title_lines", csv_lines.classify_title_lines),
        ("vote_json", json_votes.classify_vote_json),
    ]:
        src = read_table(spark, d, table)
        classified = classify(src)
        assert classified.count() == src.select("seq").distinct().count()
        assert classified.select("seq").distinct().count() == classified.count()
