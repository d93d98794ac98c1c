"""Exports: CSV lines, plain JSON and envelopes survive a round trip."""

import json

from reelstats.operators import export
from reelstats.plans import batch, feeds
from tests.oracle import sf_dir


def test_envelope_layout(spark):
    row = feeds.envelope_export_monthly(spark, sf_dir("sf0.001")).first()
    key = json.loads(row.msg_key)
    value = json.loads(row.msg_value)
    assert key["schema"]["name"] == "movie-rating-result-key"
    assert [f["field"] for f in key["schema"]["fields"]] == ["movieId", "yearMonth"]
    assert [f["type"] for f in value["schema"]["fields"]] == ["string", "int64", "int64", "int64"]
    assert all(f["optional"] is False for f in value["schema"]["fields"]) and value["schema"]["optional"] is False
    assert key["payload"] == {"movieId": row.movie_id, "yearMonth": row.year_month}


def test_json_export_fields(spark):
    rows = feeds.json_export(spark, sf_dir("sf0.001")).collect()
    m = {(r.movie_id, r.year_month): r for r in batch.monthly_ratings(spark, sf_dir("sf0.001")).collect()}
    for r in rows:
        rec = json.loads(r.json)
        src = m[(r.movie_id, r.year_month)]
        assert set(rec) == {"year", "month", "title", "voteCount", "ratingSum", "uniqueVoterCount"}
        assert f"{rec['year']:04d}-{rec['month']:02d}" == r.year_month
        assert (rec["title"], rec["voteCount"], rec["ratingSum"], rec["uniqueVoterCount"]) == (
            src.title, src.vote_count, src.rating_sum, src.unique_voter_count
        )


def test_csv_line_is_unquoted(spark):
    df = spark.createDataFrame(
        [(7, "2022-05", 'Red, "Green"', 3, 11, 2), (8, "2022-10", "Blue", 1, 5, 1)],
        "movie_id long, year_month string, title string, vote_count long, rating_sum long, unique_voter_count long",
    )
    lines = {r.movie_id: r.line for r in export.monthly_csv_lines(df).collect()}
    assert lines == {7: '2022,5,Red, "Green",3,11,2', 8: "2022,10,Blue,1,5,1"}
