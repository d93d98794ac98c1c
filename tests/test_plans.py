"""Physical plans of the headline queries: pushed filters, pruned scans, a broadcast title join, no Python."""

import pytest

from reelstats.plans import batch
from tests.oracle import sf_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def _final_plan(df, capsys) -> str:
    df.collect()
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("name", ["monthly_ratings", "popular_movies", "movie_totals"])
def test_headline_plans(spark, capsys, name):
    plan = _final_plan(getattr(batch, name)(spark, sf_dir("sf0.01")), capsys)
    assert "PushedFilters: [IsNotNull(rating)]" in plan
    assert "BroadcastHashJoin" in plan
    assert not any(node in plan for node in PYTHON_NODES)


def test_votes_scan_reads_only_needed_columns(spark, capsys):
    plan = _final_plan(batch.monthly_ratings(spark, sf_dir("sf0.01")), capsys)
    assert "ReadSchema: struct<seq:bigint,vote_date:date,movie_id:int,user_id:int,rating:int>" in plan


@pytest.mark.parametrize("name", ["monthly_ratings_touched", "popular_movies_touched"])
def test_daily_jobs_push_the_arrival_day_into_the_scan(spark, capsys, name):
    assert "GreaterThanOrEqual(ingest_ts," in _final_plan(getattr(batch, name)(spark, sf_dir("sf0.01")), capsys)
