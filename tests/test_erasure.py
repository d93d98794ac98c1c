"""Erasing voters: both serving tables must equal what the history without them gives."""

from collections import Counter

from reelstats.operators.monthly import monthly_ratings
from reelstats.operators.windows import popular_movies
from reelstats.plans import jobs, published
from reelstats.plans.published import erase_voters
from reelstats.session import scratch_path
from reelstats.sinks.tables import read_by_month
from reelstats.sources.tables import read_table
from tests.oracle import sf_dir

BOUNDS = {"window_days": 3, "min_votes": 3, "min_average": 3.5}


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_tables_equal_a_history_without_the_voters(spark):
    d, root = sf_dir("sf0.001"), scratch_path(spark, "erasure-test")
    votes, titles = read_table(spark, d, "movie_votes"), read_table(spark, d, "title_changes")
    jobs.dedup_votes_job(spark, d, f"{root}/history")
    jobs.monthly_ratings_job(spark, d, f"{root}/monthly")
    jobs.popular_movies_job(spark, d, f"{root}/popular", **BOUNDS)
    months, popular = jobs.monthly_table(spark, f"{root}/monthly"), jobs.popular_table(spark, f"{root}/popular")
    requests = votes.filter("user_id % 7 = 0").select("user_id")
    before = popular.read().count()
    corrections = erase_voters(f"{root}/history", titles, requests, months, popular, f"{root}/first", **BOUNDS)
    assert {r.action for r in corrections.select("action").distinct().collect()} == {"update", "delete"}

    kept = votes.filter("user_id % 7 <> 0")
    columns = months.read().columns
    want = _rows(monthly_ratings(kept, titles).select(*columns)), _rows(popular_movies(kept, titles, **BOUNDS))
    assert (_rows(months.read()), _rows(popular.read())) == want and popular.read().count() != before
    assert _rows(read_by_month(spark, f"{root}/first/votes").select("seq")) == _rows(kept.select("seq").distinct())

    again = erase_voters(f"{root}/first/votes", titles, requests, months, popular, f"{root}/second", **BOUNDS)
    assert again.count() == 0 and (_rows(months.read()), _rows(popular.read())) == want


def test_few_requests_leave_the_history_where_it_lies(spark, capsys, monkeypatch):
    d, root = sf_dir("sf0.001"), scratch_path(spark, "erasure-test")
    votes, titles = read_table(spark, d, "movie_votes"), read_table(spark, d, "title_changes")
    jobs.dedup_votes_job(spark, d, f"{root}/history")
    plans, write = [], published.write_by_month

    def explained(df, *args, **options):
        capsys.readouterr()
        df.explain()
        plans.append(capsys.readouterr().out)
        write(df, *args, **options)

    monkeypatch.setattr(published, "write_by_month", explained)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        for run, size in [("few", published.REQUEST_BYTES), ("many", 10**9)]:
            monkeypatch.setattr(published, "REQUEST_BYTES", size)
            tables = jobs.monthly_table(spark, f"{root}/{run}/monthly"), jobs.popular_table(spark, f"{root}/{run}/popular")
            erase_voters(f"{root}/history", titles, votes.filter("user_id % 7 = 0"), *tables, f"{root}/{run}", **BOUNDS)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" not in plans[0] and "SortMergeJoin" in plans[1]
    few, many = (_rows(read_by_month(spark, f"{root}/{run}/votes")) for run in ("few", "many"))
    assert few == many == _rows(votes.filter("user_id % 7 <> 0").distinct())
