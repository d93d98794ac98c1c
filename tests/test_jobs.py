"""Jobs that write tables: reruns leave results unchanged, publishes are atomic versions."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from reelstats.operators import windows
from reelstats.plans import batch, feeds, jobs
from reelstats.session import scratch_path
from reelstats.sinks.tables import read_by_month
from tests.oracle import sf_dir


def _same(a, b):
    cols = a.columns
    return Counter(map(tuple, a.collect())) == Counter(map(tuple, b.select(*cols).collect()))


def test_monthly_job_rerun_is_stable(spark):
    d = sf_dir("sf0.001")
    root = scratch_path(spark, "monthly-serving")
    v0 = jobs.monthly_ratings_job(spark, d, root)
    first = jobs.monthly_table(spark, root).read()
    v1 = jobs.monthly_ratings_job(spark, d, root)
    assert v1 == v0 + 1
    assert _same(first, jobs.monthly_table(spark, root).read())
    assert _same(first, batch.monthly_ratings(spark, d))


def test_replayed_micro_batch_is_a_no_op(spark):
    d = sf_dir("sf0.001")
    table = jobs.monthly_table(spark, scratch_path(spark, "replay"))
    rows = batch.monthly_ratings(spark, d)
    assert table.latest_version() is None and table.read().count() == 0
    table.publish(rows.limit(2))
    table.publish(rows, ("stream", 0))
    table.publish(rows.limit(1), ("stream", 0))
    assert table.latest_version() == 1 and table.applied(("stream", 0)) and not table.applied(("other", 0))
    assert _same(table.read(), rows)


def test_touched_upsert_keeps_other_rows(spark):
    d = sf_dir("sf0.001")
    root = scratch_path(spark, "touched")
    table = jobs.monthly_table(spark, root)
    full = batch.monthly_ratings(spark, d)
    stale = full.withColumn("vote_count", F.lit(-1).cast("long"))
    table.publish(stale)
    jobs.touched_months_job(spark, d, root)
    after = table.read()
    touched = batch.monthly_ratings_touched(spark, d)
    assert touched.count() > 0
    assert _same(after.join(touched.select("movie_id", "year_month"), ["movie_id", "year_month"], "left_semi"), touched)
    untouched = after.join(touched.select("movie_id", "year_month"), ["movie_id", "year_month"], "left_anti")
    assert untouched.filter(F.col("vote_count") != -1).count() == 0
    assert after.count() == full.count()


def test_dedup_job_partitions_by_month(spark):
    d = sf_dir("odd")
    out = scratch_path(spark, "dedup")
    jobs.dedup_votes_job(spark, d, out)
    jobs.dedup_votes_job(spark, d, out)
    back = read_by_month(spark, out)
    assert _same(back.select(*batch.dedup_replayed_votes(spark, d).columns), batch.dedup_replayed_votes(spark, d))


def test_lines_and_serving_jobs(spark):
    d = sf_dir("odd")
    root = scratch_path(spark, "lines")
    jobs.lines_job(spark, d, root, min_votes=3)
    assert _same(jobs.monthly_table(spark, f"{root}/monthly").read(), feeds.lines_to_monthly_ratings(spark, d))
    assert spark.read.parquet(f"{root}/quarantine/vote_lines").count() == feeds.csv_rejects(spark, d).count()
    sroot = scratch_path(spark, "serving")
    jobs.serving_upsert_job(spark, d, sroot)
    jobs.serving_upsert_job(spark, d, sroot)
    assert _same(jobs.monthly_table(spark, f"{sroot}/monthly").read(), feeds.serving_upsert_monthly(spark, d))
    assert _same(jobs.popular_table(spark, f"{sroot}/popular").read(), feeds.serving_upsert_popular(spark, d))
    mroot = scratch_path(spark, "merge")
    jobs.serving_merge_job(spark, d, mroot)
    merged = jobs.ServingTable(spark, f"{mroot}/monthly", jobs.MONTHLY_KEY, jobs.MONTHLY_SNAPSHOT_SCHEMA).read()
    assert _same(merged, feeds.serving_merge_snapshot(spark, d))


def test_touched_popular_job_replaces_touched_windows(spark):
    d = sf_dir("sf0.01")
    root = scratch_path(spark, "touched-popular")
    table = jobs.popular_table(spark, root)
    full = batch.popular_movies(spark, d)
    keys, _rows = windows.popular_movies_touched(
        spark.read.parquet(f"{d}/movie_votes.parquet"), spark.read.parquet(f"{d}/title_changes.parquet")
    )
    stale = keys.limit(5).join(full, ["movie_id", "window_start", "window_end"], "left_anti").select(
        "movie_id", "window_start", "window_end", F.lit("gone").alias("title"), F.lit(1).cast("long").alias("vote_count"),
        F.lit(1.0).alias("rating_average"),
    )
    table.publish(full.unionByName(stale))
    jobs.touched_popular_job(spark, d, root)
    assert _same(table.read(), full)


def test_jobs_on_a_landing_table_skip_dedup_and_agree(spark, capsys):
    d = sf_dir("odd")
    landing = scratch_path(spark, "landing")
    jobs.dedup_votes_job(spark, d, landing)
    root = scratch_path(spark, "from-landing")
    jobs.monthly_ratings_job(spark, d, f"{root}/monthly", landing=landing)
    jobs.popular_movies_job(spark, d, f"{root}/popular", min_votes=3, landing=landing)
    assert _same(jobs.monthly_table(spark, f"{root}/monthly").read(), batch.monthly_ratings(spark, d))
    assert _same(jobs.popular_table(spark, f"{root}/popular").read(), batch.popular_movies(spark, d, min_votes=3))
    from reelstats.operators.monthly import monthly_ratings
    from reelstats.sinks.tables import read_by_month

    df = monthly_ratings(read_by_month(spark, landing), spark.read.parquet(f"{d}/title_changes.parquet"),
                         unique_messages=True)
    df.collect()
    capsys.readouterr()
    df.explain()
    plan = capsys.readouterr().out
    assert "hashpartitioning(seq" not in plan
    assert "hashpartitioning(movie_id" in plan
