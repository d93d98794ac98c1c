"""Catalogue files, feed health, result topics and recommendations against plain Python and sibling queries."""

import datetime as dt
import json
import re
from collections import Counter, defaultdict

import pytest
from reelstats.operators.voter_bitmaps import daily_increments, merged_totals
from reelstats.plans import feeds, published
from reelstats.session import scratch_path
from reelstats.sources.catalogue_files import classify_title_files, current_catalogue
from tests.oracle import sf_dir


def _catalogue(files):
    """Latest valid line per movie, decoded by Python's own codec."""
    latest = {}
    for f in sorted(files, key=lambda f: (f.received_ts, f.file_id)):
        for raw in bytes(f.content).split(b"\n"):
            try:
                movie, year, title = raw.decode("cp1250").split(",", 2)
                numbers = [int(n) for n in (movie, year) if n.isascii() and n.removeprefix("-").isdigit()]
            except ValueError:
                continue
            if len(numbers) == 2 and all(-(2**31) <= n < 2**31 for n in numbers) and title:
                latest[numbers[0]] = (numbers[1], title)
    return {(movie, *rest) for movie, rest in latest.items()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_catalogue_files_match_the_codec(spark, folder):
    root = scratch_path(spark, "catalogue-test")
    got = [tuple(r) for r in published.catalogue_file_load(spark, sf_dir(folder), root).collect()]
    files = spark.read.parquet(f"{sf_dir(folder)}/title_files.parquet").collect()
    assert len(got) == len(set(got)) and set(got) == _catalogue(files) and got
    assert spark.read.parquet(f"{root}/quarantine").filter("file_id IS NULL OR reject_reason IS NULL").count() == 0


def test_undefined_bytes_and_missing_line_feeds(spark):
    # Bytes made up for this test: a title with a letter of its own, an undefined byte, no final line feed.
    files = spark.createDataFrame([(1, 1, b"ID,Year,Title\n1,2000,\xa3\xf3d\x9f, \n2,2001,a\x81b\n\n3,2002,c\r"), (2, 2, b"")],
                                  "file_id long, received_ts long, content binary")
    rows = classify_title_files(files)
    assert sorted(map(tuple, current_catalogue(rows).collect())) == [(1, 2000, "Łódź, "), (3, 2002, "c\r")]
    reasons = [(r.position, r.reject_reason) for r in rows.orderBy("position").collect() if r.reject_reason]
    assert reasons == [(0, "bad_integer"), (2, "undefined_byte"), (3, "empty")]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_feed_health_adds_up(spark, folder):
    d = sf_dir(folder)
    report = feeds.feed_health_daily(spark, d).collect()
    assert len({(r.feed, r.arrival_day) for r in report}) == len(report)
    rejects = {"vote_lines": feeds.csv_rejects, "vote_json": feeds.json_rejects, "title_lines": feeds.csv_title_rejects,
               "result_changelog": feeds.envelope_validation}
    for feed, query in rejects.items():
        own = [r for r in report if r.feed == feed]
        table = spark.read.parquet(f"{d}/{feed}.parquet")
        assert sum(r.message_count for r in own) == table.select("seq").distinct().count()
        assert sum(r.message_count + r.redelivered_count for r in own) == table.count()
        assert sum(r.rejected_count for r in own) == query(spark, d).count()


def test_result_topics_hold_the_result_tables(spark):
    d = sf_dir("sf0.01")
    got = published.lines_to_result_topics(spark, d).collect()
    monthly = Counter()
    for r in got:
        key, value = json.loads(r.key)["payload"], json.loads(r.value)["payload"]
        assert key["movieId"] == r.movie_id and r.period == key.get("yearMonth", key.get("windowStart"))
        if r.topic == "movie-ratings":
            monthly[r.movie_id, r.period, value["title"], value["voteCount"], value["ratingSum"], value["uniqueVoterCount"]] += 1
        else:
            assert r.topic == "popular-movies" and value["voteCount"] >= 100 and value["ratingAverage"] >= 4.0
    assert monthly == Counter(map(tuple, feeds.lines_to_monthly_ratings(spark, d).collect())) and monthly


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_master_catalogue_takes_the_newest_offer(spark, folder):
    d, root = sf_dir(folder), scratch_path(spark, "master-test")
    offers = defaultdict(dict)
    changes = spark.read.parquet(f"{d}/title_changes.parquet").filter("title <> ''")
    for source, rows in (("title_changes", changes), ("title_lines", feeds.csv_ingest_titles(spark, d))):
        for r in sorted(rows.collect(), key=lambda r: (r.ingest_ts, r.seq)):
            offers[r.movie_id][source] = (r.ingest_ts, r.release_year, r.title)
    files = sorted(spark.read.parquet(f"{d}/title_files.parquet").collect(), key=lambda f: (f.received_ts, f.file_id))
    for f in files:
        for movie, year, title in _catalogue([f]):
            offers[movie]["title_files"] = (f.received_ts, year, title)
    want = set()
    for movie, found in offers.items():
        newest = max(t for t, _, _ in found.values())
        source = next(s for s in ("title_changes", "title_lines", "title_files") if s in found and found[s][0] == newest)
        want.add((movie, found[source][1], found[source][2], source, newest, len(found), len({title for _, _, title in found.values()})))
    got = [tuple(r) for r in published.catalogue_master(spark, d, root).collect()]
    assert set(got) == want and len(got) == len(want)
    assert spark.read.parquet(f"{root}/quarantine/title_lines").count() == feeds.csv_title_rejects(spark, d).count()
    assert spark.read.parquet(f"{root}/quarantine/title_files").filter("reject_reason IS NULL").count() == 0
