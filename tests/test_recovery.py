"""Late deliveries, crashes between publishing and committing, strict parsing and large months.

All feeds and messages are made up for the tests; some payloads are broken on purpose.
"""

import datetime as dt
import os
import time
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from reelstats.functions.validation import is_json_object
from reelstats.operators.monthly import monthly_ratings
from reelstats.plans import batch
from reelstats.session import scratch_path
from reelstats.sinks.tables import write_by_month
from reelstats.sources.bulk_csv import load_vote_csv_folder
from reelstats.streaming import monthly, popular


def _local(path: str) -> Path:
    return Path(urlparse(path).path)


def _forget_last_commit(checkpoint: str) -> None:
    """What a crash leaves that comes after the table is published and before Spark records the batch."""
    commits = _local(checkpoint) / "commits"
    last = max(int(p.name) for p in commits.iterdir() if p.name.isdigit())
    for name in (str(last), f".{last}.crc"):
        (commits / name).unlink(missing_ok=True)


def _rows(df, *cols):
    return Counter(tuple(r) for r in df.select(*cols).collect())


def test_only_one_strict_json_object_is_valid(spark):
    good = ['{}', ' {"a": [1, {"b": "]}"}]} ']
    bad = ['{"a":1,"a":2}', None, "", "[]", "1", '{"a":1} x', '{"a":1}{"b":2}', '{"a":1},{"b":2}', "{'a':1}", '{"a":', "{a:1}"]
    rows = spark.createDataFrame([(t,) for t in good + bad], "t string").select("t", is_json_object(F.col("t")).alias("ok")).collect()
    assert {r.t: r.ok for r in rows} == {t: t in good for t in good + bad}


def test_bulk_load_rejects_lines_unchanged(spark):
    root = scratch_path(spark, "bulk")
    lines = ["date,film_id,user_id,rate", "2024-01-01,1,2,3", "2024-01-01,1,2,3\r", "", "2024-01-01,,2,3", "2024-01-02,1,2,3,extra"]
    _local(root).mkdir(parents=True)
    (_local(root) / "part-1.csv").write_bytes("\n".join(lines).encode() + b"\n")
    votes, rejects = load_vote_csv_folder(spark, root)
    assert _rows(votes, "movie_id", "rating") == Counter({(1, 3): 2})
    assert _rows(rejects, "line", "reject_reason") == Counter({("2024-01-01,1,2,3\r", "bad_integer"): 1, ("", "empty"): 1, ("2024-01-01,,2,3", "bad_integer"): 1})


def test_large_month_is_written_by_several_tasks(spark):
    root = scratch_path(spark, "large-month")
    votes = spark.range(400_000).selectExpr("id AS seq", "date'2024-01-05' AS vote_date", "xxhash64(id) AS noise")
    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(key, "512k")
    try:
        write_by_month(votes, root)
    finally:
        spark.conf.unset(key)
    assert len(list((_local(root) / "vote_month=2024-01").glob("part-*"))) > 1


def test_estimated_voters_are_within_a_tenth(spark, data_root):
    d = os.path.join(data_root, "sf0.1")
    exact = batch.monthly_ratings(spark, d).select("movie_id", "year_month", "unique_voter_count")
    both = exact.join(batch.approx_unique_voters(spark, d), ["movie_id", "year_month"])
    assert both.filter(F.abs(F.col("approx_unique_voters") - F.col("unique_voter_count")) > 0.1 * F.col("unique_voter_count")).count() == 0
