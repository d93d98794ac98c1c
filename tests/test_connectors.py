"""Connector mappings: broker records to feed columns, and legacy-encoded catalogue files.

The records and titles below are made up for the tests.
"""

import datetime as dt
import os

from reelstats.session import scratch_path
from reelstats.sources.bulk_csv import load_title_csv_folder
from reelstats.sources.csv_lines import classify_vote_text, valid_votes
from reelstats.sources.topics import records_as_lines, stamp_arrival


def test_broker_records_become_vote_lines(spark):
    ts = dt.datetime(2024, 1, 5, 10)
    records = spark.createDataFrame(
        [(None, bytearray(b"2024-01-05,7,8,4"), 0, 11, ts), (bytearray(b"k"), bytearray(b"2024-01-05,7,9,5"), 1, 11, ts)],
        "key binary, value binary, partition int, offset long, timestamp timestamp",
    )
    lines = records_as_lines(records)
    assert lines.columns == ["seq", "ingest_ts", "msg_key", "line"]
    rows = {r.seq: r for r in lines.collect()}
    assert len(rows) == 2 and rows[11].line == "2024-01-05,7,8,4" and rows[11].msg_key is None
    assert rows[(1 << 40) + 11].msg_key == "k"
    assert valid_votes(classify_vote_text(lines)).count() == 2
    stamped = stamp_arrival(lines.drop("ingest_ts"))
    assert stamped.filter("ingest_ts IS NULL").count() == 0


def test_windows_1250_catalogue_files(spark):
    folder = scratch_path(spark, "cp1250").removeprefix("file:")
    os.makedirs(folder)
    text = "ID,Year,Title\n1,2001,Żółta łódź, część 2\n2,1999,Šťastný\n3,NULL,Broken\n"
    with open(os.path.join(folder, "movie_titles.csv"), "wb") as f:
        f.write(text.encode("cp1250"))
    titles, rejects = load_title_csv_folder(spark, folder)
    got = {r.movie_id: r.title for r in titles.collect()}
    assert got == {1: "Żółta łódź, część 2", 2: "Šťastný"}
    assert [r.reject_reason for r in rejects.collect()] == ["bad_integer"]
