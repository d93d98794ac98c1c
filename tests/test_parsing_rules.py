"""Parsing rules of raw vote and catalogue messages on rows built here.

Every line below is made up for the test, including the deliberately broken ones.
"""

import datetime as dt

from reelstats.sources import csv_lines, json_votes


def _lines(spark, lines):
    ts = dt.datetime(2024, 1, 1, 12, 0, 0)
    return spark.createDataFrame([(i, ts, line) for i, line in enumerate(lines)], "seq long, ingest_ts timestamp, line string")


def test_vote_line_reasons(spark):
    lines = [
        "2024-1-5,7,8,4",
        "2024-01-05,7,8,4,extra,fields",
        "2024-01-05,-7,8,0",
        None,
        "",
        "2024-01-05,7,8",
        "date,film_id,user_id,rate",
        "2023-02-30,7,8,4",
        "2024-13-01,7,8,4",
        "2024-01-05T10:00:00,7,8,4",
        "2024-01-05,7,8,4.0",
        "2024-01-05, 7,8,4",
        "2024-01-05,+7,8,4",
        "2024-01-05,7,8,4\r",
        "2024-01-05,7,3000000000,4",
        "2024-01-05,٣,8,4",
        "x2024-01-05,7,8,4",
    ]
    got = {r.seq: (r.reject_reason, r.vote_date, r.movie_id, r.rating) for r in csv_lines.classify_vote_text(_lines(spark, lines)).collect()}
    assert got[0] == (None, dt.date(2024, 1, 5), 7, 4)
    assert got[1][0] is None
    assert got[2] == (None, dt.date(2024, 1, 5), -7, 0)
    assert [got[i][0] for i in range(3, 17)] == [
        "empty",
        "empty",
        "too_few_fields",
        "bad_date",
        "bad_date",
        "bad_date",
        "bad_date",
        "bad_integer",
        "bad_integer",
        "bad_integer",
        "bad_integer",
        "bad_integer",
        "bad_integer",
        "bad_date",
    ]


def test_title_lines_keep_commas(spark):
    lines = ["7,2001,Red, Green", '8,1999," Quoted, Title "\r', "9,NULL,X", "10,1999.0,Y", "﻿ID,Year,Title", "11,2000,", "12,2000"]
    classified = csv_lines.classify_title_lines(_lines(spark, lines))
    got = {r.seq: (r.reject_reason, r.title) for r in classified.collect()}
    assert got[0] == (None, "Red, Green")
    assert got[1] == (None, '" Quoted, Title "\r')
    assert got[2][0] == got[3][0] == got[4][0] == "bad_integer"
    assert got[5][0] == "empty_title"
    assert got[6][0] == "too_few_fields"


def test_json_payload_rules(spark):
    payloads = [
        '{"date":"2024-01-05","movieId":7,"userId":8,"rating":4}',
        '{"rating": 4, "userId": 8, "movieId": 7, "date": "2024-01-05", "device": "web"}',
        '{"date":"2024-01-05","movieId":7,"userId":8,"rating":"4"}',
        '{"date":"2024-01-05","movieId":7,"userId":8,"rating":4.0}',
        '{"date":"2024-01-05","movieId":7,"userId":8,"rating":null}',
        '{"date":"2024-01-05","movieId":7,"rating":4}',
        '{"date":"2024-02-30","movieId":7,"userId":8,"rating":4}',
        '{"date":"2024-01-05","movieId":7,"userId":8,"rating":4',
        "",
        None,
        "[1, 2]",
    ]
    ts = dt.datetime(2024, 1, 1)
    df = spark.createDataFrame([(i, ts, p) for i, p in enumerate(payloads)], "seq long, ingest_ts timestamp, payload string")
    got = {r.seq: r.reject_reason for r in json_votes.classify_vote_payloads(df).collect()}
    assert got[0] is None and got[1] is None
    assert [got[i] for i in range(2, 7)] == ["invalid_field"] * 5
    assert [got[i] for i in range(7, 11)] == ["malformed"] * 4


def test_title_cut_at_first_comma_on_request(spark):
    lines = ["7,2001,Red, Green", "8,2001,Blue"]
    got = {r.seq: r.title for r in csv_lines.classify_title_text(_lines(spark, lines), cut_title_at_comma=True).collect()}
    assert got == {0: "Red", 1: "Blue"}
