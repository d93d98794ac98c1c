"""Sums per voter over stored votes: exact with copies, and in more tasks when there are more votes."""

import datetime as dt

import pytest

from reelstats.operators import dedup, profiles

#: Made-up votes: one message twice, an equal vote as a message of its own, one without a rating.
VOTES = [(1, 7, 1, 4), (1, 7, 1, 4), (2, 7, 1, 4), (3, 7, 2, 5), (4, 7, 2, None), (5, None, 3, 1), (6, None, 3, 0)]


@pytest.fixture
def votes(spark):
    day = dt.date(2024, 10, 5)
    rows = [(s, day, m, u, r) for s, m, u, r in VOTES * 3]
    return spark.createDataFrame(rows, "seq LONG, vote_date DATE, movie_id INT, user_id INT, rating INT")


def test_repeat_voters_are_found_in_tasks_of_bounded_size(votes, capsys, monkeypatch):
    monkeypatch.setattr(dedup, "VOTES_PER_TASK", 1)
    months = profiles.repeat_voter_months(votes)
    assert {tuple(r) for r in months.collect()} == {(7, "2024-10", 1, 1), (None, "2024-10", 1, 1)}
    capsys.readouterr()
    months.explain()
    plan = capsys.readouterr().out
    assert "hashpartitioning(seq" not in plan and f"{len(VOTES) * 3}), REPARTITION_BY_NUM" in plan
