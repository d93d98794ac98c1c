"""Batch queries over the stored vote feed and title catalogue.

Each function reads the tables it needs from ``data_dir`` and returns the
result DataFrame without running it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.functions.calendar import legacy_year_month, month_start_millis, year_month
from reelstats.operators import lanes, monthly, profiles, titles, windows
from reelstats.operators.dedup import distinct_messages
from reelstats.operators.retention import voter_retention as retention
from reelstats.sources.tables import TITLE_CHANGES, VOTES, read_table


def _votes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, VOTES)


def _titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TITLE_CHANGES)


def monthly_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per titled movie and month: title, votes, rating sum, exact distinct voters."""
    return monthly.monthly_ratings(_votes(spark, data_dir), _titles(spark, data_dir))


def monthly_ratings_legacy_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly ratings keyed by the legacy label ('YYYY-010' for October)."""
    return monthly.monthly_ratings(_votes(spark, data_dir), _titles(spark, data_dir), legacy_label=True)


def monthly_ratings_titled_at_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly ratings whose titles are those known when each key was last updated."""
    return monthly.monthly_ratings_titled_at_update(_votes(spark, data_dir), _titles(spark, data_dir))


def monthly_ratings_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly ratings as they stood when the newest arrival day began (UTC midnight)."""
    votes = _votes(spark, data_dir)
    return monthly.monthly_ratings_as_of(votes, _titles(spark, data_dir), monthly.start_of_latest_arrival_day(votes))


def monthly_ratings_touched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily batch: full monthly rows of the movie-months touched on the latest arrival day."""
    return monthly.monthly_ratings_touched(_votes(spark, data_dir), _titles(spark, data_dir))


def movie_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time totals and mean per titled movie."""
    return monthly.movie_totals(_votes(spark, data_dir), _titles(spark, data_dir))


def user_month_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vote count and rating sum per movie, month and user."""
    return monthly.user_month_totals_labeled(_votes(spark, data_dir))


def popular_movies(
    spark: SparkSession,
    data_dir: str,
    *,
    window_days: int = 30,
    min_votes: int = 100,
    min_average: float = 4.0,
) -> DataFrame:
    """Popular movies in D-day windows hopping daily (defaults D=30, L=100, O=4.0)."""
    return windows.popular_movies(
        _votes(spark, data_dir),
        _titles(spark, data_dir),
        window_days=window_days,
        min_votes=min_votes,
        min_average=min_average,
    )


def popular_movies_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Popular movies with one-day windows, at least 3 votes and mean at least 4.0."""
    return popular_movies(spark, data_dir, window_days=1, min_votes=3, min_average=4.0)


def popular_movies_touched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily batch: popular 30-day windows among those touched by the latest arrival day."""
    _keys, rows = windows.popular_movies_touched(_votes(spark, data_dir), _titles(spark, data_dir))
    return rows


def popular_movies_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Popular 30-day windows (100 votes, mean 4.0) as published when the newest arrival day began."""
    votes = _votes(spark, data_dir)
    return windows.popular_movies_as_of(votes, _titles(spark, data_dir), monthly.start_of_latest_arrival_day(votes))


def popular_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each movie stayed popular: runs of consecutive popular 30-day windows."""
    return windows.popular_spans(_votes(spark, data_dir), _titles(spark, data_dir))


def hopping_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, sum and mean per movie and 30-day window hopping daily."""
    return windows.hopping_totals(_votes(spark, data_dir), 30)


def late_vote_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vote messages per UTC arrival day and lag in days behind the vote date."""
    return profiles.late_vote_profile(_votes(spark, data_dir))


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counted votes per movie and rating value."""
    return profiles.rating_distribution(_votes(spark, data_dir))


def voter_monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per voter and month: votes, distinct movies rated and rating sum."""
    return profiles.voter_monthly_activity(_votes(spark, data_dir))


def voter_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the voters who started in a month, how many vote in each later month."""
    return retention(_votes(spark, data_dir))


def repeat_voter_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movie-months where a user voted twice or more: such users and the extra votes."""
    return profiles.repeat_voter_months(_votes(spark, data_dir))


def untitled_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies with counted votes but no title change (the rows titled results leave out)."""
    return profiles.untitled_votes(_votes(spark, data_dir), _titles(spark, data_dir))


def approx_unique_voters(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct voters per movie and month."""
    return profiles.approx_unique_voters(_votes(spark, data_dir))


def approx_rating_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of each movie's ratings."""
    return profiles.approx_rating_quantiles(_votes(spark, data_dir))


def titles_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current catalogue: latest title and release year per movie."""
    return titles.latest_titles(_titles(spark, data_dir))


def title_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title history per movie with validity intervals."""
    return titles.title_versions(_titles(spark, data_dir))


def shared_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current titles carried by two or more movies."""
    return titles.shared_titles(_titles(spark, data_dir))


def dedup_replayed_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per vote message, copies removed, null ratings kept."""
    return distinct_messages(_votes(spark, data_dir))


def calendar_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar fields of every vote message, independent of the session time zone."""
    messages = distinct_messages(_votes(spark, data_dir).select("seq", "vote_date"))
    d = F.col("vote_date")
    return messages.select(
        "seq",
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        year_month(d).alias("year_month"),
        legacy_year_month(d).alias("legacy_label"),
        month_start_millis(d).alias("month_start_ms"),
        d.cast("string").alias("vote_day"),
    )


def recency_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lane of every vote message: current (vote month at or after arrival month) or backfill."""
    return lanes.recency_lanes(_votes(spark, data_dir))


def arrival_window_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partial totals per lane, tumbling arrival window and user-month key."""
    return lanes.arrival_window_totals(_votes(spark, data_dir))


def lane_interval_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join of the two lanes' windows on user-month key within ten seconds."""
    return lanes.lane_interval_join(lanes.arrival_window_totals(_votes(spark, data_dir)))
