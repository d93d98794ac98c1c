"""Monthly ratings: per movie and calendar month of vote date, the vote count,
rating sum and exact number of distinct voters, titled by the catalogue.

Distinct voters are counted in two groupings, first per movie, month and user,
then per movie and month, where every user row adds one.  Both groupings are
sums, so Spark combines them map-side before each shuffle: a movie holding a
third of all votes reaches the final aggregate as one partial row per task,
never as raw votes.  Titles attach after aggregation, to the small result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions.calendar import legacy_year_month, midnight_utc, month_start, utc_date, year_month
from reelstats.operators.dedup import counted_votes, votes_together
from reelstats.operators.scalars import scalar
from reelstats.operators.titles import current_title_lookup, titles_as_of

MONTHLY_COLUMNS = ["movie_id", "year_month", "title", "vote_count", "rating_sum", "unique_voter_count"]


def user_month_totals(votes: DataFrame, unique_messages: bool = False) -> DataFrame:
    """Vote count and rating sum per movie, month and user (the voter state).

    Returns ``movie_id, month, user_id, vote_count, rating_sum`` where ``month``
    is the first day of the vote month; labels are applied by the callers.
    """
    return _per_user_month(counted_votes(votes, "vote_date", "movie_id", "user_id", "rating", unique_messages=unique_messages))


def stored_user_month_totals(votes: DataFrame) -> DataFrame:
    """``user_month_totals`` of a stored vote table, in tasks whose memory does not grow with it."""
    return _per_user_month(votes_together(votes, ["movie_id", "user_id"], "vote_date", "movie_id", "user_id", "rating"))


def _per_user_month(counted: DataFrame) -> DataFrame:
    return counted.groupBy(
        "movie_id", month_start("vote_date").alias("month"), "user_id"
    ).agg(F.count("*").alias("vote_count"), F.sum("rating").alias("rating_sum"))


def user_month_totals_labeled(votes: DataFrame) -> DataFrame:
    """User-month totals with the 'YYYY-MM' label and wide id types."""
    return stored_user_month_totals(votes).select(
        F.col("movie_id").cast("long").alias("movie_id"),
        year_month("month").alias("year_month"),
        F.col("user_id").cast("long").alias("user_id"),
        "vote_count",
        F.col("rating_sum").cast("long").alias("rating_sum"),
    )


def movie_month_totals(votes: DataFrame, unique_messages: bool = False) -> DataFrame:
    """``movie_id, month, vote_count, rating_sum, unique_voter_count`` for every movie."""
    return user_month_totals(votes, unique_messages).groupBy("movie_id", "month").agg(
        F.sum("vote_count").alias("vote_count"),
        F.sum("rating_sum").cast("long").alias("rating_sum"),
        F.count("*").alias("unique_voter_count"),
    )


def title_totals(totals: DataFrame, title_changes: DataFrame) -> DataFrame:
    """Inner join of totals to the current catalogue; untitled movies drop out."""
    return totals.join(current_title_lookup(title_changes), "movie_id")


def shape_monthly(df: DataFrame, legacy_label: bool = False) -> DataFrame:
    label = legacy_year_month("month") if legacy_label else year_month("month")
    return df.select(
        F.col("movie_id").cast("long").alias("movie_id"),
        label.alias("year_month"),
        "title",
        F.col("vote_count").cast("long").alias("vote_count"),
        F.col("rating_sum").cast("long").alias("rating_sum"),
        F.col("unique_voter_count").cast("long").alias("unique_voter_count"),
    )


def monthly_ratings(
    votes: DataFrame, title_changes: DataFrame, *, legacy_label: bool = False, unique_messages: bool = False
) -> DataFrame:
    """Monthly ratings of titled movies; ``legacy_label`` writes October as 'YYYY-010'.

    ``unique_messages`` declares one row per message in ``votes`` (a landing table) and skips de-duplication.
    """
    totals = movie_month_totals(votes, unique_messages)
    return shape_monthly(title_totals(totals, title_changes), legacy_label)


def movie_totals(votes: DataFrame, title_changes: DataFrame) -> DataFrame:
    """All-time totals per titled movie, with exact distinct voters and the mean."""
    counted = counted_votes(votes, "movie_id", "user_id", "rating")
    per_user = counted.groupBy("movie_id", "user_id").agg(
        F.count("*").alias("vote_count"), F.sum("rating").alias("rating_sum")
    )
    totals = per_user.groupBy("movie_id").agg(
        F.sum("vote_count").alias("vote_count"),
        F.sum("rating_sum").cast("long").alias("rating_sum"),
        F.count("*").alias("unique_voter_count"),
    )
    return title_totals(totals, title_changes).select(
        F.col("movie_id").cast("long").alias("movie_id"),
        "title",
        "vote_count",
        "rating_sum",
        "unique_voter_count",
        (F.col("rating_sum") / F.col("vote_count")).alias("rating_average"),
    )


def latest_arrival_day(votes: DataFrame) -> DataFrame:
    """One row: the UTC date of the newest arrival in the vote feed."""
    return votes.agg(F.max("ingest_ts").alias("max_ts")).select(utc_date("max_ts").alias("arrival_day"))


def votes_of_touched_months(votes: DataFrame) -> DataFrame:
    """Raw votes, with their ``month``, of the movie-months that got a counted vote on the latest arrival day."""
    today = votes.filter(F.col("rating").isNotNull() & (F.col("ingest_ts") >= scalar(start_of_latest_arrival_day(votes), "at")))
    touched = today.select("movie_id", month_start("vote_date").alias("month")).distinct()
    return votes.withColumn("month", month_start("vote_date")).join(touched, ["movie_id", "month"], "left_semi")


def monthly_ratings_touched(votes: DataFrame, title_changes: DataFrame) -> DataFrame:
    """Full monthly rows of every movie-month that got a counted vote on the latest arrival day.

    The start of that day filters the scan that finds the touched keys, and the raw votes are
    semi-joined to them before de-duplication, so only votes of touched movie-months are shuffled by message.
    """
    counted = counted_votes(votes_of_touched_months(votes), "month", "movie_id", "user_id", "rating")
    per_user = counted.groupBy("movie_id", "month", "user_id").agg(
        F.count("*").alias("vote_count"), F.sum("rating").alias("rating_sum")
    )
    totals = per_user.groupBy("movie_id", "month").agg(
        F.sum("vote_count").alias("vote_count"),
        F.sum("rating_sum").cast("long").alias("rating_sum"),
        F.count("*").alias("unique_voter_count"),
    )
    return shape_monthly(title_totals(totals, title_changes))


def monthly_ratings_titled_at_update(votes: DataFrame, title_changes: DataFrame) -> DataFrame:
    """Monthly ratings titled by the catalogue as known at each key's last update.

    A key's last update is its last counted vote in arrival order; its title is
    the latest title change that arrived no later than that vote (a change and
    a vote arriving at the same instant apply the change first).  Keys whose
    votes all arrived before the movie's first title are left out: a title
    arriving later replays nothing.
    """
    counted = counted_votes(votes, "ingest_ts", "vote_date", "movie_id", "user_id", "rating")
    per_user = counted.groupBy("movie_id", month_start("vote_date").alias("month"), "user_id").agg(
        F.count("*").alias("vote_count"), F.sum("rating").alias("rating_sum"), F.max("ingest_ts").alias("last_ts")
    )
    totals = per_user.groupBy("movie_id", "month").agg(
        F.sum("vote_count").alias("vote_count"),
        F.sum("rating_sum").cast("long").alias("rating_sum"),
        F.count("*").alias("unique_voter_count"),
        F.max("last_ts").alias("last_ts"),
    )
    return shape_monthly(titles_as_of(totals, title_changes, "last_ts"))


def monthly_ratings_as_of(votes: DataFrame, title_changes: DataFrame, at: DataFrame) -> DataFrame:
    """Monthly ratings as they stood at an instant: only votes and title changes that had arrived by then.

    ``at`` is a one-row DataFrame with column ``at`` (a timestamp), so the
    instant can itself be computed by Spark; the instant then filters the
    scans of both tables.
    A row of the result is exactly what the serving table held at that
    instant once every earlier arrival had been applied.
    """
    instant = scalar(at.select(F.col("at").cast("timestamp").alias("at")), "at")
    arrived_votes = votes.filter(F.col("ingest_ts") <= instant)
    arrived_titles = title_changes.filter(F.col("ingest_ts") <= instant)
    return monthly_ratings(arrived_votes, arrived_titles)


def start_of_latest_arrival_day(votes: DataFrame) -> DataFrame:
    """One row: UTC midnight that starts the newest arrival day of the feed, as column ``at``."""
    return latest_arrival_day(votes).select(midnight_utc("arrival_day").alias("at"))
