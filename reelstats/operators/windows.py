"""Hopping day windows per movie: totals, popular movies and popular spans.

A window is the day range ``[s, s + D)`` for every calendar day ``s``; a vote
dated ``d`` lies in the ``D`` windows starting ``d - D + 1`` .. ``d``.

Rather than copying every vote into its ``D`` windows, votes are summed per
movie and day, and each day becomes two change points: ``+`` its totals at
``d - D + 1`` and ``-`` them at ``d + 1``.  A running sum over a movie's change
points gives the totals of a *run* of consecutive window starts that share
the same totals.  Thresholds are applied to runs, and only the runs that
survive are expanded into one row per window.  The work grows with the number
of movie-days, not with ``D`` times the votes, and a hot movie holds at most
two rows per distinct day in its window partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.functions.calendar import day_label, epoch_day
from reelstats.operators.dedup import counted_votes
from reelstats.operators.monthly import start_of_latest_arrival_day
from reelstats.operators.scalars import scalar
from reelstats.operators.titles import current_title_lookup

POPULAR_COLUMNS = ["movie_id", "window_start", "window_end", "title", "vote_count", "rating_average"]


def daily_totals(votes: DataFrame, unique_messages: bool = False) -> DataFrame:
    """``movie_id, day, vote_count, rating_sum`` per movie and vote day (epoch days)."""
    counted = counted_votes(votes, "vote_date", "movie_id", "rating", unique_messages=unique_messages)
    return counted.groupBy("movie_id", epoch_day("vote_date").alias("day")).agg(
        F.count("*").alias("vote_count"), F.sum("rating").cast("long").alias("rating_sum")
    )


def window_runs(daily: DataFrame, window_days: int) -> DataFrame:
    """Runs ``[run_start, run_end)`` of window starts with equal totals, per movie.

    Only runs whose windows hold at least one vote are returned.
    """
    if window_days < 1:
        raise ValueError("window_days must be at least 1")
    change = F.explode(
        F.array(
            F.struct(
                (F.col("day") - F.lit(window_days - 1)).alias("start"),
                F.col("vote_count").alias("d_count"),
                F.col("rating_sum").alias("d_sum"),
            ),
            F.struct(
                (F.col("day") + F.lit(1)).alias("start"),
                (-F.col("vote_count")).alias("d_count"),
                (-F.col("rating_sum")).alias("d_sum"),
            ),
        )
    )
    points = (
        daily.repartition("movie_id")
        .select("movie_id", change.alias("p"))
        .select("movie_id", "p.*")
        .groupBy("movie_id", "start")
        .agg(F.sum("d_count").alias("d_count"), F.sum("d_sum").alias("d_sum"))
    )
    w = Window.partitionBy("movie_id").orderBy("start")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    runs = points.select(
        "movie_id",
        F.col("start").alias("run_start"),
        F.lead("start").over(w).alias("run_end"),
        F.sum("d_count").over(running).alias("vote_count"),
        F.sum("d_sum").over(running).alias("rating_sum"),
    )
    return runs.filter((F.col("vote_count") > 0) & F.col("run_end").isNotNull())


def expand_runs(runs: DataFrame, window_days: int) -> DataFrame:
    """One row per window start of each run, with 'yyyy-MM-dd' bounds."""
    starts = runs.select(
        "*", F.explode(F.sequence(F.col("run_start"), F.col("run_end") - F.lit(1))).alias("start")
    )
    return starts.select(
        F.col("movie_id").cast("long").alias("movie_id"),
        day_label("start").alias("window_start"),
        day_label(F.col("start") + F.lit(window_days)).alias("window_end"),
        F.col("vote_count").cast("long").alias("vote_count"),
        F.col("rating_sum").cast("long").alias("rating_sum"),
        (F.col("rating_sum") / F.col("vote_count")).alias("rating_average"),
        F.col("start").alias("start_day"),
    )


def hopping_totals(votes: DataFrame, window_days: int = 30) -> DataFrame:
    """Count, sum and mean per movie and hopping window, before thresholds or titles."""
    out = expand_runs(window_runs(daily_totals(votes), window_days), window_days)
    return out.select("movie_id", "window_start", "window_end", "vote_count", "rating_sum", "rating_average")


def popular_runs(
    votes: DataFrame, window_days: int, min_votes: int, min_average: float, unique_messages: bool = False
) -> DataFrame:
    """Runs of windows with at least ``min_votes`` votes and a mean of at least ``min_average``."""
    runs = window_runs(daily_totals(votes, unique_messages), window_days)
    return runs.filter(
        (F.col("vote_count") >= F.lit(min_votes))
        & ((F.col("rating_sum") / F.col("vote_count")) >= F.lit(float(min_average)))
    )


def popular_movies(
    votes: DataFrame,
    title_changes: DataFrame,
    *,
    window_days: int = 30,
    min_votes: int = 100,
    min_average: float = 4.0,
    unique_messages: bool = False,
) -> DataFrame:
    """Titled movies and windows with ``vote_count >= min_votes`` and mean ``>= min_average``.

    Both bounds are inclusive and the mean is unrounded.  ``unique_messages``
    declares one row per message in ``votes`` and skips de-duplication.
    """
    runs = popular_runs(votes, window_days, min_votes, min_average, unique_messages)
    windows = expand_runs(runs, window_days)
    titled = windows.join(current_title_lookup(title_changes), "movie_id")
    return titled.select(*POPULAR_COLUMNS)


def popular_spans(
    votes: DataFrame,
    title_changes: DataFrame,
    *,
    window_days: int = 30,
    min_votes: int = 100,
    min_average: float = 4.0,
) -> DataFrame:
    """Maximal runs of consecutive popular window starts per titled movie.

    Adjacent popular runs are merged without expanding them to single windows:
    a run continues a span when it starts where the previous one ended.
    """
    runs = popular_runs(votes, window_days, min_votes, min_average)
    titled = runs.join(current_title_lookup(title_changes).select("movie_id"), "movie_id", "left_semi")
    w = Window.partitionBy("movie_id").orderBy("run_start")
    marked = titled.withColumn(
        "new_span", F.coalesce((F.lag("run_end").over(w) != F.col("run_start")).cast("int"), F.lit(1))
    ).withColumn("span", F.sum("new_span").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    spans = marked.groupBy("movie_id", "span").agg(
        F.min("run_start").alias("first_start"),
        F.max("run_end").alias("last_end"),
        F.sum(F.col("run_end") - F.col("run_start")).alias("window_count"),
        F.max("vote_count").alias("peak_vote_count"),
    )
    return spans.select(
        F.col("movie_id").cast("long").alias("movie_id"),
        day_label("first_start").alias("first_window_start"),
        day_label(F.col("last_end") - F.lit(1)).alias("last_window_start"),
        F.col("window_count").cast("long").alias("window_count"),
        F.col("peak_vote_count").cast("long").alias("peak_vote_count"),
    )


def touched_window_starts(votes: DataFrame, window_days: int) -> DataFrame:
    """``movie_id, start`` of every window holding a counted vote that arrived on the latest UTC arrival day."""
    today = votes.filter(F.col("rating").isNotNull() & (F.col("ingest_ts") >= scalar(start_of_latest_arrival_day(votes), "at")))
    days = today.select("movie_id", epoch_day("vote_date").alias("day")).distinct()
    return days.select(
        "movie_id", F.explode(F.sequence(F.col("day") - F.lit(window_days - 1), F.col("day"))).alias("start")
    ).distinct()


def popular_movies_touched(
    votes: DataFrame,
    title_changes: DataFrame,
    *,
    window_days: int = 30,
    min_votes: int = 100,
    min_average: float = 4.0,
) -> tuple[DataFrame, DataFrame]:
    """Daily batch: the windows touched by the latest arrival day, and those of them that are popular.

    Returns ``(touched_keys, popular_rows)``.  Totals cover all votes of any
    arrival day.  Only the touched movies' votes are de-duplicated and swept, and their
    runs are expanded only where they meet a touched window.  A serving table
    replaces the rows of every touched key with ``popular_rows``, which also
    removes windows whose mean has fallen below the bound.
    """
    touched = touched_window_starts(votes, window_days)
    daily = daily_totals(votes.join(touched.select("movie_id").distinct(), "movie_id", "left_semi"))
    runs = window_runs(daily, window_days).filter(
        (F.col("vote_count") >= F.lit(min_votes))
        & ((F.col("rating_sum") / F.col("vote_count")) >= F.lit(float(min_average)))
    )
    windows = expand_runs(runs, window_days).join(
        touched.withColumnRenamed("start", "start_day"), ["movie_id", "start_day"], "left_semi"
    )
    popular = windows.join(current_title_lookup(title_changes), "movie_id").select(*POPULAR_COLUMNS)
    keys = touched.select(
        F.col("movie_id").cast("long").alias("movie_id"),
        day_label("start").alias("window_start"),
        day_label(F.col("start") + F.lit(window_days)).alias("window_end"),
    )
    return keys, popular


def popular_movies_as_of(
    votes: DataFrame,
    title_changes: DataFrame,
    at: DataFrame,
    *,
    window_days: int = 30,
    min_votes: int = 100,
    min_average: float = 4.0,
) -> DataFrame:
    """The popular serving table as it stood at an instant.

    ``at`` is a one-row DataFrame with column ``at``.  Only votes and title
    changes that had arrived by then count, and only windows that a stream
    with one day of grace would have closed by then appear: those whose end
    plus one day is at most the newest vote date among the arrived messages.
    """
    instant = scalar(at.select(F.col("at").cast("timestamp").alias("at")), "at")
    arrived = votes.filter(F.col("ingest_ts") <= instant)
    titles = title_changes.filter(F.col("ingest_ts") <= instant)
    newest = scalar(arrived.agg(F.max("vote_date").alias("newest")), "newest")
    rows = popular_movies(arrived, titles, window_days=window_days, min_votes=min_votes, min_average=min_average)
    return rows.filter(F.date_add(F.to_date("window_end"), 1) <= newest)
