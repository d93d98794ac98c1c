"""The title catalogue: current titles, title history and shared titles.

A movie's current title is its change with the largest ``(ingest_ts, seq)``.
The catalogue grows with the number of movies, not with vote volume, so the
join of a catalogue to vote totals is left to adaptive execution: it becomes a
broadcast join only when the measured catalogue is below the broadcast limit,
and a shuffled join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.operators.dedup import distinct_messages


def latest_titles(title_changes: DataFrame) -> DataFrame:
    """One row per movie: ``movie_id, release_year, title`` of its latest change.

    ``max_by`` keeps one small struct per movie in a partial aggregate, so even a
    movie renamed many times never gathers its history in one task.  Copies of a
    message compare equal and cannot change the result.
    """
    latest = title_changes.groupBy("movie_id").agg(
        F.max_by(
            F.struct("title", "release_year"),
            F.struct("ingest_ts", "seq"),
        ).alias("latest")
    )
    return latest.select("movie_id", "latest.release_year", "latest.title")


def current_title_lookup(title_changes: DataFrame) -> DataFrame:
    """``movie_id, title`` of the current catalogue, for joining to totals."""
    return latest_titles(title_changes).select("movie_id", "title")


def title_versions(title_changes: DataFrame) -> DataFrame:
    """Title history: version number and validity interval of every change.

    Versions are numbered per movie in ``(ingest_ts, seq)`` order; a version is
    valid from its arrival until the next version's arrival (open for the
    latest).  The window holds one movie's versions, which grow with renames,
    not with votes.
    """
    changes = distinct_messages(title_changes)
    w = Window.partitionBy("movie_id").orderBy("ingest_ts", "seq")
    return changes.select(
        "movie_id",
        F.row_number().over(w).alias("version"),
        "title",
        "release_year",
        F.col("ingest_ts").alias("valid_from"),
        F.lead("ingest_ts").over(w).alias("valid_to"),
    )


def shared_titles(title_changes: DataFrame) -> DataFrame:
    """Current titles carried by two or more movies, with the sorted movie ids."""
    current = latest_titles(title_changes)
    return (
        current.groupBy("title")
        .agg(F.count("*").alias("movie_count"), F.array_sort(F.collect_list("movie_id")).alias("movie_ids"))
        .filter(F.col("movie_count") >= 2)
    )


def titles_as_of(rows: DataFrame, title_changes: DataFrame, at_col: str) -> DataFrame:
    """Add to each row the title its movie had at the instant in ``at_col``.

    The title is the latest change that arrived at or before the instant; rows
    whose movie had no title yet are dropped.  The join is on ``movie_id`` and
    pairs a row only with its own movie's versions, which grow with renames.
    Copies of a title message are harmless (they tie on arrival and text), so
    no de-duplication is needed.  ``rows`` must not repeat a row.
    """
    versions = title_changes.select(
        "movie_id", F.col("ingest_ts").alias("t_ts"), F.col("seq").alias("t_seq"), F.col("title").alias("t_title")
    )
    joined = rows.join(versions, "movie_id").filter(F.col("t_ts") <= F.col(at_col))
    return joined.groupBy(*rows.columns).agg(F.max_by("t_title", F.struct("t_ts", "t_seq")).alias("title"))
