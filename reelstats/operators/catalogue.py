"""One master catalogue from several title feeds, so that a line rejected in one feed costs no movie its title."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_offers(titles: DataFrame, order: list[str]) -> DataFrame:
    """``movie_id, title, release_year, known_since``: each movie's last title by ``order``, whose first column is its instant."""
    latest = titles.groupBy("movie_id").agg(F.max_by(F.struct("title", "release_year", F.col(order[0]).alias("known_since")), F.struct(*order)).alias("last"))
    return latest.select("movie_id", "last.*")


def master_catalogue(offers: dict[str, DataFrame]) -> DataFrame:
    """Per movie the newest offer of all feeds, with the feed's name, the number of feeds and of different titles.

    ``offers`` maps a feed's name to its ``latest_offers``, one row per movie; at equal instants the feed named first
    wins.  Each movie has at most one row per feed, so a group stays as small as the number of feeds.
    """
    named = [rows.select("movie_id", "title", "release_year", "known_since", F.lit(name).alias("source"), F.lit(-place).alias("priority"))
             for place, (name, rows) in enumerate(offers.items())]
    merged = reduce(DataFrame.unionByName, named).groupBy("movie_id").agg(
        F.max_by(F.struct("release_year", "title", "source", "known_since"), F.struct("known_since", "priority")).alias("newest"),
        F.count("*").cast("int").alias("feed_count"), F.size(F.collect_set("title")).alias("title_count"))
    return merged.select("movie_id", "newest.*", "feed_count", "title_count")
