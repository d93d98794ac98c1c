"""Popular-movie detection over hopping windows of vote days, emitting each closed window once.

Votes are summed per movie and vote day into panes, and the windows of ``D`` days are summed from panes when they close.
A window ``[s, s + D)`` closes once a vote dated ``s + D + 1`` or later has been read, so there is one day of grace.
Every message, counted or not, moves this clock.

Lateness is judged per window, by the newest vote date of the micro-batches before: a late vote still counts in each of
its windows that is open, and is missing only from those already closed.  What is missing goes to a table of its own
(``late_windows``).

Between micro-batches only the panes of open windows are kept, at most ``D + 1`` days of them for each movie.  They lie in
two folders that micro-batches write in turn, so one that is processed again starts from the same panes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelstats.functions.calendar import day_label, epoch_day
from reelstats.operators.windows import expand_runs, window_runs
from reelstats.sinks.serving import ServingTable
from reelstats.streaming.arrivals import new_messages
from reelstats.streaming.common import trigger_options

#: The last window start before anything is closed; no date lies so far back.
NOTHING_CLOSED = -(10**9)
#: Totals per movie and vote day; the row without a movie holds the newest vote date read.
PANES = "movie_id int, day int, vote_count long, rating_sum long"
LATE_PANES = f"{PANES}, last_closed int"


def open_panes(spark: SparkSession, store: str, batch_id: int) -> DataFrame:
    """The panes that micro-batch ``batch_id`` left for the next one."""
    return spark.read.schema(PANES).parquet(f"{store}/open/turn={batch_id % 2}")


def close_windows(votes: DataFrame, batch_id: int, store: str, window_days: int) -> DataFrame:
    """Add a micro-batch's votes, each message once, and return the runs of windows that it closes (see ``window_runs``)."""
    spark = votes.sparkSession
    before = open_panes(spark, store, batch_id - 1) if batch_id else spark.createDataFrame([], PANES)
    clock = F.col("movie_id").isNull()
    dated = votes.filter(F.col("movie_id").isNotNull()).groupBy("movie_id", epoch_day("vote_date").alias("day")).agg(
        F.count("rating").alias("vote_count"), F.coalesce(F.sum("rating"), F.lit(0)).cast("long").alias("rating_sum")).persist()
    try:
        line = before.filter(clock).agg(F.max("day")).first()[0]
        newest = max((day for day in (line, dated.agg(F.max("day")).first()[0]) if day is not None), default=None)
        last_closed = NOTHING_CLOSED if line is None else line - window_days - 1
        new = dated.filter("vote_count > 0")
        late = new.filter(F.col("day") - (window_days - 1) <= last_closed).withColumn("last_closed", F.lit(last_closed))
        late.write.mode("overwrite").parquet(f"{store}/late/batch={batch_id:012d}")
        new = new.filter(F.col("day") > last_closed)
        panes = before.filter(~clock).unionByName(new).groupBy("movie_id", "day").agg(
            F.sum("vote_count").alias("vote_count"), F.sum("rating_sum").alias("rating_sum"))
        kept = panes.filter(F.col("day") >= F.lit(newest) - window_days)
        now = spark.createDataFrame([(None, newest, 0, 0)], PANES)
        kept.unionByName(now).write.mode("overwrite").parquet(f"{store}/open/turn={batch_id % 2}")
        runs = window_runs(panes, window_days).withColumns(
            {"run_start": F.greatest("run_start", F.lit(last_closed + 1)), "run_end": F.least("run_end", F.lit(newest) - window_days)})
        return runs.filter("run_start < run_end")
    finally:
        dated.unpersist()


def late_windows(spark: SparkSession, store: str, window_days: int) -> DataFrame:
    """``movie_id, window_start, window_end, late_votes, late_rating_sum``: what came after each window had closed."""
    late = spark.read.schema(LATE_PANES).parquet(f"{store}/late/batch=*")
    missed = F.sequence(F.col("day") - (window_days - 1), F.least("day", "last_closed"))
    return late.select("movie_id", F.explode(missed).alias("start"), "vote_count", "rating_sum").groupBy("movie_id", "start").agg(
        F.sum("vote_count").alias("late_votes"), F.sum("rating_sum").alias("late_rating_sum")
    ).select(
        F.col("movie_id").cast("long").alias("movie_id"), day_label("start").alias("window_start"),
        day_label(F.col("start") + window_days).alias("window_end"), "late_votes", "late_rating_sum")


def popular_updates(
    catalogue: Callable[[], DataFrame],
    table: ServingTable,
    checkpoint: str,
    *,
    window_days: int = 30,
    min_votes: int = 100,
    min_average: float = 4.0,
) -> Callable[[DataFrame, int], None]:
    """A function of ``(new votes, batch id)`` that appends the popular rows of every window it closes to ``table``.

    Both thresholds are inclusive.
    """

    def apply(votes: DataFrame, batch_id: int) -> None:
        if table.applied((checkpoint, batch_id)):
            return
        runs = close_windows(votes, batch_id, f"{checkpoint}/panes", window_days)
        passing = runs.filter((F.col("vote_count") >= min_votes) & (F.col("rating_sum") / F.col("vote_count") >= float(min_average)))
        titles = catalogue().select(F.col("movie_id").cast("long").alias("movie_id"), "title")
        table.upsert(expand_runs(passing, window_days).join(titles, "movie_id"), (checkpoint, batch_id))

    return apply


def _start(votes: DataFrame, apply: Callable[[DataFrame, int], None], checkpoint: str, trigger: dict | None) -> StreamingQuery:
    """Run ``apply`` on the new messages of every micro-batch."""

    def once(batch: DataFrame, batch_id: int) -> None:
        new = new_messages(batch, batch_id, f"{checkpoint}/arrivals").persist()
        try:
            apply(new, batch_id)
        finally:
            new.unpersist()

    return votes.writeStream.foreachBatch(once).option("checkpointLocation", checkpoint).trigger(**trigger_options(trigger)).start()


def start_popular_serving(
    votes: DataFrame,
    catalogue: Callable[[], DataFrame],
    table: ServingTable,
    checkpoint: str,
    *,
    window_days: int = 30,
    min_votes: int = 100,
    min_average: float = 4.0,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append the popular rows of every window as it closes to ``table``."""
    update = popular_updates(catalogue, table, checkpoint, window_days=window_days, min_votes=min_votes, min_average=min_average)
    return _start(votes, update, checkpoint, trigger)


def start_window_totals(
    votes: DataFrame, path: str, checkpoint: str, *, window_days: int = 30, trigger: dict | None = None
) -> StreamingQuery:
    """Write every closed window's totals (no thresholds) to a Parquet table, one folder per micro-batch."""

    def apply(new: DataFrame, batch_id: int) -> None:
        closed = expand_runs(close_windows(new, batch_id, f"{checkpoint}/panes", window_days), window_days)
        closed.select("movie_id", "window_start", "window_end", "vote_count", "rating_sum").write.mode("overwrite").parquet(f"{path}/batch={batch_id:012d}")

    return _start(votes, apply, checkpoint, trigger)
