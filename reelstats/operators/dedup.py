"""Message de-duplication and the set of counted votes.

A redelivered message repeats its ``seq`` and all its values, so one row per
``seq`` is the message.  Distinct messages with equal values are separate
votes and all count.  De-duplication shuffles on ``seq``: the key is unique
per message, so no task receives a hot key however skewed the movies are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Votes that a task of ``votes_together`` holds, about: they bound its memory.
VOTES_PER_TASK = 500_000


def distinct_messages(df: DataFrame, key: str = "seq") -> DataFrame:
    """One row per message id; copies of a message are identical rows."""
    return df.dropDuplicates([key])


def counted_votes(votes: DataFrame, *columns: str, unique_messages: bool = False) -> DataFrame:
    """Votes that count: one per message, rating present (0 included).

    ``columns`` narrows the result (and the scan) to what the caller needs;
    ``seq`` is always read for de-duplication but not returned unless asked.
    Filtering the null ratings before de-duplication is equivalent, because
    copies are identical, and lets the filter reach the Parquet scan.

    ``unique_messages=True`` declares that ``votes`` already holds one row per
    message (a landing table written by the de-duplicating jobs) and skips the
    de-duplication shuffle, the largest exchange of every vote job.
    """
    wanted = list(columns) if columns else list(votes.columns)
    if unique_messages:
        return votes.filter(F.col("rating").isNotNull()).select(*wanted)
    keep = wanted if "seq" in wanted else ["seq", *wanted]
    if "rating" not in keep:
        keep = [*keep, "rating"]
    deduped = distinct_messages(votes.filter(F.col("rating").isNotNull()).select(*keep))
    return deduped.select(*wanted)


def votes_together(votes: DataFrame, keys: list[str], *columns: str) -> DataFrame:
    """Counted votes, dealt out so that votes equal in ``keys`` share a task.

    For sums per ``keys`` and more columns.  Copies of a message are equal in ``keys`` too, so de-duplication
    and sums need only this one shuffle.  The stored votes are counted first, and the number of tasks
    grows with them, so that no task's memory does.  ``columns`` must include ``keys``.
    """
    tasks = max(votes.sparkSession.sparkContext.defaultParallelism, -(-votes.count() // VOTES_PER_TASK))
    counted = votes.filter(F.col("rating").isNotNull()).select("seq", *columns)
    return counted.repartition(tasks, *keys).dropDuplicates(["seq", *keys]).select(*columns)
