"""Monthly ratings titled by the catalogue as known at each update.

Votes and title changes travel as one stream in arrival order (``kind`` is
'title' or 'vote'; at the same instant a title change applies first).  Each
micro-batch stores its title changes, adds its votes to running totals, and
titles the movie-months that it changed with the latest change that
arrived no later than the key's last vote.  A title arriving after a key's
last vote reaches that key only when the key is updated again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from reelstats.operators.monthly import shape_monthly
from reelstats.operators.titles import titles_as_of
from reelstats.sinks.serving import ServingTable
from reelstats.streaming.arrivals import named_periods, new_messages
from reelstats.streaming.common import trigger_options
from reelstats.streaming.monthly import TOTALS, counted_year, monthly_increments
from reelstats.streaming.totals import RunningTotals

TITLE = "title"
VOTE = "vote"

EVENTS = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("ingest_ts", T.TimestampType()),
        T.StructField("movie_id", T.IntegerType()),
        T.StructField("vote_date", T.DateType()),
        T.StructField("user_id", T.IntegerType()),
        T.StructField("rating", T.IntegerType()),
        T.StructField("release_year", T.IntegerType()),
        T.StructField("title", T.StringType()),
    ]
)


STORED_TITLES = T.StructType(
    [
        T.StructField("movie_id", T.IntegerType()),
        T.StructField("ingest_ts", T.TimestampType()),
        T.StructField("seq", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("batch", T.LongType()),
    ]
)
#: Monthly totals with the arrival of the last vote.
DATED_TOTALS = T.StructType([*TOTALS.fields, T.StructField("ingest_ts", T.TimestampType())])


def as_events(votes: DataFrame, title_changes: DataFrame) -> DataFrame:
    """Votes and title changes in one layout, for a combined feed."""
    v = votes.select(
        F.lit(VOTE).alias("kind"), "seq", "ingest_ts", "movie_id", "vote_date", "user_id", "rating",
        F.lit(None).cast("int").alias("release_year"), F.lit(None).cast("string").alias("title"),
    )
    t = title_changes.select(
        F.lit(TITLE).alias("kind"), "seq", "ingest_ts", "movie_id", F.lit(None).cast("date").alias("vote_date"),
        F.lit(None).cast("int").alias("user_id"), F.lit(None).cast("int").alias("rating"), "release_year", "title",
    )
    return t.unionByName(v)


def start_title_refresh(events: DataFrame, table: ServingTable, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Upsert the movie-months that each micro-batch of ``events`` changes, titled as of their last vote."""
    spark = events.sparkSession
    totals = RunningTotals(spark, f"{checkpoint}/totals", ["movie_id", "month"], DATED_TOTALS)
    stored = f"{checkpoint}/titles"

    def apply(batch: DataFrame, batch_id: int) -> None:
        source = (checkpoint, batch_id)
        if table.applied(source):
            return
        # copies of a title change do no harm: they tie on arrival and text
        changes = batch.filter(F.col("kind") == TITLE).select("movie_id", "ingest_ts", "seq", "title").distinct()
        changes.write.mode("overwrite").parquet(f"{stored}/batch={batch_id:012d}")
        titles = spark.read.schema(STORED_TITLES).parquet(stored).filter(F.col("batch") <= batch_id).drop("batch")
        # without the text columns, whose copies could only be told apart by sorting
        votes = batch.filter(F.col("kind") == VOTE).select("seq", "ingest_ts", "movie_id", "vote_date", "user_id", "rating")
        new = new_messages(votes, batch_id, f"{checkpoint}/arrivals")
        years, = named_periods(votes, counted_year())
        sums = totals.add(monthly_increments(new, batch_id, f"{checkpoint}/voters", "ingest_ts", years=years), source)
        table.upsert(shape_monthly(titles_as_of(sums.withColumnRenamed("ingest_ts", "last_ts"), titles, "last_ts")), source)

    return (
        events.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_options(trigger))
        .start()
    )
