"""Continuous sink of the result topics into both serving tables.

Each micro-batch parses its envelopes, writes the unusable messages to a
quarantine folder of its own, and merges the usable ones into the serving
tables: per key, the message with the largest ``(ingest_ts, seq)`` wins over
both the batch and the stored row.  Because the stored row keeps its
``ingest_ts`` and ``seq``, a redelivered old message in a later batch can
never overwrite a newer value, and a replayed batch changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from reelstats.operators import serving
from reelstats.sinks import database
from reelstats.sinks.serving import ServingTable, Source, newer_rows
from reelstats.sources import envelopes
from reelstats.streaming.arrivals import new_messages
from reelstats.streaming.common import trigger_options

ORDER = [T.StructField("ingest_ts", T.TimestampType()), T.StructField("seq", T.LongType())]
MONTHLY_ROWS = T.StructType(
    [
        T.StructField("movie_id", T.LongType()),
        T.StructField("year_month", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("vote_count", T.LongType()),
        T.StructField("rating_sum", T.LongType()),
        T.StructField("unique_voter_count", T.LongType()),
        *ORDER,
    ]
)
POPULAR_ROWS = T.StructType(
    [
        T.StructField("movie_id", T.LongType()),
        T.StructField("window_start", T.StringType()),
        T.StructField("window_end", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("vote_count", T.LongType()),
        T.StructField("rating_average", T.DoubleType()),
        *ORDER,
    ]
)


def monthly_rows_table(spark: SparkSession, root: str) -> ServingTable:
    return ServingTable(spark, root, serving.MONTHLY_KEY_COLUMNS, MONTHLY_ROWS)


def popular_rows_table(spark: SparkSession, root: str) -> ServingTable:
    return ServingTable(spark, root, serving.POPULAR_KEY_COLUMNS, POPULAR_ROWS)


def merge_results(rows: DataFrame, monthly: ServingTable, popular: ServingTable, source: Source | None = None) -> None:
    """Merge usable messages into both tables; per key the latest one wins over the stored row, too."""
    order = [f.name for f in ORDER]
    m_rows = rows.filter(F.col("topic") == envelopes.MONTHLY_TOPIC)
    p_rows = rows.filter(F.col("topic") == envelopes.POPULAR_TOPIC).withColumn("rating_average", F.round("rating_average", 2))
    for table, new in ((monthly, m_rows), (popular, p_rows)):
        table.upsert(newer_rows(table.read(), new.select(*table.schema.fieldNames()), table.key_columns, order), source)


def start_result_sink(
    changelog: DataFrame,
    monthly_root: str,
    popular_root: str,
    quarantine: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    spark = changelog.sparkSession
    monthly = monthly_rows_table(spark, monthly_root)
    popular = popular_rows_table(spark, popular_root)

    def apply(batch: DataFrame, batch_id: int) -> None:
        classified = envelopes.classify_envelopes(new_messages(batch, batch_id, f"{checkpoint}/arrivals")).persist()
        try:
            envelopes.envelope_failures(classified).write.mode("overwrite").parquet(
                f"{quarantine}/batch={batch_id:012d}"
            )
            merge_results(envelopes.envelope_rows(classified), monthly, popular, (checkpoint, batch_id))
        finally:
            classified.unpersist()

    return (
        changelog.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_options(trigger))
        .start()
    )


def start_database_sink(
    changelog: DataFrame, write: Callable[[DataFrame], None], store: str, quarantine: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Upsert both topics into relational tables through ``write`` (``database.write_rows`` with a connection).

    ``store`` keeps the arrival of each row's message, since the database does not: only rows that are newer are
    written.  A micro-batch that stopped halfway writes its rows again, which changes nothing.  Messages that cannot be
    parsed or do not fit go to ``quarantine`` with ``reason`` or the field at fault.
    """
    keys = ["topic", *serving.MONTHLY_KEY_COLUMNS, *serving.POPULAR_KEY_COLUMNS[1:]]
    fields = {f.name: f for f in [T.StructField("topic", T.StringType()), *MONTHLY_ROWS.fields, *POPULAR_ROWS.fields]}
    table = ServingTable(changelog.sparkSession, store, keys, T.StructType(list(fields.values())))
    order = [f.name for f in ORDER]

    def apply(batch: DataFrame, batch_id: int) -> None:
        if table.applied((checkpoint, batch_id)):
            return
        classified = envelopes.classify_envelopes(new_messages(batch, batch_id, f"{checkpoint}/arrivals")).persist()
        try:
            judged = database.with_misfit(envelopes.envelope_rows(classified))
            refused = judged.filter("misfit IS NOT NULL").select("seq", "topic", F.concat(F.lit("does_not_fit:"), "misfit").alias("reason"))
            envelopes.envelope_failures(classified).unionByName(refused).write.mode("overwrite").parquet(f"{quarantine}/batch={batch_id:012d}")
            filled = {c: F.coalesce(c, F.lit("")) for c in ("year_month", "window_start", "window_end")}
            fitting = judged.filter("misfit IS NULL").withColumns(filled).select(*fields)
            newer = newer_rows(table.read(), fitting, table.key_columns, order).persist()
            try:
                write(database.database_rows(newer))
                table.upsert(newer, (checkpoint, batch_id))
            finally:
                newer.unpersist()
        finally:
            classified.unpersist()

    return changelog.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint).trigger(**trigger_options(trigger)).start()
