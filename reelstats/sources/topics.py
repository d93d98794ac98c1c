"""Message-broker topics as feed streams.

A broker record carries a key, a value, a partition, an offset and a
timestamp.  The feeds use the value as the message text, the broker
timestamp as the arrival instant and a message id built from partition and
offset, so that a redelivered record (same partition and offset) keeps its
id.  The broker source itself needs Spark's Kafka package on the classpath;
``records_as_lines`` works on any DataFrame with those columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

OFFSET_BITS = 40


def topic_records(spark: SparkSession, servers: str, topic: str, starting: str = "earliest") -> DataFrame:
    """Raw records of a topic as a stream (``key, value, partition, offset, timestamp``)."""
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting)
        .load()
    )


def records_as_lines(records: DataFrame, text_col: str = "line") -> DataFrame:
    """``seq, ingest_ts, msg_key, <text_col>`` from broker records.

    ``seq`` packs the partition above the offset, so ids stay unique across
    partitions; ``ingest_ts`` is the broker timestamp.
    """
    seq = F.shiftleft(F.col("partition").cast("long"), OFFSET_BITS) + F.col("offset")
    return records.select(
        seq.alias("seq"),
        F.col("timestamp").alias("ingest_ts"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias(text_col),
    )


def stamp_arrival(df: DataFrame, col: str = "ingest_ts") -> DataFrame:
    """Give rows without an arrival instant the wall clock of the micro-batch that reads them."""
    if col in df.columns:
        return df.withColumn(col, F.coalesce(F.col(col), F.current_timestamp()))
    return df.withColumn(col, F.current_timestamp())
