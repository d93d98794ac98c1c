"""Landing, quarantine and export writers.

Vote tables are partitioned by the vote month so that month-bounded jobs read
only their months.  Partitions are overwritten dynamically: rerunning a job
replaces exactly the months it writes and leaves the others alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions.calendar import year_month

MONTH_PARTITION = "vote_month"


def write_by_month(df: DataFrame, path: str, date_col: str = "vote_date", in_order: bool = False) -> None:
    """Write ``df`` partitioned by 'YYYY-MM' of ``date_col``, replacing only those months.

    Small months share a task, and a large one is split over several by its measured size.  ``in_order`` declares
    that the rows lie by month already, as ``read_by_month`` gives them, and writes them without a shuffle.
    """
    months = df.withColumn(MONTH_PARTITION, year_month(date_col))
    (
        (months if in_order else months.hint("rebalance", MONTH_PARTITION))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "zstd")
        .partitionBy(MONTH_PARTITION)
        .parquet(path)
    )


def read_by_month(spark, path: str) -> DataFrame:
    """Read a month-partitioned table back, without the partition column."""
    return spark.read.parquet(path).drop(MONTH_PARTITION)


def write_quarantine(df: DataFrame, path: str) -> None:
    """Write rejected messages with their reasons (one file set per run)."""
    df.write.mode("overwrite").parquet(path)


def write_text_lines(df: DataFrame, path: str, column: str = "line") -> None:
    """Write one column of text as UTF-8 line files."""
    df.select(F.col(column).alias("value")).write.mode("overwrite").text(path)
