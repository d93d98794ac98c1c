"""Intermediate tables that several jobs of one operator read."""

from __future__ import annotations

from pyspark.sql import DataFrame

from reelstats.session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the shared checkpoint folder and read it back.

    This cuts the lineage, so a lost executor costs a reread and not a
    recomputation, and it runs the plan once, where ``checkpoint()`` runs it twice.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
