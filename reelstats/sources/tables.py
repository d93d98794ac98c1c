"""Load the stored Parquet tables of a data folder.

Each table lives at ``<data_dir>/<name>.parquet``.  Reading Parquet keeps
predicate pushdown and column pruning: callers select only what they use and
Catalyst narrows the scan to those columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

VOTES = "movie_votes"
VOTE_LINES = "vote_lines"
VOTE_JSON = "vote_json"
TITLE_CHANGES = "title_changes"
TITLE_LINES = "title_lines"
TITLE_FILES = "title_files"
RESULT_CHANGELOG = "result_changelog"
RATINGS_SNAPSHOT = "ratings_snapshot"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))
