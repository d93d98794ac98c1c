"""Small document tables for the tests; all texts are made up."""

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark: SparkSession, texts: list, ids: list | None = None) -> DataFrame:
    ids = list(range(len(texts))) if ids is None else ids
    rows = [(i, t, "en", "s", None if t is None else len(t)) for i, t in zip(ids, texts)]
    return spark.createDataFrame(rows, SCHEMA)


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    """The same rows with extra columns under names that operators use themselves."""
    return docs.selectExpr("*", "1 AS fingerprint", "'x' AS component_id", "2 AS score", "3 AS row_id", "4 AS text_hash",
                           "5 AS base", "6 AS spans", "7 AS toxicity", "8 AS words", "9 AS size", "10 AS label", "11 AS row", "12 AS text_key", "13 AS marked")
