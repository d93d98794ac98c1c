"""Find the rows of a document table again after an operator has worked on narrower ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_id() -> Column:
    """``doc_id`` with null as a value of its own, so that joins and groups keep it."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63)))


def text_hash() -> Column:
    return F.xxhash64(F.coalesce("text", F.lit("")))


def spare_name(docs: DataFrame, name: str) -> str:
    """``name``, with underscores put in front until ``docs`` has no such column."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def matching(docs: DataFrame, rows: DataFrame, how: str, once: bool = False) -> DataFrame:
    """``docs`` semi- or anti-joined to ``rows(row_id, text_hash)``; all columns stay as they are.

    With ``once``, one of the rows that share both id and text stays.
    """
    row, text = spare_name(docs, "row"), spare_name(docs, "text_key")
    marked = docs.withColumns({row: row_id(), text: text_hash()})
    found = marked.join(rows, (marked[row] == rows["row_id"]) & (marked[text] == rows["text_hash"]), how)
    return (found.dropDuplicates([row, text]) if once else found).drop(row, text)
