"""Bulk load of folders of headed CSV files: votes, and catalogue files in a legacy encoding.

Header lines are known by their text and skipped; all other lines, blank ones
too, follow the rules of vote lines.  File order and file count do not matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstats.sources.csv_lines import VOTE_HEADER, classify_title_text, classify_vote_text


def load_vote_csv_folder(spark: SparkSession, path: str, header: str = VOTE_HEADER) -> tuple[DataFrame, DataFrame]:
    """``(votes, rejects)`` of a headed CSV folder; every line but the headers lands in exactly one, rejects unchanged."""
    lines = spark.read.option("lineSep", "\n").text(path).select(F.col("value").alias("line")).filter(F.col("line") != header)
    classified = classify_vote_text(lines)
    votes = classified.filter(F.col("reject_reason").isNull()).select("vote_date", "movie_id", "user_id", "rating")
    return votes, classified.filter(F.col("reject_reason").isNotNull()).select("line", "reject_reason")


LATIN_1 = "ISO-8859-1"


def single_byte_table(encoding: str) -> tuple[str, str]:
    """The upper half (bytes 128-255) as read in Latin-1 and as decoded in ``encoding``, for ``translate``.

    Built from Python's codec for the encoding, so no character table is
    written out by hand.  Bytes the encoding leaves undefined
    come last in the first text and have no partner in the second, so ``translate`` drops them.
    """
    raw = bytes(range(128, 256))
    source, target = [], []
    for b in raw:
        try:
            ch = bytes([b]).decode(encoding)
        except UnicodeDecodeError:
            ch = ""
        source.append(bytes([b]).decode(LATIN_1))
        target.append(ch)
    defined = [(a, b) for a, b in zip(source, target) if b]
    undefined = [a for a, b in zip(source, target) if not b]
    return "".join(a for a, _ in defined) + "".join(undefined), "".join(b for _, b in defined)


def read_line_folder(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """Whole lines of a folder of headed text files (each file's header skipped), decoded from ``encoding``.

    Single-byte encodings that the session does not support (such as
    Windows-1250 without the legacy charset setting) are read as Latin-1 and
    mapped byte for byte with ``translate``.
    """
    schema = T.StructType([T.StructField("line", T.StringType())])
    native = encoding.upper().replace("_", "-") in {"UTF-8", "UTF8", LATIN_1, "US-ASCII"}
    raw = (
        spark.read.schema(schema)
        .option("header", True)
        .option("sep", "\u0001")
        .option("quote", "")
        .option("encoding", encoding if native else LATIN_1)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    if native:
        return raw
    source, target = single_byte_table(encoding)
    return raw.select(F.translate("line", source, target).alias("line"))


def load_title_csv_folder(spark: SparkSession, path: str, encoding: str = "windows-1250") -> tuple[DataFrame, DataFrame]:
    """``(titles, rejects)`` of headed catalogue files 'id,year,title' in ``encoding``.

    Titles keep their commas; the rules are those of catalogue lines.
    """
    classified = classify_title_text(read_line_folder(spark, path, encoding))
    titles = classified.filter(F.col("reject_reason").isNull()).select("movie_id", "release_year", "title")
    rejects = classified.filter(F.col("reject_reason").isNotNull()).select("line", "reject_reason")
    return titles, rejects
