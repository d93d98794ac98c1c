"""Downloaded catalogue files, stored as their bytes, in a single-byte encoding.

A file is text with lines ``movie_id,release_year,title``.  Its bytes are read as Latin-1, where
every byte is one character, and mapped to the real encoding, so encoding a title again gives
the file's bytes.  Neither the session's time zone nor the machine's own encoding matters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.operators.catalogue import latest_offers
from reelstats.sources.bulk_csv import LATIN_1, single_byte_table
from reelstats.sources.csv_lines import classify_title_text


def classify_title_files(files: DataFrame, encoding: str = "windows-1250") -> DataFrame:
    """One classified row per line of ``files(file_id, received_ts, content)``.

    The rules are those of catalogue lines; a line with a byte that the encoding leaves undefined
    is rejected as 'undefined_byte' first.  ``raw`` holds the line's own bytes.
    """
    source, target = single_byte_table(encoding)
    undefined = source[len(target):]
    pieces = F.split(F.decode("content", LATIN_1), "\n", -1)
    lines = (
        files.select("file_id", "received_ts", F.size(pieces).alias("_pieces"), F.posexplode(pieces).alias("position", "_latin"))
        .filter((F.col("position") < F.col("_pieces") - 1) | (F.col("_latin") != ""))  # nothing follows a final line feed
        .select("file_id", "received_ts", "position", F.encode("_latin", LATIN_1).alias("raw"),
                F.translate("_latin", source, target).alias("line"),
                (F.translate("_latin", undefined, "") != F.col("_latin")).alias("_undefined"))
    )
    reason = F.when(F.col("_undefined"), F.lit("undefined_byte")).otherwise(F.col("reject_reason"))
    return classify_title_text(lines).withColumn("reject_reason", reason).drop("_undefined")


def latest_file_titles(classified: DataFrame) -> DataFrame:
    """``movie_id, title, release_year, known_since``: each movie's latest valid line, by download, file and place in the file."""
    return latest_offers(classified.filter(F.col("reject_reason").isNull()), ["received_ts", "file_id", "position"])


def current_catalogue(classified: DataFrame) -> DataFrame:
    """``movie_id, release_year, title`` of each movie's latest valid line."""
    return latest_file_titles(classified).select("movie_id", "release_year", "title")


def title_file_rejects(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("reject_reason").isNotNull()).select("file_id", "position", "raw", "reject_reason")
