"""From raw documents to training pieces: toxic texts, near-duplicates and benchmark leaks go, personal data is masked.

Each stage takes ``(spark, docs, data_dir)`` and works on all rows that the stage before it kept.
All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm import contamination, disclosure, near_duplicates, pieces, toxicity
from reelstats.llm.queries import piece_model_path
from reelstats.llm.rows import spare_name
from reelstats.llm.storage import stored
from reelstats.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents below the toxicity cut; the model learns from all labelled documents of the folder."""
    model = toxicity.train(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    score = spare_name(docs, "toxicity")
    return toxicity.score_toxicity(docs, model, score).filter(F.col(score) < toxicity.CUT_SCORE).drop(score)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return near_duplicates.one_per_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return contamination.without_contamination(docs, read_table(spark, data_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with personal data and revealing terms replaced by their kind."""
    return disclosure.sanitised(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Piece ids of every document."""
    return pieces.encode_documents(docs, pieces.PieceModel.load(piece_model_path()))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", mask_personal_data),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; what each one returns is written and read again for the next."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
