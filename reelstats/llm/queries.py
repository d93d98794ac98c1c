"""Jobs over a data folder: each function takes ``(spark, data_dir)`` and applies one operator to whole tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm import (contamination, disclosure, license_scan, link_trust, near_duplicates, pieces,
                           quality_ranking, risk_rules, toxicity, vector_neighbours)
from reelstats.sources.tables import read_table


def piece_model_path() -> str:
    """The byte-pair model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def held_out(folds: int, fold: int) -> Column:
    """Rows kept out of training, by the CRC-32 of their id as text; never for a null id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data and revealing terms in every document."""
    found = disclosure.find_personal_data(read_table(spark, data_dir, "documents"))
    count = lambda i: F.size(F.filter("base", lambda s: s["kind"] == i)).cast("long")
    return found.select(
        "doc_id", *[count(i).alias(f"n_{kind}") for i, kind in enumerate(disclosure.PATTERNS)],
        F.sha2(disclosure.span_text(F.col("base")), 256).alias("base_sha256"), disclosure.span_text(F.col("spans")).alias("spans"))


def licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return license_scan.scan_licenses(read_table(spark, data_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = near_duplicates.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a quarter of the labels is held out."""
    docs, apart = read_table(spark, data_dir, "documents"), held_out(4, 2)
    model = quality_ranking.train(docs, read_table(spark, data_dir, "labels").filter(~apart))
    scored = quality_ranking.score_quality(docs, model)
    return scored.select("doc_id", apart.alias("held_out"), "score", (F.col("score") >= quality_ranking.CUT_SCORE).cast("int").alias("predicted"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every document, and whether they decode to the same text."""
    return pieces.encode_documents(read_table(spark, data_dir, "documents"), pieces.PieceModel.load(piece_model_path()))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text metrics of every document, and whether it passes the base and the risk-controlled rules."""
    judged = risk_rules.judge_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
                         F.array_join("failed_rules", ",").alias("failed_rules"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; a third of the labels is held out."""
    docs, apart = read_table(spark, data_dir, "documents"), held_out(3, 1)
    model = toxicity.train(docs, read_table(spark, data_dir, "labels").filter(~apart))
    scored = toxicity.score_toxicity(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", apart.alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= toxicity.CUT_SCORE).cast("int").alias("predicted"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, by rule or by its host's place in the link graph."""
    return link_trust.judge_urls(read_table(spark, data_dir, "pages")).select("page_id", "host", "path", "rule", "verdict", "trust", "distrust")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, also with other numbers, names or units."""
    found = contamination.find_contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(F.nullif("row_id", F.lit(-(2**63))).alias("doc_id"), "item_id", "share", "changed")


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-duplicate group of every vector, by a cosine of 0.9 or more."""
    return vector_neighbours.near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))
