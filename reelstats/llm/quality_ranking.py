"""Document quality by Bradley-Terry pairwise ranking.

Every labelled good document is preferred to a labelled poor one.  A linear score over text
features is fitted to such pairs by logistic loss on the differences of their features, so no
class balance or intercept enters.  Every labelled document stands in a pair.  The cut between good
and poor is a quantile of the scores of all labelled documents, at the share of poor labels.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Documents of the rarer label that each document of the other one is paired with.
PARTNERS = 4
FEATURES = ["symbols", "upper", "digits", "bars", "marks", "repeated_words", "repeated_next", "repeated_triples",
            "repeated_lines", "word_length", "words", "empty"]
#: Score that a document at the cut gets.
CUT_SCORE = 0.7

_CLASSES = [np.isin(np.arange(256), np.frombuffer(s, np.uint8)) for s in (
    b"#*$%&<>^~=_{}[]\\@", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"|", b"!?")]


def features(text: bytes) -> list[float]:
    """Shares of kinds of characters, of repeated words, neighbours, word triples and lines, and sizes; of the whole text."""
    words = text.lower().split()
    if not words:
        return [0.0] * (len(FEATURES) - 1) + [1.0]
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    chars = sum(map(len, words))
    lines = [line for line in text.split(b"\n") if line.strip()]
    triples = list(zip(words, words[1:], words[2:]))
    same = sum(a == b for a, b in zip(words, words[1:]))
    root = np.sqrt([counts[c].sum() / chars for c in _CLASSES])
    return [*root.tolist(), 1 - len(set(words)) / len(words), same / len(words), 1 - len(set(triples)) / max(1, len(triples)) if triples else 0.0,
            1 - len(set(lines)) / len(lines), min(20.0, chars / len(words)), float(np.log(len(words))), 0.0]


def with_features(docs: DataFrame) -> DataFrame:
    """``(doc_id, features)`` per row of ``docs``."""

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([features(t.as_py() or b"") for t in batch.column("text")], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), found], names=["doc_id", "features"])

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(measured, "doc_id long, features array<double>")


@dataclass(frozen=True)
class QualityModel:
    """Linear score ``weights . features``; ``cut`` is the score at the chosen quantile, ``spread`` the scores' scale."""

    weights: np.ndarray
    cut: float
    spread: float

    def score(self, x: np.ndarray) -> np.ndarray:
        shifted = (x @ self.weights - self.cut) / self.spread + np.log(CUT_SCORE / (1 - CUT_SCORE))
        return 1 / (1 + np.exp(-np.clip(shifted, -30, 30)))


def preferences(rows: DataFrame, counts: dict[int, int]) -> DataFrame:
    """``(difference, label)`` per pair of a good and a poor document of ``rows(doc_id, features, quality)``.

    Documents are numbered by label, and those of the commoner label go round those of the rarer one, so each has a
    partner.  Every other pair is turned round, with label 0.
    """
    rare = min(counts, key=counts.get)
    numbered = [
        rows.filter(F.col("quality") == v).select("features").rdd.zipWithIndex().map(lambda r: (r[1], r[0].features)).toDF("number long, features array<double>")
        for v in (rare, 1 - rare)
    ]
    partner = F.explode(F.sequence(F.lit(0), F.lit(min(PARTNERS, counts[rare]) - 1)))
    common = numbered[1].select(F.col("number").alias("other"), F.col("features").alias("others"), partner.alias("turn"))
    pairs = common.withColumn("number", (F.col("other") + F.col("turn")) % counts[rare]).join(numbered[0], "number")
    label = (F.col("other") + F.col("turn")) % 2
    sign = F.when((label == 1) == F.lit(rare == 1), 1.0).otherwise(-1.0)
    return pairs.select(array_to_vector(F.zip_with("features", "others", lambda a, b: (a - b) * sign)).alias("difference"), label.cast("double").alias("label"))


def train(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on every document with a ``labels.quality`` of 0 or 1; with one label only, all documents score 0.5."""
    known = labels.filter(F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    rows = with_features(docs).join(known, "doc_id").dropDuplicates(["doc_id"]).sortWithinPartitions("doc_id").persist()
    try:
        counts = {r.quality: r["count"] for r in rows.groupBy("quality").count().collect()}
        if len(counts) < 2:
            return QualityModel(np.zeros(len(FEATURES)), float(np.log(CUT_SCORE / (1 - CUT_SCORE))), 1.0)
        ranking = LogisticRegression(featuresCol="difference", fitIntercept=False, regParam=1e-4)
        weights = ranking.fit(preferences(rows, counts)).coefficients.toArray()
        score = sum(F.col("features")[i] * float(w) for i, w in enumerate(weights))
        found = rows.select("quality", score.alias("score")).agg(
            F.percentile_approx("score", counts[0] / (counts[0] + counts[1]), 100_000).alias("cut"),
            F.stddev_pop(F.when(F.col("quality") == 1, F.col("score"))).alias("spread")).first()
        return QualityModel(weights, found.cut, found.spread or 1.0)
    finally:
        rows.unpersist()


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``(doc_id, score)`` for every row of ``docs``; null and empty texts are scored as empty, repeated rows each."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array([features(t.as_py() or b"") for t in batch.column("text")]).reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.score(x))], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text")).mapInArrow(scored, "doc_id long, score double")
