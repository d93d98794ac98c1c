"""Toxicity and quality: held-out accuracy on small made-up texts, and odd rows."""

import os
import random

import numpy as np
from pyspark.sql import functions as F

from reelstats.llm import quality_ranking, toxicity
from reelstats.llm.queries import quality_scores, toxicity_scores
from tests.llm.helpers import documents, with_clashing_columns


def _prose(seed: int, words: int = 60) -> list[str]:
    random.seed(seed)
    return ["".join(random.choices(["an", "the", "or", "in", "st", "ed"], k=random.randint(1, 4))) for _ in range(words)]


def test_unseen_misspelling_scores_high():
    """Made-up insults stand in for real ones."""
    texts, toxic = [], []
    for i in range(240):
        words = _prose(i)
        if i % 2:
            for at in random.sample(range(60), 3):
                words[at] = random.choice(["grubwump", "flonkhead"])
        texts.append(" ".join(words).encode())
        toxic.append(i % 2)
    model = toxicity.fit(texts, toxic)
    clean = _prose(1000)
    assert model.score(" ".join(clean).encode()) < 0.3
    clean[10], clean[40] = "GRUBWUMPP", "grubbwump"
    assert model.score(" ".join(clean).encode()) > 0.7


def test_toxicity_of_odd_rows(spark):
    model = toxicity.fit([b"nice words here", b"bad grubwump words"] * 20, [0, 1] * 20)
    docs = with_clashing_columns(documents(spark, [None, "", "!!!", "x" * 100_000, "nice"])).drop("toxicity")
    scores = [r.toxicity for r in toxicity.score_toxicity(docs, model).collect()]
    assert len(scores) == 5 and all(0 <= s <= 1 for s in scores) and scores[0] == scores[1] == scores[2]
    assert toxicity.fit([], []).score(b"any") == toxicity.fit([b"a"], [0]).score(b"b")


def test_learns_from_long_texts_alone(spark):
    """Every labelled text is longer than the sample takes whole; made-up insults stand all over the toxic ones."""
    texts = []
    for i in range(24):
        words = _prose(i, 5_000)
        if i % 2:
            words[::4] = ["grubwump"] * len(words[::4])
        texts.append(" ".join(words))
    docs = documents(spark, texts)
    model = toxicity.train(docs, docs.selectExpr("doc_id", "cast(doc_id % 2 AS int) AS toxic"))
    assert min(map(len, texts)) > toxicity.SAMPLE_TEXT_CHARS
    assert model.score(" ".join(_prose(99)).encode()) < 0.5 < model.score(b"the grubwump and the grubwump")


def test_held_out_toxicity(spark, data_root):
    d = os.path.join(data_root, "sf0.1")
    rows = toxicity_scores(spark, d).filter("held_out").join(spark.read.parquet(f"{d}/labels.parquet"), "doc_id").collect()
    right = np.mean([r.predicted == r.toxic for r in rows])
    false = np.mean([r.predicted for r in rows if r.toxic == 0])
    assert right > 0.96 and false < 0.02


def test_held_out_quality(spark, data_root):
    d = os.path.join(data_root, "sf0.1")
    rows = quality_scores(spark, d).filter("held_out").join(spark.read.parquet(f"{d}/labels.parquet"), "doc_id").collect()
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.97


def test_quality_of_odd_rows(spark):
    labels = spark.createDataFrame([(0, 1), (1, 0), (1, 0), (2, None), (None, 1)], "doc_id long, quality int")
    docs = with_clashing_columns(documents(spark, ["some words that read well", "### $$$ ###", None, "", "x " * 50_000], [0, 1, 2, None, 0]))
    scored = quality_ranking.score_quality(docs, quality_ranking.train(docs, labels))
    assert all(0 <= r.score <= 1 for r in scored.collect()) and scored.count() == 5
    unlabelled = quality_ranking.train(docs, labels.limit(0))
    assert {round(r.score, 6) for r in quality_ranking.score_quality(docs, unlabelled).collect()} == {0.5}
    assert quality_ranking.score_quality(docs.limit(0), unlabelled).agg(F.count("*")).first()[0] == 0


def test_quality_learns_from_every_labelled_document(spark):
    """Two poor documents among many good ones: every document stands in a pair, and the score tells the labels apart."""
    good = [" ".join(_prose(i)) for i in range(40)]
    docs = documents(spark, [*good, "### $$$ ### | | |", "12 345 6789 12 345 6789"])
    labels = docs.selectExpr("doc_id", "cast(doc_id < 40 AS int) AS quality")
    rows = quality_ranking.with_features(docs).join(labels, "doc_id")
    pairs = quality_ranking.preferences(rows, {1: 40, 0: 2})
    assert pairs.count() == 80 and {r.label for r in pairs.collect()} == {0.0, 1.0}
    scores = {r.doc_id: r.score for r in quality_ranking.score_quality(docs, quality_ranking.train(docs, labels)).collect()}
    assert max(scores[40], scores[41]) < min(scores[i] for i in range(40))
