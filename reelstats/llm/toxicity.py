"""Toxic documents: averaged subword embeddings under a linear softmax, trained in numpy.

Words are bags of byte n-grams that include the word's edges, so a misspelt insult
shares most of its vectors with the word it stands for.  The embeddings of a few
neighbouring words are averaged and classified; a document is as toxic as its most
toxic window.  Only documents are labelled, so training first gives every window its
document's label and then keeps, for each toxic document, the window that scores highest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHORTEST, LONGEST = 3, 6
BUCKET_BITS = 17
WIDTH = 8
WINDOW_WORDS = 2
#: Bounds of the labelled sample that the model is fitted on, on the driver.
SAMPLE_PER_CLASS = 800
SAMPLE_TEXT_CHARS = 20_000
#: A longer text of the sample is represented by so many pieces, spread evenly over all of it.
SAMPLE_PIECES = 40
#: Score from which a document counts as toxic.
CUT_SCORE = 0.7

_LETTER = np.zeros(256, np.uint8)  # what a byte counts as inside a word; 0 separates words
for _code in range(256):
    if _code >= 128 or chr(_code).isalnum():
        _LETTER[_code] = ord(chr(_code).lower()) if _code < 128 else _code
_POWERS = np.array([pow(1_000_003, i + 1, 1 << 32) for i in range(64)], np.uint32)


def _subwords(text: bytes) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Where words start (one before their first byte), and per n-gram length the buckets and which are real."""
    letters = _LETTER[np.frombuffer(b"  " + text + b"  ", np.uint8)]
    size = len(letters)
    gaps = np.concatenate(([0], np.cumsum(letters == 0)))
    starts = np.flatnonzero((letters[1:] != 0) & (letters[:-1] == 0))
    grams, mixed = [], letters.astype(np.uint32)
    for n in range(2, LONGEST + 1):
        mixed = mixed[:-1] * np.uint32(16_777_619) + letters[n - 1 :]
        if n >= SHORTEST:
            inside = gaps[n - 1 : size] == gaps[1 : size - n + 2]
            grams.append(((mixed * np.uint32(2_654_435_761)) >> np.uint32(32 - BUCKET_BITS), inside))
    if len(starts):  # the whole word, at its start
        offset = np.minimum(np.arange(size) - np.repeat(np.append(0, starts), np.diff(np.append([0, *starts], size))), 63)
        word = np.add.reduceat(letters * _POWERS[offset], starts, dtype=np.uint32)
        whole, real = np.zeros(size - 1, np.uint32), np.zeros(size - 1, bool)
        whole[starts] = (word * np.uint32(2_654_435_761)) >> np.uint32(32 - BUCKET_BITS)
        real[starts] = True
        grams.append((whole, real))
    return starts, grams


@dataclass(frozen=True)
class ToxicityModel:
    """``weights`` per n-gram bucket (embedding times softmax weights); ``scale`` turns a text's evidence into a score."""

    weights: np.ndarray
    scale: tuple[float, float, float] = (0.0, 0.0, 0.0)

    def margins(self, text: bytes) -> np.ndarray:
        """The margin of every run of ``WINDOW_WORDS`` words of the whole text; one of 0 without words."""
        starts, grams = _subwords(text)
        if not len(starts):
            return np.zeros(1, np.float64)
        size = len(text) + 5
        total, count = np.zeros(size), np.zeros(size, np.int64)
        for bucket, inside in grams:
            total[1 : len(bucket) + 1] += np.where(inside, self.weights[bucket], 0)
            count[1 : len(bucket) + 1] += inside
        total, count = np.cumsum(total), np.cumsum(count)
        begin = starts[: max(1, len(starts) - WINDOW_WORDS + 1)]
        end = np.append(starts[WINDOW_WORDS:], size - 1)[: len(begin)]
        return (total[end] - total[begin]) / np.maximum(1, count[end] - count[begin])

    def evidence(self, text: bytes) -> tuple[float, float, float]:
        """The highest margin, the highest one of a window apart from it, and 1."""
        margins = self.margins(text)
        top = int(margins.argmax())
        apart = np.concatenate((margins[: max(0, top - WINDOW_WORDS + 1)], margins[top + WINDOW_WORDS :]))
        return float(margins[top]), float(apart.max() if len(apart) else min(0.0, margins.min())), 1.0

    def score(self, text: bytes) -> float:
        return float(1 / (1 + np.exp(-np.clip(np.dot(self.scale, self.evidence(text)), -30, 30))))


def _windows(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all n-grams in word order, and how many each window of words has."""
    starts, grams = _subwords(text)
    if not len(starts):
        return np.zeros(0, np.int32), np.zeros(0, np.int64)
    places = [np.flatnonzero(inside) for _, inside in grams]
    place = np.concatenate(places)
    bucket = np.concatenate([g[p] for (g, _), p in zip(grams, places)]).astype(np.int32)
    window = (np.searchsorted(starts, place, "right") - 1) // WINDOW_WORDS
    keep = window >= 0
    order = np.argsort(window[keep], kind="stable")
    counts = np.bincount(window[keep])
    return bucket[keep][order], counts[counts > 0]


class _Trainer:
    """Embeddings and softmax weights under AdaGrad steps on mini-batches of windows."""

    def __init__(self, buckets: np.ndarray, counts: np.ndarray, seed: int):
        self.random = np.random.default_rng(seed)
        self.buckets, self.counts = buckets, counts
        self.begin = np.concatenate(([0], np.cumsum(counts)))[:-1]
        self.table = self.random.normal(0, 0.1, (1 << BUCKET_BITS, WIDTH))
        self.softmax = self.random.normal(0, 0.1, (WIDTH, 2))
        self.table_steps = np.full(self.table.shape, 1e-6)
        self.softmax_steps = np.full(self.softmax.shape, 1e-6)

    def epoch(self, windows: np.ndarray, toxic: np.ndarray, batch: int = 2048, rate: float = 0.1) -> None:
        order = self.random.permutation(len(windows))
        for at in range(0, len(order), batch):
            chosen, label = windows[order[at : at + batch]], toxic[order[at : at + batch]]
            count = self.counts[chosen]
            first = np.cumsum(count) - count
            gram = self.buckets[np.repeat(self.begin[chosen] - first, count) + np.arange(count.sum())]
            mean = np.add.reduceat(self.table[gram], first, axis=0) / count[:, None]
            logits = mean @ self.softmax
            wrong = np.exp(logits - logits.max(axis=1, keepdims=True))
            wrong /= wrong.sum(axis=1, keepdims=True)
            wrong[np.arange(len(label)), label] -= 1
            back = (wrong @ self.softmax.T) / count[:, None]
            step = np.stack([np.bincount(gram, np.repeat(column, count), len(self.table)) for column in back.T], axis=1)
            self.table_steps += step**2
            self.table -= rate * step / np.sqrt(self.table_steps)
            step = mean.T @ wrong
            self.softmax_steps += step**2
            self.softmax -= rate * step / np.sqrt(self.softmax_steps)

    def weights(self) -> np.ndarray:
        return self.table @ (self.softmax[:, 1] - self.softmax[:, 0])


def _calibrated(evidence: np.ndarray, toxic: np.ndarray) -> tuple[float, float, float]:
    """Weights of a ridge-regularised logistic fit of the labels on the evidence."""
    centre, spread = evidence.mean(axis=0), evidence.std(axis=0)
    centre[-1], spread[-1] = 0, 1
    x = (evidence - centre) / np.where(spread > 0, spread, 1)
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.05 * np.eye(len(w)), x.T @ (p - toxic) + 0.05 * w)
    w = w / np.where(spread > 0, spread, 1)
    w[-1] -= w @ centre
    return tuple(map(float, w))


def fit(texts: list[bytes], toxic: list[int], rounds: int = 3, seed: int = 7) -> ToxicityModel:
    """Fit on labelled texts; without both labels, every text scores the share of toxic labels (0 without labels)."""
    if len(set(toxic)) < 2:
        share = float(np.clip(np.mean(toxic) if toxic else 0, 0.01, 0.99))
        return ToxicityModel(np.zeros(1 << BUCKET_BITS, np.float32), (0.0, 0.0, float(np.log(share / (1 - share)))))
    found = [_windows(t) for t in texts]
    owner = np.repeat(np.arange(len(texts)), [len(c) for _, c in found])
    trainer = _Trainer(np.concatenate([b for b, _ in found]), np.concatenate([c for _, c in found]), seed)
    del found
    label = np.array(toxic)
    every = np.arange(len(owner))
    clean = every[label[owner] == 0]
    trainer.epoch(every, label[owner])
    for _ in range(rounds):
        weights = trainer.weights()
        margin = np.add.reduceat(weights[trainer.buckets], trainer.begin) / trainer.counts
        ranked = np.lexsort((-margin, owner))
        top = ranked[np.unique(owner[ranked], return_index=True)[1]]
        top = top[label[owner[top]] == 1]
        again = np.tile(top, max(1, len(clean) // (4 * max(1, len(top)))))
        trainer.epoch(np.concatenate((clean, again)), np.repeat([0, 1], [len(clean), len(again)]))
    model = ToxicityModel(trainer.weights().astype(np.float32))
    return ToxicityModel(model.weights, _calibrated(np.array([model.evidence(t) for t in texts]), label))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int = SAMPLE_PER_CLASS) -> pd.DataFrame:
    """At most ``per_class`` texts per label value, picked by a hash of their id: the only rows that reach the driver.

    Of texts beyond ``SAMPLE_TEXT_CHARS`` the sample has ``SAMPLE_PIECES`` pieces with that length in all.
    """
    known = labels.filter(F.col(label).isin(0, 1)).groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    picked = [known.filter(F.col("label") == v).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for v in (0, 1)]
    sample = F.broadcast(picked[0].union(picked[1]))  # at most 2 * per_class rows
    size = SAMPLE_TEXT_CHARS // SAMPLE_PIECES
    pieces = F.expr(f"array_join(transform(sequence(0, {SAMPLE_PIECES - 1}), i -> "
                    f"substring(text, cast(i * (length(text) - {size}) / {SAMPLE_PIECES - 1} AS int) + 1, {size})), ' ')")
    text = F.when(F.length("text") > SAMPLE_TEXT_CHARS, pieces).otherwise(F.coalesce("text", F.lit("")))
    texts = docs.select("doc_id", "text").join(F.broadcast(sample.select("doc_id")), "doc_id", "left_semi").select("doc_id", text.alias("text"))
    return texts.join(sample, "doc_id").dropDuplicates(["doc_id"]).orderBy("doc_id").toPandas()


def train(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on a bounded sample of ``labels`` (``doc_id, toxic``); null labels are left out."""
    sample = labelled_sample(docs, labels, "toxic")
    return fit([t.encode() for t in sample["text"]], sample["label"].tolist())


def score_toxicity(docs: DataFrame, model: ToxicityModel, column: str = "toxicity") -> DataFrame:
    """``docs`` with a score from 0 to 1 over each whole text in ``column``; a null text counts as empty.

    A column that already has that name is replaced.
    """

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([model.score(t or b"") for t in batch], dtype="float64")

    return docs.withColumn(column, score(F.col("text").cast("binary")))
