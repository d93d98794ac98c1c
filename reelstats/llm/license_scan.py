"""Licence notices in documents: fixed phrases, and an exact set-similarity join with templates.

A text block matches a template if it holds at least a given share of the template's words.
Blocks are all runs of words about as long as the template, over line breaks too: a wrapped notice
counts, and template words scattered over a long sentence do not.  Words are ordered by how many
lines of the corpus hold them, rarest first.  A block that reaches the threshold must hold one of
a template's few rarest words (prefix filter), hold enough template words at all (length filter),
and have enough of them left from the first common one on (positional filter).  Only blocks that
pass are compared in full.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Phrases whose words stand in a row, and the licence each one names.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

#: Usual licence notices, by the label they give.
TEMPLATES = {
    "apache-2.0": "Licensed under the Apache License, Version 2.0",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted",
    "cc-by-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "cc-by-nc-4.0": "Licensed under CC BY-NC 4.0",
    "gpl-3.0": "This work is licensed under the GNU General Public License, version 3",
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
}

#: Lower-cases A-Z, keeps digits, letters and all bytes of other scripts, and turns the rest into spaces.
_FOLD = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b >= 128 or b == 10 else 32 for b in range(256))


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_FOLD).split()


class TemplateIndex:
    """Templates by their rarest words, for a containment threshold."""

    def __init__(self, templates: dict[str, str], frequency: dict[bytes, int], threshold: float):
        self.span = {label: int(len(words_of(text.encode())) / threshold) for label, text in templates.items()}
        self.longest = max(self.span.values(), default=0)
        self.sets = {label: frozenset(words_of(text.encode())) for label, text in templates.items()}
        self.need = {label: math.ceil(threshold * len(words) - 1e-9) for label, words in self.sets.items()}
        vocabulary = sorted(set().union(*self.sets.values()), key=lambda w: (frequency.get(w, 0), w))
        self.rank = {w: i for i, w in enumerate(vocabulary)}
        self.prefix = defaultdict(list)
        for label, words in self.sets.items():
            ordered = sorted(words, key=self.rank.get)
            for at, word in enumerate(ordered[: len(ordered) - self.need[label] + 1]):
                self.prefix[word].append((label, len(ordered) - at))

    def matches(self, block: list[bytes]) -> Iterator[tuple[str, float]]:
        """Labels of the templates that ``block`` holds, with the share of each template's words found."""
        known = sorted({w for w in block if w in self.rank}, key=self.rank.get)
        seen = set()
        for at, word in enumerate(known):
            for label, left in self.prefix.get(word, ()):
                if label not in seen and min(left, len(known) - at) >= self.need[label]:
                    seen.add(label)
                    common = len(self.sets[label].intersection(known))
                    if common >= self.need[label]:
                        yield label, common / len(self.sets[label])

    def matches_in_runs(self, words: list[bytes]) -> Iterator[tuple[str, float]]:
        """Labels and shares of every run of ``span`` words that holds a template.

        ``span`` is the template's length over the threshold.  Only runs around a word of some prefix can hold one.
        """
        for at in (i for i, word in enumerate(words) if word in self.prefix):
            for label, _ in self.matches(words[max(0, at - self.longest + 1) : at + self.longest]):
                template, span = self.sets[label], self.span[label]
                common = max(len(template.intersection(words[i : i + span])) for i in range(max(0, at - span + 1), at + 1))
                if common >= self.need[label]:
                    yield label, common / len(template)


def _binary_text(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))


def line_frequencies(docs: DataFrame, vocabulary: set[bytes]) -> dict[bytes, int]:
    """In how many lines of ``docs`` each word of ``vocabulary`` stands; one row per word reaches the driver."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines: Counter = Counter()
        for batch in batches:
            for text in batch.column("text"):
                for line in (text.as_py() or b"").translate(_FOLD).split(b"\n"):
                    lines.update(vocabulary.intersection(line.split()))
        yield pa.RecordBatch.from_pydict({"word": pa.array(lines.keys(), pa.binary()), "lines": pa.array(lines.values(), pa.int64())})

    found = _binary_text(docs).mapInArrow(counted, "word binary, lines long").groupBy("word").agg(F.sum("lines").alias("lines"))
    return {bytes(r.word): r.lines for r in found.collect()}


def scan_licenses(docs: DataFrame, templates: dict[str, str] = TEMPLATES, threshold: float = 0.8,
                  phrases: dict[str, str] = PHRASES) -> DataFrame:
    """Licence marks of every row of ``docs``.

    Columns: ``doc_id``, ``n_words``, ``n_base`` (places of phrases), ``first_word`` and ``last_word``
    (smallest and largest start of one, null without), ``base_labels``, ``labels`` (the templates' too; distinct,
    sorted, comma-joined) and ``score`` (1 for a phrase, else the largest share of a template in a
    block).  A null or empty text has no words and no labels.  Repeated rows each keep their row.
    """
    vocabulary = {w for text in templates.values() for w in words_of(text.encode())}
    index = TemplateIndex(templates, line_frequencies(docs, vocabulary), threshold)
    sought = [(b" %s " % b" ".join(words_of(p.encode())), label) for p, label in phrases.items()]

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [scan(text.as_py() or b"") for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(zip(*rows), kinds))], names=names)

    def scan(text: bytes) -> tuple:
        words = words_of(text)
        joined, starts, base = b" %s " % b" ".join(words), [], set()
        for phrase, label in sought:
            at, counted, word = joined.find(phrase), 0, 0
            while at >= 0:
                word, counted = word + joined.count(b" ", counted, at), at
                starts.append(word)
                base.add(label)
                at = joined.find(phrase, at + 1)
        labels, score = set(base), float(bool(base))
        if not index.prefix.keys().isdisjoint(words):
            for label, share in index.matches_in_runs(words):
                labels.add(label)
                score = max(score, share)
        return (len(words), len(starts), min(starts, default=None), max(starts, default=None),
                ",".join(sorted(base)), ",".join(sorted(labels)), score)

    names = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
    schema = "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    return _binary_text(docs).mapInArrow(scanned, schema)
