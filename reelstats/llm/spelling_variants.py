"""Spelling variants: words that differ by one letter, grouped under the form that is written far more often.

Near words are found over variable-length grams.  The dictionary holds the grams that many words contain; rarer ones
are pruned.  A word is cut into the longest dictionary grams that start at each of its letters, without those that lie
inside another one, so frequent beginnings and endings become long grams with short lists of words.

One edit changes only grams close to it.  The most grams that any single edit of a word can affect give the number that
the word must share with each of its near words.  Sorted from the rarest, the lists of its first ``affected + 1`` grams
therefore hold all of them; what meets there is verified by its edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.llm.storage import stored

SHORTEST_GRAM = 2
LONGEST_GRAM = 8
#: Grams in fewer words than this are pruned from the dictionary.
COMMON_GRAM = 40
#: Bound of the dictionary, which every task gets; the pruning limit rises with the number of words to keep it.
MOST_GRAMS = 200_000
#: A form is at least so many times as frequent as its variant.
TIMES = 5

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def document_words(docs: DataFrame) -> DataFrame:
    """``(doc_id, word)`` for every run of Latin letters in whole texts; only A to Z are lower-cased, null texts have none."""
    runs = F.regexp_extract_all(F.translate("text", _UPPER, _LOWER), F.lit("[a-zÀ-ÿ]+"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word"))


def _common_grams(words: DataFrame) -> dict[str, int]:
    """The frequency-pruned dictionary: how many words hold each gram, at most ``MOST_GRAMS`` of them."""
    grams = F.expr(f"""array_distinct(flatten(transform(sequence({SHORTEST_GRAM}, least({LONGEST_GRAM}, length(word))),
        size -> transform(sequence(1, length(word) - size + 1), at -> substring(word, at, size)))))""")
    places = words.agg(F.sum(F.length("word") * (LONGEST_GRAM - SHORTEST_GRAM + 1))).first()[0] or 0
    held = words.select(F.explode(grams).alias("gram")).groupBy("gram").agg(F.count("*").alias("n"))
    return dict(map(tuple, held.filter(F.col("n") >= max(COMMON_GRAM, places // MOST_GRAMS + 1)).toLocalIterator()))


def gram_spans(word: str, longest: int, common: dict[str, int]) -> list[tuple[int, int]]:
    """Start and end of the variable-length grams of ``word``, none of them longer than ``longest`` or inside another."""
    spans, covered = [], 0
    for start in range(len(word) - SHORTEST_GRAM + 1):
        end = min(start + longest, len(word))
        while end - start > SHORTEST_GRAM and word[start:end] not in common:
            end -= 1
        if end > covered:
            spans.append((start, end))
            covered = end
    return spans


def most_affected(spans: list[tuple[int, int]], longest: int, letters: int) -> int:
    """The most grams that one edit can change; a near word shares all the others, and always at least one.

    An edit at a place can only change grams that it touches, and those that a gram of ``longest`` letters which
    touches it could hold.  With grams of at most half a word, its first or its last gram stays out of reach.
    """
    starts, ends = np.array(spans).T
    place = np.arange(letters + 1)
    reached = np.searchsorted(ends, place + longest, "right") - np.searchsorted(starts, place - longest + 1, "left")
    return min(int(reached.max()), len(spans) - 1)


def _gram_lists(words: DataFrame, common: dict[str, int], shortest_word: int) -> DataFrame:
    """``(size, gram, place, longer, word, n)``: the rarest grams of every word, for partners as long and one letter longer.

    ``size`` is the length of the shorter word of a pair.  The longer one lists each gram also one place further
    left, where it stands in the shorter one if the letter between them comes first.
    """

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [[] for _ in range(5)]
            for at, word in enumerate(batch.column("word").to_pylist()):
                for size in range(max(shortest_word, len(word) - 1), len(word) + 1):
                    longest = min(LONGEST_GRAM, size // 2)
                    spans = gram_spans(word, longest, common)
                    rarest = sorted((common.get(word[a:b], 0), word[a:b], a) for a, b in spans)
                    for _, gram, start in rarest[: most_affected(spans, longest, len(word)) + 1]:
                        for place in range(start - (size < len(word)), start + 1):
                            for column, value in zip(rows, (at, size, gram, place, size < len(word))):
                                column.append(value)
            kept = batch.take(pa.array(rows[0], pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [*map(pa.array, rows[1:], (pa.int32(), pa.string(), pa.int32(), pa.bool_())), *kept.columns],
                names=["size", "gram", "place", "longer", "word", "n"])

    return words.select("word", "n").mapInArrow(listed, "size int, gram string, place int, longer boolean, word string, n long")


def near_words(words: DataFrame, shortest_word: int = 6) -> DataFrame:
    """``(word, n, near, near_n)``, both ways round, for all words one inserted, deleted or replaced code point apart.

    ``words`` has distinct words of at least ``shortest_word`` code points and their numbers of occurrences ``n``.
    """
    if shortest_word < 2 * SHORTEST_GRAM:
        raise ValueError(f"near words are sought from {2 * SHORTEST_GRAM} letters on")
    lists = stored(_gram_lists(words, _common_grams(words), shortest_word), "gram-lists")
    one, other = lists.filter("NOT longer").drop("longer").alias("one"), lists.alias("other")
    met = one.join(other, ["size", "gram", "place"]).filter(
        (F.col("other.longer") | (F.col("one.word") < F.col("other.word")))
        & (F.levenshtein("one.word", "other.word", 1) == 1))
    pairs = met.select("one.word", "one.n", F.col("other.word").alias("near"), F.col("other.n").alias("near_n")).distinct()
    turned = F.array(F.struct("word", "n", "near", "near_n"),
                     F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    return pairs.select(F.inline(turned))


def _roots(forms: DataFrame) -> DataFrame:
    """``(word, root)`` for words that have a form: the last one that is reached from form to form.

    Every form is ``TIMES`` times as frequent as its variant, so chains are short and without circles.
    """
    links = stored(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        longer = links.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved"))
        longer = stored(longer, "form-roots")
        links = longer.drop("moved")
        if longer.filter("moved").isEmpty():
            return links


def spelling_variants(occurrences: DataFrame, shortest_word: int = 6, fewest: int = 5) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for every word with at least ``fewest`` occurrences.

    ``occurrences`` has a column ``word`` with one row per occurrence.  Null and shorter words are left out.
    ``form`` is the most frequent near word (of equally frequent ones the first in code-point order) if it is at
    least ``TIMES`` times as frequent as the word, else null; ``root`` follows forms to the last one.  An empty table
    gives an empty result.
    """
    counted = occurrences.filter(F.length("word") >= shortest_word).groupBy("word").agg(F.count("*").alias("n"))
    words = stored(counted.filter(F.col("n") >= fewest), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word")))
    near = near_words(words, shortest_word).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    enough = -F.col("best.n") >= TIMES * F.col("n")
    found = stored(
        words.join(near, "word", "left").select(
            "word", F.when(enough, F.col("best.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(enough, -F.col("best.n")).alias("form_n")), "word-forms")
    return found.join(_roots(found.filter("form IS NOT NULL")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
