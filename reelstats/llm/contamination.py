"""Benchmark questions that occur in documents, also with other numbers, names or units.

Texts become templates: numbers, capitalised names and units of measure turn into typed
placeholders.  Windows of template words are hashed and joined between documents and
benchmark.  Where windows line up, the values behind the placeholders are compared: a
copied or re-parameterised question replaces each value by one other value throughout,
while texts that only share a frame do not.  Windows are also hashed word for word, without
regard to case, so that a copy is found whatever its words are taken for.  In scripts without
spaces every character is a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.llm.rows import matching, row_id, text_hash
from reelstats.llm.storage import stored

WINDOW_WORDS = 8
#: Items of fewer words say too little for a template: they match word for word, as a whole sentence or line.
SHORTEST_TEMPLATE = 5
#: Size of the bit map of benchmark windows that every task gets: 2 MB, whatever the benchmark's size.
FILTER_BITS = 24

UNITS = ("mm cm m km in ft yd mi mg g kg lb oz ml l s sec min h hr hour hours minute minutes second seconds day days "
         "week weeks month months year years dollars euros cents percent degrees meters metres miles feet inches").split()

_WORD = np.zeros(256, np.uint8)  # folded letter or digit; 0 separates words
for _code in range(256):
    if _code >= 128 or chr(_code).isalnum():
        _WORD[_code] = ord(chr(_code).lower()) if _code < 128 else _code
_UPPER, _LOWER, _DIGIT, _STOP = (np.isin(np.arange(256), np.frombuffer(s, np.uint8)) for s in (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b".!?:\n"))
_LEAD = np.isin(np.arange(256), [0xE0, 0xE1, *range(0xE3, 0xEA), 0xEF, 0xF0])  # first bytes that _unspaced looks at
_NOWHERE = np.zeros(0, np.int64)
_POWER = np.array([pow(0x9E3779B97F4A7C15, i + 1, 1 << 64) for i in range(64)], np.uint64)
_NUMBER, _NAME, _UNIT = np.uint64(11), np.uint64(13), np.uint64(17)


def _unspaced(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where words begin at or after a character of a script without spaces, and where such scripts' punctuation stands.

    Scripts: Thai, Lao, Burmese, Khmer, kana and Chinese characters.
    """
    at = np.flatnonzero(_LEAD[raw])
    first, second, third = raw[at], raw[at + 1], raw[np.minimum(at + 2, len(raw) - 1)]
    between = lambda low, high: (second >= low) & (second <= high)
    marks = (first == 0xE3) & (second == 0x80) | (first == 0xEF) & (second == 0xBC) & ((third < 0x90) | (third > 0x99) & (third < 0xA1))
    alone = ((first >= 0xE3) & (first <= 0xE9) & ~marks | (first == 0xE0) & between(0xB8, 0xBB)
             | (first == 0xE1) & (between(0x80, 0x82) | between(0x9E, 0x9F)) | (first == 0xF0) & between(0xA0, 0xBF))
    after = np.minimum(at + np.where(first == 0xF0, 4, 3), len(raw) - 1)
    return np.concatenate((at[alone], after[alone])), at[marks]


def _word_hashes(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per word a hash of its folded letters, the same with placeholders, and whether it opens a sentence or line."""
    raw = np.frombuffer(b"\n" + text + b"\n\n", np.uint8)
    letters, stop = _WORD[raw], _STOP[raw]
    begins, marks = (_NOWHERE, _NOWHERE) if text.isascii() else _unspaced(raw)
    if len(marks):
        letters[np.minimum(marks[:, None] + np.arange(3), len(raw) - 1)] = 0
        stop[marks] = True
    first = letters[:-1] == 0
    first[begins - 1] = True
    starts = np.flatnonzero((letters[1:] != 0) & first) + 1
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, bool)
    offset = np.minimum(np.arange(len(raw)) - np.repeat(np.append(0, starts), np.diff(np.append([0, *starts], len(raw)))), 63)
    value = np.add.reduceat(letters * _POWER[offset], starts)
    other = np.add.reduceat(((letters != 0) & ~_DIGIT[raw]).astype(np.int32), starts)
    stops = np.concatenate(([0], np.cumsum(stop)))
    opens = np.append(True, stops[starts[1:]] > stops[starts[:-1]])
    number = other == 0
    name = _UPPER[raw[starts]] & _LOWER[raw[starts + 1]] & ~opens
    unit = np.append(False, number[:-1]) & np.isin(value, _UNIT_HASHES)
    return value, np.select([number, unit, name], [_NUMBER, _UNIT, _NAME], value), opens


_UNIT_HASHES = np.zeros(0, np.uint64)
_UNIT_HASHES = _word_hashes(" ".join(UNITS).encode())[0]


def _mixed(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` neighbours along the last axis."""
    count = words.shape[-1] - size + 1
    mixed = np.zeros((*words.shape[:-1], count), np.uint64)
    for i in range(size):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + words[..., i : i + count]
    return mixed ^ (mixed >> np.uint64(32))


def template_windows(words: tuple[np.ndarray, ...], size: int) -> tuple[np.ndarray, ...]:
    """``(position, hash, framed, worded)`` of each window, and the hashes of all words behind placeholders.

    ``framed`` windows, in which at least half of the words are literal, come as templates.  Every
    window with a placeholder also comes word for word (``worded``).  Windows of fewer than
    ``SHORTEST_TEMPLATE`` words come word for word only, where they are a whole sentence or line.
    """
    value, template, opens = words
    slots = np.where(template == value, np.uint64(0), value)
    count = len(value) - size + 1
    if count < 1:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, bool), np.zeros(0, bool), slots
    if size < SHORTEST_TEMPLATE:
        at = np.flatnonzero(opens[:count] & np.append(opens[1:], True)[size - 1 :])
        return at, _mixed(value, size)[at], np.zeros(len(at), bool), np.ones(len(at), bool), slots
    literal = np.concatenate(([0], np.cumsum(template == value)))
    literal = literal[size:] - literal[:-size]
    framed = 2 * literal >= size
    form, at = np.nonzero(np.stack((framed, literal < size)))
    return at, _mixed(np.stack((template, value)), size)[form, at], framed[at], form == 1, slots


def _windows(texts: DataFrame, sizes: list[int] | None = None, known: np.ndarray | None = None) -> DataFrame:
    """Windows of ``texts(row_id, text_hash, text)``, as templates and word for word (see ``template_windows``).

    ``slots`` holds the hashes of the words behind placeholders, and 0 for words that the window's hash covers.
    Without ``sizes``, a text shorter than ``WINDOW_WORDS`` is one window.  Given the bit map
    ``known``, only windows in it are returned.
    """

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, digest, text in zip(*(batch.column(i) for i in range(3))):
                raw = text.as_py() or b""
                words = _word_hashes(raw)
                for size in sizes or [min(WINDOW_WORDS, max(1, len(words[0])))]:
                    at, mixed, framed, worded, slots = template_windows(words, size)
                    if known is not None:
                        place = mixed >> np.uint64(64 - FILTER_BITS)
                        hit = (known[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1
                        at, mixed, framed, worded = at[hit], mixed[hit], framed[hit], worded[hit]
                    if len(at):
                        values = np.where(worded[:, None], np.uint64(0), slots[at[:, None] + np.arange(size)]).view(np.int64)
                        ends = np.arange(0, values.size + 1, size, dtype=np.int32)
                        yield pa.RecordBatch.from_arrays(
                            [pa.repeat(row, len(at)), pa.repeat(digest, len(at)), pa.repeat(pa.scalar(size, pa.int32()), len(at)),
                             pa.array(at), pa.array(framed), pa.array(mixed.view(np.int64)), pa.ListArray.from_arrays(ends, values.ravel())],
                            names=["row_id", "text_hash", "size", "position", "framed", "window", "slots"])

    schema = "row_id long, text_hash long, size int, position long, framed boolean, window long, slots array<long>"
    return texts.mapInArrow(found, schema)


def _bit_map(windows: DataFrame) -> np.ndarray:
    """The windows' leading hash bits as a bit map; at most ``2**FILTER_BITS / 8`` rows reach the driver."""
    bit = F.pow(F.lit(2), F.shiftrightunsigned("window", 64 - FILTER_BITS).bitwiseAND(F.lit(7))).cast("int")
    cell = F.shiftrightunsigned("window", 64 - FILTER_BITS + 3)
    table = windows.groupBy(cell.alias("cell")).agg(F.bit_or(bit).alias("bits")).toArrow()
    known = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
    known[table.column("cell").to_numpy()] = table.column("bits").to_numpy()
    return known


def find_contamination(docs: DataFrame, benchmark: DataFrame, min_share: float = 0.5) -> DataFrame:
    """``(row_id, text_hash, item_id, share, changed)``: documents that hold at least ``min_share`` of a benchmark item.

    ``share`` counts the item's windows found in the document, word for word or as templates in
    alignments whose placeholders are consistent: each value of the item stands for one value of
    the document and the other way round.  It is the share of all windows or, if larger, of those
    that have a template.  ``changed`` tells a re-parameterised copy from a literal one.
    ``row_id`` is the ``doc_id`` (see ``rows.row_id`` for null ones).  Null or empty texts on either
    side never match; items shorter than a window match as a whole, and those of fewer than
    ``SHORTEST_TEMPLATE`` words only where they are a whole sentence or line.  Repeated rows give
    one result row.
    """
    texts = benchmark.filter("item_id IS NOT NULL").select(
        F.col("item_id").cast("long").alias("row_id"), text_hash().alias("text_hash"), F.col("text").cast("binary"))
    items = stored(_windows(texts.dropDuplicates(["row_id", "text_hash"])), "benchmark-windows")
    sizes = [r.size for r in items.select("size").distinct().collect()]  # at most WINDOW_WORDS
    hits = _windows(docs.select(row_id().alias("row_id"), text_hash().alias("text_hash"), F.col("text").cast("binary")),
                    sizes or [WINDOW_WORDS], _bit_map(items))
    wanted = items.select(F.col("row_id").alias("item_id"), F.col("text_hash").alias("item_hash"), "size", "window",
                          F.col("position").alias("item_position"), "framed", F.col("slots").alias("item_slots"))
    counted = lambda total, framed: (F.count("*").alias(total), F.count_if("framed").alias(framed))
    totals = wanted.select("item_id", "item_hash", "item_position", "framed").distinct().groupBy("item_id", "item_hash").agg(*counted("total", "total_framed"))
    pair = ["row_id", "text_hash", "item_id", "item_hash"]
    values = F.filter(F.arrays_zip(F.col("item_slots").alias("item"), F.col("slots").alias("doc")), lambda v: (v["item"] != 0) | (v["doc"] != 0))
    place = F.struct(F.col("item_position").alias("position"), "framed")
    aligned = (
        hits.drop("framed").join(wanted, ["window", "size"])
        .groupBy(*pair, (F.col("position") - F.col("item_position")).alias("shift"))
        .agg(F.collect_set(place).alias("positions"), F.collect_set(F.when(F.col("item_slots") == F.col("slots"), place)).alias("copied"),
             F.array_distinct(F.flatten(F.collect_set(values))).alias("values"))
    )
    one_to_one = (F.size(F.array_distinct("values.item")) == F.size("values")) & (F.size(F.array_distinct("values.doc")) == F.size("values"))
    return (
        aligned.select(*pair, (one_to_one & F.exists("values", lambda v: v["item"] != v["doc"])).alias("changed"),
                       F.explode(F.when(one_to_one, F.col("positions")).otherwise(F.col("copied"))).alias("place"))
        .groupBy(*pair, "place.position", "place.framed").agg(F.min("changed").alias("changed"))
        .groupBy(*pair).agg(*counted("found", "found_framed"), F.max("changed").alias("changed"))
        .join(totals, ["item_id", "item_hash"])
        .withColumn("share", F.greatest(F.col("found") / F.col("total"), F.try_divide("found_framed", "total_framed")))
        .filter(F.col("share") >= min_share)
        .groupBy("row_id", "text_hash", "item_id")
        .agg(F.max("share").alias("share"), F.min("changed").alias("changed"))
    )


def without_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with all their columns.

    The rows to leave out are written first, so their size is known when the join is planned: Spark sends a list below
    its broadcast limit to the texts, and shuffles texts only for a longer one.
    """
    held = stored(find_contamination(docs, benchmark).select("row_id", "text_hash").distinct(), "contaminated-rows")
    return matching(docs, held, "left_anti")
