"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

Fingerprints that differ in few bits are linked, and linked documents form
groups.  Candidates meet in buckets of equal fingerprint parts.  For each
fingerprint in a bucket, its Hamming distances to a set of reference
fingerprints (the pivots) are tabled.  By the triangle inequality, two
fingerprints within ``max_bits`` of each other have coordinates that differ by
at most ``max_bits`` everywhere, so most pairs are discarded by their tables and
only survivors are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.llm.components import connected_components
from reelstats.llm.rows import matching, row_id
from reelstats.llm.storage import stored

SEED = 42
#: Rows of one bucket that meet in one task; larger buckets are cut into pairs of such parts.
PART_ROWS = 1024
#: Fingerprints that may share a bucket on average before longer keys are used.
BUCKET_ROWS = 256


def _walsh_rows(count: int) -> np.ndarray:
    """Rows of the 64-bit Walsh-Hadamard code, pairwise 32 bits apart, so their tables overlap least."""
    return np.array([sum(((i & row).bit_count() & 1) << i for i in range(64)) for row in range(1, count + 1)], dtype=np.uint64)


PIVOTS = _walsh_rows(16)


def simhash(text: bytes, shingle_words: int) -> int:
    """64-bit SimHash of the word shingles of ``text``, ASCII letters lower-cased; 0 without words.

    Repeated shingles count each time.  A text with fewer words than a shingle
    has one shingle, the whole sequence.  A bit is set if more than half of the
    shingle hashes have it.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(shingle_words, len(words))
    spans = list(zip(starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist()))
    ones = np.zeros(64, np.int64)
    for at in range(0, len(spans), 1 << 17):
        part = spans[at : at + (1 << 17)]
        hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in part), np.uint64, len(part))
        bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(spans), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(doc_id, text_hash, fingerprint)`` per row of ``docs``; a null text counts as empty."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((simhash(t.as_py() or b"", shingle_words) for t in batch.column("text")), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), pa.array(found.view(np.int64))],
                names=["doc_id", "text_hash", "fingerprint"],
            )

    text = F.coalesce(F.col(text_column), F.lit(""))
    narrow = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.xxhash64(text).alias("text_hash"),
                         text.cast("binary").alias("text"))
    return narrow.mapInArrow(hashed, "doc_id long, text_hash long, fingerprint long")


def _forest(size: int, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The linked positions and the smallest position that each reaches."""
    root = np.arange(size)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if np.array_equal(new, root):
            moved = np.flatnonzero(root != np.arange(size))
            return moved, root[moved]
        root = new


def linked_in_buckets(bucket: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between fingerprints of equal ``bucket`` that differ in at most ``max_bits`` bits.

    The links returned are a star per linked set: they connect what all links connect.
    """
    table = np.bitwise_count(prints[:, None] ^ PIVOTS).astype(np.int8)
    order = np.lexsort((table[:, 0], bucket))
    bucket, prints, table = bucket[order], prints[order], table[order]
    left, step, size = np.arange(len(prints)), 0, len(prints)
    a, b = np.empty(0, np.int64), np.empty(0, np.int64)
    kept_a, kept_b, kept = [a], [b], 0
    while left.size:
        step += 1
        left = left[left + step < size]
        right = left + step
        left = left[(bucket[left] == bucket[right]) & (table[right, 0] - table[left, 0] <= max_bits)]
        a, b = left, left + step
        for pivot in range(1, len(PIVOTS)):
            near = np.abs(table[a, pivot] - table[b, pivot]) <= max_bits
            a, b = a[near], b[near]
        near = np.bitwise_count(prints[a] ^ prints[b]) <= max_bits
        kept_a.append(a[near])
        kept_b.append(b[near])
        kept += int(near.sum())
        if kept > 1_000_000:
            a, b = _forest(size, np.concatenate(kept_a), np.concatenate(kept_b))
            kept_a, kept_b, kept = [a], [b], 0
    a, b = _forest(size, np.concatenate(kept_a), np.concatenate(kept_b))
    return prints[a].view(np.int64), prints[b].view(np.int64)


def fingerprint_links(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Edges ``(a, b)`` that connect all fingerprints within ``max_bits`` of each other.

    ``prints`` has one column ``fingerprint`` of distinct values.  With the 64 bits cut
    into ``n`` parts, two fingerprints within ``max_bits`` agree in ``n - max_bits`` parts,
    so one bucket per choice of that many parts misses no link.  ``n`` follows the number
    of fingerprints, which keeps buckets small at any size.  A bucket that is still large
    is cut into parts that meet pair by pair in separate tasks.
    """
    total = prints.count()
    parts = max_bits + 1
    while parts < max_bits + 4 and total > BUCKET_ROWS * 2 ** (64 * (parts - max_bits) / parts):
        parts += 1
    bounds = [64 * i // parts for i in range(parts + 1)]
    masks = [sum((1 << bounds[i + 1]) - (1 << bounds[i]) for i in chosen)
             for chosen in combinations(range(parts), parts - max_bits)]
    signed = [m - (1 << 64) if m >= 1 << 63 else m for m in masks]
    fingerprint = F.col("fingerprint")
    keys = F.array(*[F.struct(F.lit(i).alias("choice"), fingerprint.bitwiseAND(F.lit(m)).alias("bits"))
                     for i, m in enumerate(signed)])
    keyed = prints.select("fingerprint", F.explode(keys).alias("k")).select("fingerprint", "k.choice", "k.bits")
    large = keyed.groupBy("choice", "bits").count().filter(F.col("count") > PART_ROWS)
    cut = F.coalesce(F.ceil(F.col("count") / PART_ROWS), F.lit(1)).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("cut")).cast("int")
    tiles = (
        keyed.join(large, ["choice", "bits"], "left")
        .withColumn("cut", cut)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("cut") - 1)))
        .select("fingerprint", F.xxhash64("choice", "bits", F.least("own", "other"), F.greatest("own", "other")).alias("bucket"))
    )

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, values = np.empty(0, np.int64), np.empty(0, np.uint64)
        for batch in batches:
            bucket = np.concatenate((bucket, batch.column("bucket").to_numpy()))
            values = np.concatenate((values, batch.column("fingerprint").to_numpy().view(np.uint64)))
            done = int(np.searchsorted(bucket, bucket[-1])) if len(bucket) else 0
            yield edges(bucket[:done], values[:done])
            bucket, values = bucket[done:], values[done:]  # the last bucket may go on in the next batch
        yield edges(bucket, values)

    def edges(bucket: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
        a, b = linked_in_buckets(bucket, values, max_bits)
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    return tiles.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(linked, "a long, b long")


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``(doc_id, text_hash, fingerprint, component_id, root)`` for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that a document reaches over links of
    fingerprints within ``max_bits`` bits, its own included.  Texts that are null, empty or
    without words share the fingerprint 0 and are linked like any others.  Repeated rows and
    ids each keep their row.  A component without any id has a null ``component_id``.
    ``root`` is a fingerprint that tells components apart whatever their ids are.
    """
    prints = stored(fingerprints(docs, shingle_words, id_column, text_column), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(fingerprint_links(distinct.select("fingerprint"), max_bits))
    rooted = (
        distinct.join(roots, distinct.fingerprint == roots.node, "left")
        .select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    )
    lowest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = stored(rooted.join(lowest, "root").select("fingerprint", "component_id", "root"), "fingerprint-groups")
    return prints.join(groups, "fingerprint").select("doc_id", "text_hash", "fingerprint", "component_id", "root")


def one_per_group(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """The rows of ``docs`` that stay when one document of each near-duplicate group is kept.

    The document with the smallest id stays (of repeated ids, the one with the smaller text hash; one
    without an id only if none has one); all columns are kept as they are.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_bits)
    kept = (
        groups.groupBy("root")
        .agg(F.min(F.struct(F.col("doc_id").isNull(), row_id().alias("row_id"), "text_hash")).alias("kept"))
        .select("kept.row_id", "kept.text_hash")
    )
    return matching(docs, kept, "left_semi", once=True)
