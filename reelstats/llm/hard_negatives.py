"""Hard negatives for contrastive training: rows of other labels that score nearly as high as a row of the same label.

Anchors are scored against all rows, tile by tile.  Components are rounded to integers, and a tile of anchors is
multiplied with a tile of rows by Strassen's recursion, whose additions are exact on integers, so scores and ties are
the same however the rows are cut.  Every tile gives each anchor a short list of its best rows; such lists merge into
the best of all tiles, first those of the positives, then, in a second pass, those of the negatives in the score window
that each positive sets.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstats.llm.storage import stored

#: Anchors and rows of one tile; a task holds one of each and their product.
ANCHOR_TILE, ROW_TILE = 1024, 8192
#: Side of a block at which the recursion multiplies directly.
DIRECT = 32
#: Squared length of a vector of integers up to which a hundred times any score fits in 64 bits.
MOST_SQUARED = 2.0**63 / 100

_NONE = np.iinfo(np.int64).min


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The product of two int64 matrices; odd sides are padded with zeros."""
    (m, k), n = a.shape, b.shape[1]
    if min(m, k, n) <= DIRECT:
        return a @ b
    if m % 2 or k % 2 or n % 2:
        return strassen(np.pad(a, ((0, m % 2), (0, k % 2))), np.pad(b, ((0, k % 2), (0, n % 2))))[:m, :n]
    a11, a12, a21, a22 = a[: m // 2, : k // 2], a[: m // 2, k // 2 :], a[m // 2 :, : k // 2], a[m // 2 :, k // 2 :]
    b11, b12, b21, b22 = b[: k // 2, : n // 2], b[: k // 2, n // 2 :], b[k // 2 :, : n // 2], b[k // 2 :, n // 2 :]
    both = strassen(a11 + a22, b11 + b22)
    low, right = strassen(a21 + a22, b11), strassen(a11, b12 - b22)
    left, top = strassen(a22, b21 - b11), strassen(a11 + a12, b22)
    out = np.empty((m, n), np.int64)
    out[: m // 2, : n // 2] = both + left - top + strassen(a12 - a22, b21 + b22)
    out[: m // 2, n // 2 :] = right + top
    out[m // 2 :, : n // 2] = low + left
    out[m // 2 :, n // 2 :] = both - low + right + strassen(a21 - a11, b11 + b12)
    return out


def _matrices(*tables: pa.Table) -> list[np.ndarray]:
    """The vectors of each table as rows of one width; shorter ones end in zeros."""
    lists = [t.column("vector").combine_chunks() for t in tables]
    sizes = [np.diff(v.offsets.to_numpy()) for v in lists]
    width = max(int(s.max()) for s in sizes)
    found = []
    for values, size in zip(lists, sizes):
        matrix = np.zeros((len(size), width), np.int64)
        matrix[np.arange(width) < size[:, None]] = values.flatten().to_numpy()
        found.append(matrix)
    return found


def _best(scores: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``count`` highest scores of each row, ``_NONE`` left out; of equal ones the first columns."""
    rows, columns = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    every = np.arange(len(scores))
    for _ in range(min(count, scores.shape[1])):
        top = scores.argmax(axis=1)
        some = scores[every, top] != _NONE
        rows.append(every[some])
        columns.append(top[some])
        scores[every, top] = _NONE
    return np.concatenate(rows), np.concatenate(columns)


def _tile_positives(anchors: pa.Table, rows: pa.Table, count: int) -> pa.Table:
    """The best rows of one tile that share an anchor's label."""
    found = [pa.table({"anchor_id": pa.array([], pa.int64()), "positive_id": pa.array([], pa.int64()), "positive_score": pa.array([], pa.int64())})]
    if anchors.num_rows and rows.num_rows:
        rows = rows.sort_by("vec_id")
        a, b = _matrices(anchors, rows)
        own, other = anchors.column("label").to_numpy(), rows.column("label").to_numpy()
        ids, other_ids = anchors.column("vec_id").to_numpy(), rows.column("vec_id").to_numpy()
        for label in np.intersect1d(own, other):
            at, of = np.flatnonzero(own == label), np.flatnonzero(other == label)
            scores = strassen(a[at], b[of].T)
            found_scores = np.where(ids[at, None] == other_ids[of], _NONE, scores)
            i, j = _best(found_scores, count)
            found.append(pa.table({"anchor_id": ids[at][i], "positive_id": other_ids[of][j], "positive_score": scores[i, j]}))
    return pa.concat_tables(found)


def _tile_negatives(anchors: pa.Table, rows: pa.Table, count: int, low: int, high: int) -> pa.Table:
    """The best rows of one tile with another label whose scores lie in the window of each positive of an anchor."""
    names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
    found = [pa.table([pa.array([], pa.int64())] * len(names), names=names)]
    if anchors.num_rows and rows.num_rows:
        rows = rows.sort_by("vec_id")
        a, b = _matrices(anchors, rows)
        scores = strassen(a, b.T)
        other_label = anchors.column("label").to_numpy()[:, None] != rows.column("label").to_numpy()
        ids, other_ids = anchors.column("vec_id").to_numpy(), rows.column("vec_id").to_numpy()
        positives = anchors.column("positives").combine_chunks()
        size = np.diff(positives.offsets.to_numpy())
        starts, flat = np.concatenate(([0], np.cumsum(size)[:-1])), positives.flatten()
        positive_ids, positive_scores = (flat.field(name).to_numpy() for name in ("positive_id", "positive_score"))
        for rank in range(int(size.max())):
            at = np.flatnonzero(size > rank)
            own, own_score = positive_ids[starts[at] + rank], positive_scores[starts[at] + rank]
            scaled = 100 * scores[at]
            inside = other_label[at] & (scaled >= low * own_score[:, None]) & (scaled <= high * own_score[:, None])
            i, j = _best(np.where(inside, scores[at], _NONE), count)
            found.append(pa.table([ids[at][i], own[i], own_score[i], other_ids[j], scores[at[i], j]], names=names))
    return pa.concat_tables(found)


def _against_all(anchors: DataFrame, rows: DataFrame, tiles: tuple[int, int], score: Callable, schema: str) -> DataFrame:
    """``score(anchors, rows)`` for every tile of anchors with every tile of rows."""
    tile = lambda count: F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    left = anchors.select("*", tile(tiles[0]).alias("anchor_tile")).select("*", every(tiles[1]).alias("row_tile"))
    right = rows.select("*", tile(tiles[1]).alias("row_tile")).select("*", every(tiles[0]).alias("anchor_tile"))
    keys = ["anchor_tile", "row_tile"]
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(score, schema)


def _first(df: DataFrame, key: list[str], score: str, row: str, count: int) -> DataFrame:
    """Merge the lists of all tiles: the ``count`` rows with the highest scores per key, and their ``rank``."""
    order = Window.partitionBy(*key).orderBy(F.desc(score), row)
    return df.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)


def integer_vectors(vectors: DataFrame, anchor: Column, scale: int) -> DataFrame:
    """``(vec_id, label, anchor, vector)`` of the rows that take part, each component being ``floor(scale * x)``."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    rounded = vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), anchor.alias("anchor"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"))
    squared = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    one = rounded.filter(squared <= MOST_SQUARED).groupBy("vec_id").agg(F.min(F.struct("label", "anchor", "vector")).alias("row"))
    return one.select("vec_id", "row.*")


def mine_hard_negatives(vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95,
                        scale: int = 256) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)`` for all rows where ``anchor`` holds.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; a score is the inner product of two rounded vectors.  An
    anchor's positives are its ``positives`` best other rows of the same label.  The negatives of a positive are the
    ``negatives`` best rows of other labels that score ``low`` to ``high`` percent of it.  Of equal scores the smaller
    id comes first.

    Rows without an id, label or vector, or with a component that is null or not finite, take no part, nor do vectors so
    long (some 300,000 at the default scale) that scores would leave 64 bits.  Of rows that share an id, the one with the
    smallest label and vector counts.  Missing components of shorter vectors count as zero.  An empty table gives an empty result.
    """
    rows = stored(integer_vectors(vectors, anchor, scale), "integer-vectors")
    sizes = rows.agg(F.count_if("anchor"), F.count("*")).first()
    tiles = (-(-sizes[0] // ANCHOR_TILE) or 1, -(-sizes[1] // ROW_TILE) or 1)
    anchors, rows = rows.filter("anchor").drop("anchor"), rows.drop("anchor")
    near = _against_all(anchors, rows, tiles, lambda a, b: _tile_positives(a, b, positives), "anchor_id long, positive_id long, positive_score long")
    best = _first(near, ["anchor_id"], "positive_score", "positive_id", positives)
    lists = best.groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    listed = stored(anchors.join(lists, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id"), "anchor-positives")
    far = _against_all(listed, rows, tiles, lambda a, b: _tile_negatives(a, b, negatives, low, high),
                       "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return _first(far, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
