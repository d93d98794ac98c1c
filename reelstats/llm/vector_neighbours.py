"""Near-duplicate vectors by NN-descent.

Every vector keeps a short list of its nearest ones.  First lists come from groups that random planes cut out of the
space.  Then, round by round, all vectors that share a neighbour meet and improve each other's lists, until few change.
A list whose entries are all links is saturated and grows.  The links of all lists join vectors into groups.

Lists are bounded, so a vector may have more links than its list holds.  All of them lie inside its group, where they are
counted exactly, in blocks of vectors and in double precision.  An audit compares these counts with those of sampled
vectors among all vectors; while too many links are missing, the space is cut anew and the rounds go on.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.llm.components import connected_components
from reelstats.llm.storage import stored

#: Entries of a list, and how far saturated ones grow.
LIST, LONGEST_LIST = 8, 64
#: Vectors that meet at once; larger groups are dealt into such parts, anew in each round.
MEETING = 256
#: Planes cut the space until a group has about so many vectors, and do so in several ways.
GROUP, CUTS = 64, 6
#: Rounds end when fewer than this share of all entries changed.
SETTLED = 0.05
#: Vectors whose links the audit looks up among all others, and the share of those links that must be found.
AUDITED, RECALL = 2_000, 0.98
#: Vectors of one group that are compared with as many others in one task.
BLOCK = 2_048
#: Search works on components rounded to a byte; an entry this far below the bound can still be a link.
SLACK = 0.03


def _rows(column: pa.Array, kind: type) -> np.ndarray:
    """Equally long lists or byte strings as the rows of a matrix."""
    if pa.types.is_binary(column.type):
        return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)
    return column.flatten().to_numpy().astype(kind).reshape(len(column), -1)


def _by_group(work: Callable[[pa.Table, np.ndarray], pa.Table]) -> Callable:
    """Give ``work`` whole groups, with the offsets where they start and end, from rows sorted by ``meeting``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            rest = pa.concat_tables([rest, table]) if rest else table
            keys = rest.column("meeting").to_numpy()
            done = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
            if done >= 4 * MEETING:
                yield from some(rest.slice(0, done))
                rest = rest.slice(done)  # the last group may go on in the next batch
        if rest:
            yield from some(rest)

    def some(table: pa.Table) -> list[pa.RecordBatch]:
        keys = table.column("meeting").to_numpy()
        return work(table, np.concatenate(([0], np.flatnonzero(np.diff(keys)) + 1, [len(keys)]))).to_batches() if len(keys) else []

    return run


def _coded(nodes: DataFrame, planes: int, attempt: int) -> DataFrame:
    """``(node, code, cuts)``: components as bytes, and the group of each of ``CUTS`` ways to cut the space by planes."""

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, cuts = [b""] * len(batch), np.zeros((len(batch), CUTS), np.int64)
            sizes = np.diff(batch.column("embedding").offsets.to_numpy())
            for size in np.unique(sizes):
                at = np.flatnonzero(sizes == size)
                x = _rows(batch.column("embedding").take(pa.array(at)), np.float64)
                scaled = np.rint(x / np.abs(x).max(axis=1, keepdims=True) * 127).astype(np.int8)
                normals = np.random.default_rng([attempt, int(size)]).standard_normal((int(size), CUTS * planes))
                sides = (x @ normals > 0).reshape(len(x), CUTS, planes)
                cuts[at] = sides @ (1 << np.arange(planes, dtype=np.int64)) * 1_000_003 + size
                for i, code in zip(at, scaled):
                    codes[i] = code.tobytes()
            yield pa.RecordBatch.from_arrays(
                [batch.column("node"), pa.array(codes, pa.binary()), pa.FixedSizeListArray.from_arrays(cuts.ravel(), CUTS).cast(pa.list_(pa.int64()))],
                names=["node", "code", "cuts"])

    return nodes.select("node", "embedding").mapInArrow(coded, "node long, code binary, cuts array<long>")


def _compare(table: pa.Table, bounds: np.ndarray) -> pa.Table:
    """For every vector of a group, the others of the group that would enter its list."""
    nodes, worst, room = (table.column(c).to_numpy() for c in ("node", "worst", "room"))
    codes = table.column("code").combine_chunks()
    sizes, found = np.diff(bounds), [[np.empty(0, np.int64)] * 2 + [np.empty(0, np.float32)]]
    widths = np.diff(codes.buffers()[1] and np.frombuffer(codes.buffers()[1], np.int32)[codes.offset : codes.offset + len(codes) + 1])
    low = 2
    while low <= sizes.max():
        for width in np.unique(widths[bounds[:-1]]):
            of = np.flatnonzero((sizes >= low) & (sizes < 2 * low) & (widths[bounds[:-1]] == width))
            each = max(1, 4_000_000 // (4 * low * low))
            for part in (of[i : i + each] for i in range(0, len(of), each)):
                most = int(sizes[part].max())
                at = bounds[part][:, None] + np.arange(most)
                there = np.arange(most) < sizes[part][:, None]
                at = np.where(there, at, bounds[part][:, None])
                x = _rows(codes.take(pa.array(at.ravel())), np.int8).astype(np.float32)
                x = (x / np.linalg.norm(x, axis=1, keepdims=True)).reshape(*at.shape, -1)
                cosine = x @ x.transpose(0, 2, 1)
                cosine[~(there[:, :, None] & there[:, None, :]) | (nodes[at][:, :, None] == nodes[at][:, None, :])] = -2
                keep = min(most, int(room[at].max()))
                if keep < most:
                    least = np.partition(cosine, most - keep, axis=2)[:, :, most - keep]
                    cosine[cosine < least[:, :, None]] = -2
                g, i, j = np.nonzero(cosine > np.maximum(worst[at], -1.5)[:, :, None])
                found.append([nodes[at[g, i]], nodes[at[g, j]], cosine[g, i, j]])
        low *= 2
    return pa.table([np.concatenate(c) for c in zip(*found)], names=["node", "near", "cosine"])


def _meet(groups: DataFrame, vectors: DataFrame, round: int) -> DataFrame:
    """Let the vectors of each group of ``groups(key, node)`` meet; ``(node, near, cosine)`` of better entries for the lists."""
    large = groups.groupBy("key").count().filter(F.col("count") > MEETING)
    parts = F.coalesce(F.ceil(F.col("count") / MEETING), F.lit(1))
    dealt = groups.join(large, "key", "left").select("node", F.xxhash64("key", F.pmod(F.xxhash64("node", F.lit(round)), parts)).alias("meeting"))
    met = dealt.join(vectors, "node").repartition("meeting").sortWithinPartitions("meeting", "node")
    return met.mapInArrow(_by_group(_compare), "node long, near long, cosine float")


def _longer_lists(lists: DataFrame | None, entries: DataFrame, link: float) -> DataFrame:
    """Merge ``entries`` into the lists; ``room`` doubles where a list is full of links."""
    new = entries.select("*", F.lit(LIST).alias("room"), F.lit(True).alias("new"))
    both = new if lists is None else new.unionByName(lists.select("node", "near", "cosine", "room", F.lit(False).alias("new")))
    once = both.repartition("node").groupBy("node", "near").agg(F.max("cosine").alias("cosine"), F.max("room").alias("room"), F.min("new").alias("new"))
    of_node = Window.partitionBy("node")
    ranked = once.withColumns({"room": F.max("room").over(of_node), "rank": F.row_number().over(of_node.orderBy(F.desc("cosine"), "near"))})
    grown = F.when(F.count_if(F.col("cosine") >= link).over(of_node) >= F.col("room"), F.least(2 * F.col("room"), F.lit(LONGEST_LIST))).otherwise(F.col("room"))
    return ranked.withColumn("room", grown).filter(F.col("rank") <= F.col("room")).drop("rank")


def _descend(lists: DataFrame | None, coded: DataFrame, link: float) -> DataFrame:
    """Lists of nearest vectors, refined until they settle."""
    groups = coded.select(F.posexplode("cuts").alias("cut", "side"), "node").select(F.xxhash64("cut", "side").alias("key"), "node")
    for round in count():
        room = F.coalesce("room", F.lit(LIST))
        if lists is None:
            vectors = coded.select("node", "code", F.lit(-2.0).cast("float").alias("worst"), F.lit(LIST).alias("room"))
        else:
            full = lists.groupBy("node").agg(F.max("room").alias("room"), F.when(F.count("*") >= F.max("room"), F.min("cosine")).alias("worst"))
            vectors = coded.join(full, "node", "left").select("node", "code", F.coalesce("worst", F.lit(-2.0)).cast("float").alias("worst"), room.alias("room"))
        lists = stored(_longer_lists(lists, _meet(groups, vectors, round), link), "neighbour-lists")
        entries, changed = lists.agg(F.count("*"), F.count_if("new")).first()
        if changed <= SETTLED * entries:
            return lists
        pairs = lists.select(F.inline(F.array(F.struct(F.col("node").alias("key"), F.col("near").alias("node")), F.struct(F.col("near").alias("key"), "node"))))
        groups = pairs.union(coded.select(F.col("node").alias("key"), "node")).distinct()


def _cosine(a: str, b: str):
    product = lambda x, y: F.aggregate(F.zip_with(x, y, lambda p, q: p.cast("double") * q.cast("double")), F.lit(0.0), lambda s, v: s + v)
    return product(a, b) / F.sqrt(product(a, a)) / F.sqrt(product(b, b))


def _links(lists: DataFrame, nodes: DataFrame, link: float) -> DataFrame:
    """``(a, b)`` of all entries whose cosine, in double precision, reaches ``link``."""
    near = lists.filter(F.col("cosine") >= link - SLACK).select(F.least("node", "near").alias("a"), F.greatest("node", "near").alias("b")).distinct()
    one, other = (nodes.select(F.col("node").alias(i), F.col("embedding").alias(f"{i}_vector")) for i in "ab")
    return near.join(one, "a").join(other, "b").filter(_cosine("a_vector", "b_vector") >= link).select("a", "b")


def _units(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    column = table.column("embedding")
    x = _rows(column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column, np.float64)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _audited(nodes: DataFrame, link: float) -> DataFrame:
    """``(node, all_linked)``: the copies of all vectors linked with each of at most ``AUDITED`` vectors, picked by a hash."""
    sample = {}
    for row in nodes.orderBy(F.xxhash64("node", "first_id"), "node").limit(AUDITED).select("node", "embedding").collect():
        sample.setdefault(len(row.embedding), []).append((row.node, row.embedding))
    known = {size: (np.array([i for i, _ in rows]), np.array([v for _, v in rows], np.float64)) for size, rows in sample.items()}

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.diff(batch.column("embedding").offsets.to_numpy())
            for size in set(known) & set(sizes.tolist()):
                part = batch.take(pa.array(np.flatnonzero(sizes == size)))
                ids, vectors = known[size]
                near = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)) @ _units(part).T >= link
                near &= ids[:, None] != part.column("node").to_numpy()
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(near @ part.column("copies").to_numpy())], names=["node", "linked"])

    counts = nodes.select("node", "embedding", "copies").mapInArrow(compared, "node long, linked long")
    return counts.groupBy("node").agg(F.sum("linked").alias("all_linked"))


def _link_counts(grouped: DataFrame, link: float) -> DataFrame:
    """``(node, linked)``: the copies of all vectors linked with each one, counted block by block in its group.

    ``grouped`` has ``root``, ``node``, ``embedding`` and ``copies``.
    """
    blocks = grouped.groupBy("root").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    placed = grouped.join(blocks, "root").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    low, high = F.least("own", "other"), F.greatest("own", "other")
    met = placed.select(F.xxhash64("root", low, high).alias("meeting"), (F.col("own") > F.col("other")).alias("right"), (low == high).alias("alone"),
                        "node", "embedding", "copies")

    def counted(table: pa.Table, bounds: np.ndarray) -> pa.Table:
        nodes, copies, right, alone = (table.column(c).to_numpy() for c in ("node", "copies", "right", "alone"))
        linked = np.zeros(len(nodes), np.int64)
        for start, end in zip(bounds[:-1], bounds[1:]):
            x = _units(table.slice(start, end - start))
            a = np.arange(end - start) if alone[start] else np.flatnonzero(~right[start:end])
            b = a if alone[start] else np.flatnonzero(right[start:end])
            near = x[a] @ x[b].T >= link
            near &= nodes[start + a][:, None] != nodes[start + b]
            linked[start + a] += near @ copies[start + b]
            if not alone[start]:
                linked[start + b] += copies[start + a] @ near
        return pa.table([nodes, linked], names=["node", "linked"])

    parts = met.repartition("meeting").sortWithinPartitions("meeting").mapInArrow(_by_group(counted), "node long, linked long")
    return parts.groupBy("node").agg(F.sum("linked").alias("linked"))


def near_duplicate_vectors(vectors: DataFrame, link: float = 0.9) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``vectors(vec_id, embedding)``.

    Two vectors are linked if their cosine is at least ``link``.  ``n_links`` counts the other rows linked directly,
    equal vectors included; ``component_id`` is the smallest id that links lead to, the row's own included, and
    ``kept`` marks the rows that have it.

    Vectors that are null or zero or hold a null or a component that is not finite have no links, nor have vectors of
    different lengths with each other.  Repeated rows and ids each keep their row.  An empty table gives an empty result.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    usable = F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.when(usable, F.col("embedding")).alias("embedding"))
    distinct = rows.filter("embedding IS NOT NULL").groupBy("embedding").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
    nodes = stored(distinct.withColumn("node", F.monotonically_increasing_id()), "distinct-vectors")
    planes = max(1, int(np.ceil(np.log2(max(2, nodes.count() / GROUP)))))
    audit, lists = stored(_audited(nodes, link), "audited-vectors"), None
    for attempt in count():
        lists = _descend(lists, stored(_coded(nodes, planes, attempt), "coded-vectors"), link)
        roots = connected_components(_links(lists, nodes, link))
        members = roots.union(roots.select("root", "root").distinct())
        grouped = stored(nodes.join(members, "node"), "grouped-vectors")
        counts = stored(_link_counts(grouped, link), "link-counts")
        found, there = audit.join(counts, "node", "left").agg(F.sum("linked"), F.sum("all_linked")).first()
        if (found or 0) >= RECALL * (there or 0):
            break
    smallest = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    linked = grouped.select("node", "root").join(smallest, "root").join(counts, "node")
    known = nodes.join(linked, "node", "left").select(
        "embedding", (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "first_id").alias("component_id"))
    found = rows.join(stored(known, "vector-links"), "embedding", "left")
    component = F.coalesce("component_id", "vec_id")
    return found.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
                        F.col("vec_id").eqNullSafe(component).alias("kept"))
