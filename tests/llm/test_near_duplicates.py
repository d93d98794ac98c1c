import random

import numpy as np
import pytest
import xxhash

from reelstats.llm.components import connected_components
from reelstats.llm.near_duplicates import fingerprint_links, near_duplicate_groups, one_per_group, simhash
from tests.llm.helpers import documents, with_clashing_columns


def plain_simhash(text: str, k: int = 4) -> int:
    words = text.encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + k]) for i in range(max(1, len(words) - k + 1))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def smallest_reachable(prints: dict[int, int], max_bits: int) -> dict[int, int]:
    """Component of every key by comparing all pairs."""
    root = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= max_bits and root[b] < root[a]:
                    root[a], changed = root[b], True
    return root


@pytest.mark.parametrize("text", ["", "  \n", "One", "a b c d", "A b\tC  d e\x0bf", "é É ß \u00a0 x y z " * 5, "x " * 3000])
def test_simhash_by_definition(text):
    assert simhash(text.encode(), 4) == plain_simhash(text)


def test_groups_equal_all_pairs(spark):
    random.seed(1)
    word = lambda: "".join(random.choices("abcdefgh", k=5))
    texts = []
    for _ in range(12):
        base = [word() for _ in range(150)]
        for _ in range(6):
            copy = list(base)
            copy[random.randrange(150)] = word()
            texts.append(" ".join(copy))
    texts += [None, "", " ", "one", "one", texts[0]]
    ids = list(range(5, 5 + len(texts)))
    got = near_duplicate_groups(with_clashing_columns(documents(spark, texts, ids))).collect()
    want = smallest_reachable({i: plain_simhash(t or "") for i, t in zip(ids, texts)}, 4)
    assert {r.doc_id: r.component_id for r in got} == want
    assert len(set(want.values())) < len(want)


def test_links_connect_a_dense_ball_cut_into_parts(spark):
    """More fingerprints around one centre than a bucket part holds, and far ones that stay alone."""
    near = [1 << a | 1 << b for a in range(64) for b in range(a)]
    prints = [p - (1 << 64) if p >= 1 << 63 else p for p in near]
    far = [int(x) for x in np.random.default_rng(0).integers(-(2**63), 2**63 - 1, 200)]
    edges = fingerprint_links(spark.createDataFrame([(p,) for p in prints + far], "fingerprint long"))
    roots = {r.node: r.root for r in connected_components(edges).collect()}
    assert len({roots.get(p, p) for p in prints}) == 1
    assert not set(far) & set(roots)


def test_components_of_a_chain_and_a_hub(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    roots = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert roots == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 160)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_different_texts_without_ids_or_with_one_id_stay(spark):
    texts = ["first text about rivers", "another one on bridges", "a third that names clouds", "the last tells of trains"]
    kept = one_per_group(documents(spark, texts + texts[:1], [None, None, 7, 7, None]))
    assert sorted(r.text for r in kept.collect()) == sorted(texts)


def test_one_document_of_each_group_stays(spark):
    long = " ".join(f"word{i}" for i in range(60))
    docs = with_clashing_columns(documents(spark, [long, long.upper(), "something else entirely here", None, "", long], [3, 2, 9, None, 8, 3]))
    kept = one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 8, 9]  # 8 and the row without an id both have no words
    assert one_per_group(docs.limit(0)).count() == 0
