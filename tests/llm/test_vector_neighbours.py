import numpy as np

from reelstats.llm import vector_neighbours as vn

SCHEMA = "vec_id long, embedding array<float>"


def brute_force(rows: list) -> set:
    def usable(v):
        return v is not None and all(x is not None and np.isfinite(x) for x in v) and any(v)

    vectors = [np.array(v, np.float32).astype(float) if usable(v) else None for _, v in rows]
    near = [[j for j, w in enumerate(vectors) if i != j and v is not None and w is not None and len(v) == len(w)
             and v @ w >= 0.9 * np.sqrt((v @ v) * (w @ w))] for i, v in enumerate(vectors)]
    lowest = [i for i, _ in rows]
    for _ in rows:
        lowest = [min([lowest[i], *(lowest[j] for j in near[i])]) for i in range(len(rows))]
    return sorted((i, len(n), low, i == low) for (i, _), n, low in zip(rows, near, lowest))


def found(spark, rows: list) -> list:
    return sorted(tuple(r) for r in vn.near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect())


def test_equals_brute_force_with_groups_beyond_any_list(spark, monkeypatch):
    monkeypatch.setattr(vn, "LONGEST_LIST", 16)
    monkeypatch.setattr(vn, "BLOCK", 50)
    monkeypatch.setattr(vn, "MEETING", 32)
    rng = np.random.default_rng(3)
    middles = rng.standard_normal((300, 24))
    sizes = [160, 40, 9, *[2] * 40, *[1] * 257]
    vectors = np.concatenate([m + 0.25 * rng.standard_normal((n, 24)) for m, n in zip(middles, sizes)])
    vectors = np.concatenate([vectors, vectors[150:230]])  # exact copies
    order = rng.permutation(len(vectors))
    rows = [(int(i), vectors[j].tolist()) for i, j in enumerate(order)]
    assert found(spark, rows) == brute_force(rows)


def test_odd_vectors_link_with_nothing(spark):
    rows = [(1, [1.0, 0.0]), (2, [2.0, 0.1]), (3, None), (4, [0.0, 0.0]), (5, [1.0, None]), (6, [float("nan"), 1.0]),
            (7, [float("inf"), 1.0]), (8, []), (9, [1.0, 0.0, 0.0]), (10, [-1.0, 0.0]), (2, [2.0, 0.1]), (11, [1e30, 1e29]), (12, [5.0])]
    assert found(spark, rows) == brute_force(rows)


def test_empty_table_clashing_columns_and_null_ids(spark):
    assert found(spark, []) == []
    rows = spark.createDataFrame([(None, [1.0, 0.0]), (4, [1.0, 0.0])], SCHEMA).selectExpr("*", "1 AS node", "2 AS copies", "3 AS root")
    assert {tuple(r) for r in vn.near_duplicate_vectors(rows).collect()} == {(None, 1, 4, False), (4, 1, 4, True)}


def test_links_of_chance_are_found_again_when_the_first_cut_misses_them(spark, monkeypatch):
    cuts = []
    real = vn._descend
    monkeypatch.setattr(vn, "_descend", lambda lists, coded, link: real(lists, coded.limit(0) if not cuts.append(1) and len(cuts) == 1 else coded, link))
    rows = [(i, [1.0, i / 100]) for i in range(5)]
    assert found(spark, rows) == brute_force(rows) and len(cuts) == 2
