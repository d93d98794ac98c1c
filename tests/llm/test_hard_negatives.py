import numpy as np
import pytest
from pyspark.sql import functions as F

from reelstats.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<float>, label int"


def brute_force(rows: list) -> list:
    known = {i: ([int(np.floor(256 * float(np.float32(x)))) for x in v], label) for i, v, label in rows}
    score = lambda a, b: sum(x * y for x, y in zip(known[a][0], known[b][0]))
    found = []
    for a in (i for i in known if i % 3 == 0):
        ranked = sorted((i for i in known if i != a), key=lambda i: (-score(a, i), i))
        for p in [i for i in ranked if known[i][1] == known[a][1]][:5]:
            inside = [i for i in ranked if known[i][1] != known[a][1] and 50 * score(a, p) <= 100 * score(a, i) <= 95 * score(a, p)]
            found += [(a, p, rank, i, score(a, p), score(a, i)) for rank, i in enumerate(inside[:3], 1)]
    return sorted(found)


def mined(spark, rows: list) -> list:
    return sorted(tuple(r) for r in hn.mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 3 == 0).collect())


@pytest.mark.parametrize("shape", [(1, 1, 1), (33, 65, 40), (70, 64, 129), (100, 3, 100)])
def test_strassen_is_exact(shape):
    rng = np.random.default_rng(1)
    a, b = rng.integers(-(2**26), 2**26, shape[:2]), rng.integers(-(2**26), 2**26, shape[1:])
    assert (hn.strassen(a, b) == a @ b).all()


def test_equals_brute_force_over_many_tiles_with_ties(spark, monkeypatch):
    monkeypatch.setattr(hn, "ANCHOR_TILE", 20)
    monkeypatch.setattr(hn, "ROW_TILE", 50)
    rng = np.random.default_rng(2)
    rows = [(i, np.round(rng.random(6), 1).tolist(), int(rng.integers(3))) for i in range(180)]
    rows += [(i + 180, *rows[i][1:]) for i in range(40)]  # equal vectors give ties
    assert mined(spark, rows) == brute_force(rows)


def test_odd_rows(spark):
    usual = [(i, [0.5, i / 20], i % 2) for i in range(12)]
    odd = [(90, None, 1), (93, [1.0, None], 1), (96, [1.0, float("nan")], 0), (99, [1.0, 1.0], None), (102, [1e30, 0.0], 1), (None, [1.0, 1.0], 1)]
    assert mined(spark, usual + odd + usual[:4]) == brute_force(usual)
    shorter = [(20, [0.7], 0), (21, [], 1)]
    assert mined(spark, usual + shorter) == brute_force(usual + shorter)
    assert mined(spark, []) == []


def test_clashing_columns(spark):
    rows = [(i, [0.5, i / 20], i % 2) for i in range(12)]
    df = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS vector", "2 AS anchor", "3 AS rank", "4 AS anchor_tile")
    assert sorted(tuple(r) for r in hn.mine_hard_negatives(df, F.col("vec_id") % 3 == 0).collect()) == brute_force(rows)
