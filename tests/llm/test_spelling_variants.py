import random

import pytest

from reelstats.llm import spelling_variants as sv


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and len(b) - len(a) <= 1 and a[start + (len(a) == len(b)) :] == b[start + 1 :]


def brute_force(counts: dict) -> set:
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    best = {w: min(near[w], key=lambda v: (-words[v], v), default=None) for w in words}
    form = {w: v if v and words[v] >= 5 * words[w] else None for w, v in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}


def occurrences(spark, counts: dict):
    return spark.createDataFrame(list(counts.items()), "word string, n int").selectExpr("word", "explode(sequence(1, n)) AS i")


@pytest.mark.parametrize("letters,common", [("ab", 2), ("abcé", 5), ("abcdefgh", 40)])
def test_equals_brute_force(spark, monkeypatch, letters, common):
    monkeypatch.setattr(sv, "COMMON_GRAM", common)
    rng = random.Random(letters)
    counts = {}
    for _ in range(250):  # made-up words, many of them one or two edits apart
        word = "".join(rng.choices(letters, k=rng.randint(5, 14)))
        counts[word] = rng.choice([5, 6, 30, 200])
        for _ in range(3):
            at = rng.randrange(len(word))
            word = word[:at] + rng.choice(["", *letters]) + word[at + rng.randint(0, 1) :]
            counts.setdefault(word, rng.choice([4, 5, 25, 31]))
    assert {tuple(r) for r in sv.spelling_variants(occurrences(spark, counts)).collect()} == brute_force(counts)


def test_forms_chain_and_ties_go_to_the_first_word(spark):
    counts = {"gardenrs": 5, "gardeners": 25, "gardener": 125, "meadow": 5, "meadaw": 30, "meadew": 30}
    rows = {r.word: r for r in sv.spelling_variants(occurrences(spark, counts)).collect()}
    assert (rows["gardenrs"].form, rows["gardenrs"].root) == ("gardeners", "gardener")
    assert (rows["meadow"].form, rows["meadow"].n_near, rows["meadow"].form_n) == ("meadaw", 2, 30)
    assert (rows["gardener"].form, rows["gardener"].root) == (None, "gardener")


def test_a_very_long_word(spark):
    counts = {"xy" * 20_000: 5, "xy" * 20_000 + "x": 50}
    rows = {len(r.word): r for r in sv.spelling_variants(occurrences(spark, counts)).collect()}
    assert len(rows[40_000].form) == 40_001


def test_words_of_odd_documents(spark):
    docs = spark.createDataFrame([(1, "ÀB cd'EF 12Straße"), (2, None), (3, ""), (1, "Ab")], "doc_id long, text string").selectExpr("*", "'x' AS word")
    assert sorted(tuple(r) for r in sv.document_words(docs).collect()) == [(1, "ab"), (1, "cd"), (1, "ef"), (1, "straße"), (1, "Àb")]
    assert sv.spelling_variants(sv.document_words(docs.limit(0))).count() == 0
    nothing = spark.createDataFrame([(None,)] * 6, "word string")
    assert sv.spelling_variants(nothing).count() == 0
