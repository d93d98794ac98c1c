import math
import re

from reelstats.llm.license_scan import PHRASES, TEMPLATES, TemplateIndex, scan_licenses, words_of
from tests.llm.helpers import documents, with_clashing_columns

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
TEXTS = [None, "", "no licence", "MIT License MIT-license", "cc. BY cc by\nLicensed under CC BY-NC 4.0!", "é mit licenseé GNU General\nPublic\tLicense",
         "Licensed under the Apache License, Version 2", "under the apache version 2.0 licensed", "x " * 30_000 + "mit license"]


def test_phrases_by_definition(spark):
    got = {r.doc_id: r for r in scan_licenses(with_clashing_columns(documents(spark, TEXTS))).collect()}
    for i, text in enumerate(TEXTS):
        words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
        places = [(at, label) for phrase, label in PHRASES.items() for at in range(len(words)) if words[at : at + len(phrase.split())] == phrase.split()]
        starts = [at for at, _ in places]
        assert (got[i].n_words, got[i].n_base, got[i].first_word, got[i].last_word) == (len(words), len(places), min(starts, default=None), max(starts, default=None))
        assert got[i].base_labels == ",".join(sorted({label for _, label in places}))
    assert "cc-by-nc-4.0" in got[4].labels and got[4].score == 1
    assert got[7].labels == "apache-2.0" and got[7].base_labels == "" and 0.8 <= got[7].score <= 1


def test_join_finds_every_block_above_the_threshold():
    """Filters lose nothing against comparing every line with every template."""
    vocabulary = sorted({w for t in TEMPLATES.values() for w in words_of(t.encode())}) + [b"other", b"words"]
    blocks = [[vocabulary[(i * 7 + j * j) % len(vocabulary)] for j in range(i % 40)] for i in range(300)] + [words_of(t.encode())[1:] for t in TEMPLATES.values()]
    for threshold in (0.3, 0.6, 0.9):
        index = TemplateIndex(TEMPLATES, {w: i * 31 % 17 for i, w in enumerate(vocabulary)}, threshold)
        for block in blocks:
            want = {label for label, t in index.sets.items() if len(t & set(block)) >= math.ceil(threshold * len(t) - 1e-9)}
            assert {label for label, _ in index.matches(block)} == want


def test_notices_wrapped_over_lines_are_found(spark):
    notices = [TEMPLATES["bsd"].replace("without ", "without\n * "), TEMPLATES["mit"].replace(" ", "\n"), TEMPLATES["bsd"][:50] + "\n" + "other words\n" * 20 + TEMPLATES["bsd"][50:]]
    got = {r.doc_id: (r.labels, r.score) for r in scan_licenses(documents(spark, [f"some code\n * {n}\nmore code" for n in notices])).collect()}
    assert got == {0: ("bsd", 1), 1: ("mit", 1), 2: ("", 0)}


def test_template_words_scattered_over_a_sentence_give_no_label(spark):
    shop = "Shops licensed to sell wine under new rules sent a cc of their prices by post, from 4 euros in nc stores to 0 for members"
    assert [(r.labels, r.score) for r in scan_licenses(documents(spark, [shop])).collect()] == [("", 0)]


def test_runs_by_definition():
    """Shares found in runs equal those of every run of each template's span."""
    vocabulary = sorted({w for t in TEMPLATES.values() for w in words_of(t.encode())}) + [b"other"] * 9
    index = TemplateIndex(TEMPLATES, {}, 0.5)
    for i in range(60):
        words = [vocabulary[(i * 7 + j * j * (i % 5 + 1)) % len(vocabulary)] for j in range(90)] + words_of(TEMPLATES["mit"].encode())[i % 9 :]
        best = {label: max(len(t & set(words[at : at + index.span[label]])) for at in range(len(words))) for label, t in index.sets.items()}
        want = {(label, n / len(index.sets[label])) for label, n in best.items() if n >= index.need[label]}
        got = list(index.matches_in_runs(words))
        assert {(label, max(s for name, s in got if name == label)) for label, _ in got} == want


def test_many_phrases_in_one_text(spark):
    row = scan_licenses(documents(spark, ["mit license " * 400_000])).first()
    assert (row.n_base, row.first_word, row.last_word) == (400_000, 0, 799_998)


def test_empty_table(spark):
    assert scan_licenses(documents(spark, [])).count() == 0
