import math
import re
from collections import Counter

from pyspark.sql import functions as F

from reelstats.llm.risk_rules import Risk, binomial_tail, judge_quality, text_metrics
from tests.llm.helpers import documents, with_clashing_columns

TEXTS = [None, "", " \n\t", "one", "a b c d e f g h " * 3, "x y\n\nx y\n z\nx y\r\n z", "#$ a&b|<> %*", "é ü\x0b\x0cß \u00a0", "w " * 5000,
         " ".join(map(str, range(30))), " ".join(map(str, [*range(12), *range(100, 105), *range(12)]))]


def plain_metrics(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_metrics_by_definition(spark):
    rows = text_metrics(documents(spark, TEXTS)).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()
    assert {r[0]: tuple(r)[1:] for r in rows} == {i: plain_metrics(t or "") for i, t in enumerate(TEXTS)}


def test_binomial_tail_is_exact(spark):
    cases = [(0, 50), (2, 400), (7, 400), (30, 4000), (0, 100_000), (60, 2000), (19, 1010), (21, 1100), (5_600, 300_000), (5_990, 300_000), (59_800, 3_000_000)]
    rows = spark.createDataFrame(cases, "k long, n long").select("k", "n", binomial_tail(F.col("k"), F.col("n"), 0.02).alias("p")).collect()
    for k, n, p in rows:
        term = [math.exp(math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1) + i * math.log(0.02) + (n - i) * math.log(0.98)) for i in range(k + 1)]
        assert math.isclose(p, math.fsum(term) if k < n * 0.02 else 1.0, rel_tol=1e-6)


def test_cutoffs_follow_the_labels(spark):
    good = [" ".join(f"w{i}x{j}" for j in range(40)) for i in range(700)]
    noisy = [" ".join(f"w{i}x{j}##" for j in range(40)) for i in range(5)]
    docs = with_clashing_columns(documents(spark, good + noisy + [None, "", "short"]))
    labels = spark.createDataFrame([(i, 1) for i in range(700)] + [(700, 0), (701, None), (None, 1), (0, 1)], "doc_id long, quality int")
    judged = {r.doc_id: r for r in judge_quality(docs, labels).collect()}
    assert all(judged[i].kept for i in range(700))
    assert not any(judged[i].kept for i in range(700, 708)) and "symbols" in judged[700].failed_rules and not judged[700].base_failed
    few = judge_quality(docs, labels.limit(50), Risk())
    assert few.filter("size(failed_rules) > 0").count() == 0  # too few labels to vouch for any cutoff
    assert judge_quality(docs.limit(0), labels.limit(0)).count() == 0


def test_good_labels_on_texts_without_words(spark):
    texts = [" ".join(f"w{i}x{j}" for j in range(40)) for i in range(700)] + ["", None, " \n", ""]
    docs = documents(spark, texts)
    judged = {r.doc_id: r.kept for r in judge_quality(docs, docs.selectExpr("doc_id", "1 AS quality")).collect()}
    assert judged == {i: i < 700 for i in range(704)}
