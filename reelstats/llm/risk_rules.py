"""Quality rules whose cutoffs keep false rejections below a stated risk.

Per language, a rule may reject good documents only rarely.  Labelled documents decide how far
its cutoff can be tightened: from lenient to strict, each cutoff is tested with the exact
binomial tail of its false rejections, and the strictest one before the first failed test is
taken.  Testing in that fixed order needs no correction within a rule; across rules and
languages the level is divided by their number.  Everything is DataFrame functions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.llm.storage import stored

SPACE = r"\x20\x09-\x0D"
WINDOW_WORDS = 8
#: What each rule measures, over the columns of ``text_metrics``; higher is worse, null without words.
RULES = {
    "symbols": "try_divide(n_symbols, word_chars)",
    "duplicate_lines": "try_divide(n_dup_lines, n_lines)",
    "repeated_words": "try_divide(n_repeat_words, n_words)",
    "few_words": "1 - try_divide(n_distinct_words, n_words)",
    "capitals": "try_divide(n_capitals, word_chars)",
}
CUTOFFS = [0.02, 0.04, 0.06, 0.08, 0.1, 0.15, 0.2, 0.25, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]


@dataclass(frozen=True)
class Risk:
    """All rules together reject at most ``false_rejections`` of the good documents of a language, with
    probability ``1 - doubt``.  Languages other than ``strata`` are judged together."""

    false_rejections: float = 0.05
    doubt: float = 0.05
    strata: tuple[str, ...] = ("en", "de", "es", "fr")


def text_metrics(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``lang`` and counts over each whole text; a null text has none.

    ``n_repeat_words`` counts the words inside 8-word windows that occur twice or more in the text.
    Windows are compared by 64-bit hash.
    """
    counted = (
        docs.select(F.col("doc_id").cast("long"), "lang", F.coalesce("text", F.lit("")).alias("text"))
        .withColumn("words", F.filter(F.split("text", f"[{SPACE}]+"), lambda w: w != ""))
        .withColumn("lines", F.filter(F.split("text", "\n"), lambda line: line.rlike(f"[^{SPACE}]")))
        .withColumn("windows", F.when(F.size("words") > WINDOW_WORDS, F.transform(
            F.sequence(F.lit(1), F.size("words") - WINDOW_WORDS + 1), lambda i: F.xxhash64(F.slice("words", i, F.lit(WINDOW_WORDS))))))
        .select(
            "doc_id", "lang",
            F.size("words").cast("long").alias("n_words"),
            F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
            F.length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
            F.length(F.regexp_replace("text", r"[^A-Z]+", "")).cast("long").alias("n_capitals"),
            F.size(F.array_distinct("words")).cast("long").alias("n_distinct_words"),
            F.size("lines").cast("long").alias("n_lines"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            F.when(F.size(F.array_distinct("windows")) < F.size("windows"), F.sort_array(F.transform(
                "windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))).alias("placed"),
        )
    )
    size = F.size("placed")
    none = F.array(F.lit(None).cast("struct<hash:bigint,at:int>"))
    neighbours = F.arrays_zip(
        F.col("placed").alias("own"),
        F.concat(none, F.slice("placed", F.lit(1), size - 1)).alias("before"),
        F.concat(F.slice("placed", F.lit(2), size - 1), none).alias("after"))
    same = lambda a, b: F.coalesce(a["hash"] == b["hash"], F.lit(False))
    twice = F.filter(neighbours, lambda n: same(n["own"], n["before"]) | same(n["own"], n["after"]))
    covered = F.aggregate(
        F.sort_array(F.transform(twice, lambda n: n["own"]["at"])),
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("words")),
        lambda done, at: F.struct((at + WINDOW_WORDS).alias("end"), (done["words"] + at + WINDOW_WORDS - F.greatest(at, done["end"])).alias("words")),
        lambda done: done["words"])
    return counted.withColumn("n_repeat_words", F.when(F.col("placed").isNull(), 0).otherwise(covered).cast("long")).drop("placed")


def _log_factorial(n: Column) -> Column:
    """Exact up to 20, then by Stirling's series, whose error stays below 1e-11."""
    x = n.cast("double")
    series = x * F.log(x) - x + F.log(2 * math.pi * x) / 2 + 1 / (12 * x) - 1 / (360 * x**3) + 1 / (1260 * x**5)
    return F.when(n <= 20, F.log(F.factorial(F.least(n, F.lit(20)).cast("int")).cast("double"))).otherwise(series)


def binomial_tail(rejected: Column, total: Column, risk: float) -> Column:
    """P(X <= rejected) for X binomial with ``total`` trials of probability ``risk``; 1 from the mean on.

    The terms are summed from the largest, the one of ``rejected``, down to where they no longer count.
    """
    largest = (_log_factorial(total) - _log_factorial(rejected) - _log_factorial(total - rejected)
               + rejected * math.log(risk) + (total - rejected) * math.log1p(-risk))

    def add(done: Column, i: Column) -> Column:
        term = done["term"] * (rejected - i + 1) / (total - rejected + i) * ((1 - risk) / risk)
        return F.struct(term.alias("term"), (done["sum"] + term).alias("sum"))

    terms = F.least(rejected, F.ceil(9 * F.sqrt(total * risk)) + 60)
    one = F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("sum"))
    relative = F.aggregate(F.filter(F.sequence(F.lit(0).cast("long"), terms), lambda i: i > 0), one, add, lambda d: d["sum"])
    return F.when(rejected >= total * risk, 1.0).otherwise(F.exp(largest) * relative)


def _stratum(risk: Risk) -> Column:
    return F.when(F.col("lang").isin(*risk.strata), F.col("lang")).otherwise("other")


def choose_cutoffs(good: DataFrame, risk: Risk = Risk()) -> DataFrame:
    """``(stratum, cutoffs)`` from the metrics of ``good`` documents; at most one row per stratum.

    ``cutoffs`` maps a rule to the highest value that it lets pass.  A rule is missing where there are too few
    documents to vouch for any cutoff.
    """
    above = [F.count_if(F.expr(measure) > cut).alias(f"{rule}_{i}") for rule, measure in RULES.items() for i, cut in enumerate(CUTOFFS)]
    counts = good.groupBy(_stratum(risk).alias("stratum")).agg(F.count("*").alias("total"), *above)
    tests = F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(cut).alias("cut"), F.col(f"{rule}_{i}").alias("rejected"))
                      for rule in RULES for i, cut in enumerate(CUTOFFS)])
    level = risk.doubt / (len(RULES) * (len(risk.strata) + 1))
    tail = binomial_tail(F.col("rejected"), F.col("total"), risk.false_rejections / len(RULES))
    return (
        counts.select("stratum", "total", F.explode(tests).alias("t")).select("stratum", "total", "t.*")
        .withColumn("holds", tail <= level)
        .groupBy("stratum", "rule")
        .agg(F.coalesce(F.max(F.when(~F.col("holds"), F.col("cut"))), F.lit(-1.0)).alias("failed"), F.collect_list("cut").alias("cuts"))
        .select("stratum", "rule", F.array_min(F.filter("cuts", lambda c: c > F.col("failed"))).alias("cut"))
        .filter("cut IS NOT NULL")
        .groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("rule", "cut"))).alias("cutoffs"))
    )


def judge_quality(docs: DataFrame, labels: DataFrame, risk: Risk = Risk()) -> DataFrame:
    """Metrics of every row of ``docs`` with ``base_failed``, ``failed_rules`` and ``kept``.

    A text fails the base rules with fewer than 20 words or with over 30 % of them in repeated windows; null
    and empty texts do.  ``failed_rules`` lists the rules whose cutoff for the document's language is
    exceeded.  Labels with ``quality`` 1 mark good documents; others and null ones are left out, and so are
    labelled texts without words, which tell nothing about the cutoffs.
    Repeated rows each keep their row.
    """
    metrics = stored(text_metrics(docs), "text-metrics")
    good = labels.filter("quality = 1").select(F.col("doc_id").cast("long")).distinct()
    cutoffs = F.broadcast(choose_cutoffs(metrics.filter("n_words > 0").join(good, "doc_id"), risk))  # one row per stratum
    rules = F.array(*[F.struct(F.lit(rule).alias("rule"), F.expr(measure).alias("value")) for rule, measure in RULES.items()])
    failed = F.transform(F.filter(rules, lambda r: r["value"] > F.element_at("cutoffs", r["rule"])), lambda r: r["rule"])
    base_failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (
        metrics.withColumn("stratum", _stratum(risk)).join(cutoffs, "stratum", "left")
        .withColumn("base_failed", base_failed)
        .withColumn("failed_rules", F.when(F.col("n_words") > 0, F.coalesce(failed, F.array().cast("array<string>"))).otherwise(F.array().cast("array<string>")))
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
        .drop("stratum", "cutoffs")
    )
