"""Personal data, and the terms around it that give it away.

E-mail and IP addresses, card and phone numbers are found by pattern.  Removing them may not
be enough: a name that always shares a document with the same address still reveals it.
Corpus counts estimate how much of an entity's information a term carries, as pointwise
mutual information over the entity's own information.  Rare words meet by chance, so the counts
must also make sure that the term's documents tend to hold the entity.  Terms above both
thresholds are marked wherever they stand in a document that holds the entity.  Everything is
DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.llm.rows import row_id, spare_name, text_hash
from reelstats.llm.storage import stored

_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_LOCAL = r"[A-Za-z0-9._%+-]"
#: Patterns never give back what they took (``++``): texts of one long run stay linear, and the matches are the same.
PATTERNS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = [*PATTERNS, "term"]
#: A whole word, anywhere in a text.
_EDGE = r"[\p{L}\p{M}\p{N}_]"
WORD = rf"(?<!{_EDGE})\p{{L}}{{3,}}+(?!{_EDGE})"
#: Words on each side of a term that tell one mention of it from another.
NEIGHBOURS = 3
#: Array elements that are worked on together; folding a long array at once would copy the result for each element.
BLOCK = 64
#: The same where each block also walks through the whole text.
TEXT_BLOCK = 256
SPAN = "struct<start:int,kind:int,end:int,value:string>"


@dataclass(frozen=True)
class Disclosure:
    """``max_share``: share of the entity's information that a term may carry.

    ``min_contexts``: different texts in which a term must share a document with an entity;
    ``min_certainty``: share of the term's texts that must hold the entity, at the lower end of two standard errors.
    """

    min_contexts: int = 3
    max_share: float = 0.5
    min_certainty: float = 0.35


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    doubled = lambda d, i: F.when(i % 2 == 0, d).when(d < 5, d * 2).otherwise(d * 2 - 9)
    numbers = F.transform(F.split(F.reverse(digits), ""), lambda c: c.cast("int"))
    return F.aggregate(F.transform(numbers, doubled), F.lit(0), lambda a, d: a + F.coalesce(d, F.lit(0))) % 10 == 0


def _valid(kind: str, span: Column) -> Column:
    value = span["value"]
    if kind == "ip":
        return value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        return F.when(F.length(_digits(value)).between(14, 19), _luhn(_digits(value))).otherwise(False)
    if kind == "phone":
        return F.length(_digits(value)).between(10, 15)
    return F.lit(True)


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once although ``use`` may name it inside other lambdas."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _blocks(items: Column, size: int = BLOCK) -> Column:
    """``items`` cut into arrays of up to ``size`` elements; null for an empty array."""

    def cut(all_: Column) -> Column:
        block = lambda first: F.sequence(first, F.least(first + size, F.size(all_)) - 1)
        firsts = F.sequence(F.lit(0), F.size(all_) - 1, F.lit(size))
        return F.transform(firsts, lambda first: F.transform(block(first), lambda i: F.get(all_, i)))

    return _with(items, lambda all_: F.when(F.size(all_) > 0, cut(all_)))


def matches(text: Column, pattern: str | Column, kind: int = 0) -> Column:
    """Leftmost non-overlapping matches of ``pattern`` as spans, from what lies between them.

    ``start`` and ``end`` count code points; matches are never empty.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = _with(found, lambda values: F.zip_with(
        F.slice(F.split(text, pattern, -1), F.lit(1), F.size(values)), values,
        lambda gap, value: F.struct(F.length(gap).alias("gap"), value.alias("value"))))
    begin = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))
    begin_all = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("before"))

    def span(start: Column, end: Column, value: Column) -> Column:
        return F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), value.alias("value"))

    def add(done: Column, pair: Column) -> Column:
        start = done["at"] + pair["gap"]
        end = start + F.length(pair["value"])
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span(start, end, pair["value"]))).alias("spans"))

    def add_length(done: Column, block: Column) -> Column:
        return F.struct((done["at"] + block["at"]).alias("at"), F.concat(done["before"], F.array(done["at"])).alias("before"))

    def placed(blocks: Column) -> Column:
        before = F.aggregate(blocks, begin_all, add_length, lambda done: done["before"])
        return F.flatten(F.zip_with(blocks, before, lambda block, at: F.transform(
            block["spans"], lambda s: span(s["start"] + at, s["end"] + at, s["value"]))))

    inside = F.transform(_blocks(pairs), lambda block: F.aggregate(block, begin, add))
    return F.coalesce(_with(inside, placed), F.array().cast(f"array<{SPAN}>"))


def base_spans(text: Column) -> Column:
    """Valid e-mail, IP, card and phone spans of ``text``, by start and then kind."""
    each = [F.filter(matches(text, pattern, i), partial(_valid, kind)) for i, (kind, pattern) in enumerate(PATTERNS.items())]
    return F.sort_array(F.concat(*each))


def _entity(span: Column) -> Column:
    return F.xxhash64(span["kind"], F.lower(span["value"]))


def _mentions(held: DataFrame) -> DataFrame:
    """``(text_hash, widest, term, context)``: the words of each different text, with the surroundings of their first mention."""
    words = F.regexp_extract_all(F.lower(F.regexp_replace("text", PATTERNS["email"], " ")), F.lit(WORD), F.lit(0))
    around = lambda i: F.xxhash64(F.slice("words", F.greatest(i + 1 - NEIGHBOURS, F.lit(1)), F.lit(2 * NEIGHBOURS + 1)))
    mentions = F.transform("words", lambda w, i: F.struct(w.alias("term"), F.struct(i.alias("at"), around(i).alias("context")).alias("mention")))
    return (
        held.select("text_hash", "widest", words.alias("words")).select("text_hash", "widest", F.explode(mentions).alias("m"))
        .groupBy("text_hash", "widest", "m.term").agg(F.min("m.mention").alias("first"))
        .select("text_hash", "widest", "term", "first.context")
    )


def _revealing(held: DataFrame, docs: DataFrame, rule: Disclosure) -> DataFrame:
    """``(entity, term)`` where the term carries more than ``max_share`` of the entity's information, and surely so.

    With N documents, n(t) and n(e) of them holding the term and the entity and n(t, e) holding
    both, the share is log(N n(t,e) / (n(t) n(e))) / log(N / n(e)).  For certainty, copies of one
    text are one context, and the lower Wilson bound of the contexts' share among the term's texts counts.
    """
    holders = held.select("row_id", "text_hash", F.explode(F.transform("base", _entity)).alias("entity")).distinct()
    entities = (
        holders.groupBy("entity").agg(F.count("*").alias("with_entity"), F.count_distinct("text_hash").alias("texts"))
        .filter(F.col("texts") >= rule.min_contexts)
    )
    judged = stored(
        holders.groupBy("text_hash", "entity").agg(F.count("*").alias("copies")).join(entities.drop("texts"), "entity"), "judged-entities")
    words = docs.select(F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))).alias("term"))
    terms = words.groupBy("term").agg(F.count("*").alias("with_term")).filter(F.col("with_term") >= rule.min_contexts)
    total = F.lit(float(max(1, docs.count())))
    information = F.log(total / F.col("with_entity"))
    shared = F.log(total * F.col("both") / (F.col("with_term") * F.col("with_entity")))
    tries = F.col("contexts") + F.greatest(F.col("with_term") - F.col("both"), F.lit(0))
    hit = F.col("contexts") / tries
    certainty = (hit + 2 / tries - 2 * F.sqrt(hit * (1 - hit) / tries + 1 / (tries * tries))) / (1 + 4 / tries)
    # a term of many more documents than the entity cannot be certain; leaving it out early spares most pairs of a long text
    rare_beside = lambda entity_count: F.col("with_term") * rule.min_certainty <= F.col(entity_count)
    widest = judged.groupBy("text_hash").agg(F.max("with_entity").alias("widest"))
    return (
        _mentions(held.join(widest, "text_hash")).join(terms, "term").filter(rare_beside("widest"))
        .join(judged, "text_hash").filter(rare_beside("with_entity"))
        .groupBy("entity", "term", "context", "with_entity", "with_term").agg(F.sum("copies").alias("both"))
        .groupBy("entity", "term", "with_entity", "with_term").agg(F.count("*").alias("contexts"), F.sum("both").alias("both"))
        .filter((F.col("contexts") >= rule.min_contexts) & (certainty > rule.min_certainty))
        .filter((information > 0) & (shared > rule.max_share * information)).select("entity", "term")
    )


def find_personal_data(docs: DataFrame, rule: Disclosure = Disclosure()) -> DataFrame:
    """``(row_id, text_hash, doc_id, base, spans)`` per row of ``docs``: base spans, and all with revealing terms.

    A null or empty text has no spans.  Repeated rows each keep their row.  Terms never overlap
    a base span.  ``row_id`` and ``text_hash`` find the row again (see ``rows``).
    """
    text = F.coalesce("text", F.lit(""))
    found = stored(
        docs.select("doc_id", row_id().alias("row_id"), text_hash().alias("text_hash"), text.alias("text"))
        .withColumn("base", base_spans(F.col("text")))
        .withColumn("text", F.when(F.size("base") > 0, F.col("text"))),
        "personal-data",
    )
    held = found.filter(F.size("base") > 0)
    revealing = stored(_revealing(held, docs, rule), "revealing-terms")
    terms = (
        held.select("row_id", "text_hash", F.explode(F.transform("base", _entity)).alias("entity"))
        .join(revealing, "entity").groupBy("row_id", "text_hash").agg(F.collect_set("term").alias("terms"))
    )
    any_term = F.concat(F.lit(rf"(?iu)(?<!{_EDGE})(?:"), F.array_join("terms", "|"), F.lit(rf")(?!{_EDGE})"))
    apart = lambda t: ~F.exists("base", lambda b: (b["start"] < t["end"]) & (t["start"] < b["end"]))
    marked = (
        held.join(terms, ["row_id", "text_hash"]).dropDuplicates(["row_id", "text_hash"])
        .select("row_id", "text_hash", F.filter(matches(F.col("text"), any_term, KINDS.index("term")), apart).alias("terms"))
        .withColumn("terms", F.transform("terms", lambda t: t.withField("value", F.lower(t["value"]))))
    )
    return found.join(marked, ["row_id", "text_hash"], "left").select(
        "row_id", "text_hash", "doc_id", "base",
        F.sort_array(F.concat("base", F.coalesce("terms", F.array().cast(f"array<{SPAN}>")))).alias("spans"))


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of all spans, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")


def _merged(spans: Column) -> Column:
    """Sorted ``spans`` with overlapping ones as one: the first, up to where the last of them ends."""
    none = F.array().cast(f"array<{SPAN}>")
    before = F.struct(F.lit(0).alias("start"), F.lit(0).alias("kind"), F.lit(0).alias("end"), F.lit("").alias("value"))
    state = lambda open_, closed: F.struct(open_.alias("open"), closed.alias("closed"))

    def add(done: Column, span: Column) -> Column:
        last = done["open"]
        wider = F.struct(last["start"].alias("start"), last["kind"].alias("kind"), F.greatest(last["end"], span["end"]).alias("end"), last["value"].alias("value"))
        return F.when(span["start"] < last["end"], state(wider, done["closed"])).otherwise(state(span, F.concat(done["closed"], F.array(last))))

    def add_block(done: Column, block: Column) -> Column:
        return F.struct(F.aggregate(block, state(done["last"]["open"], none), add).alias("last"),
                        F.concat(done["blocks"], F.array(done["last"]["closed"])).alias("blocks"))

    begin = F.struct(state(before, none).alias("last"), F.array().cast(f"array<array<{SPAN}>>").alias("blocks"))
    whole = lambda done: F.concat(F.flatten(done["blocks"]), done["last"]["closed"], F.array(done["last"]["open"]))
    return F.filter(F.aggregate(_blocks(spans, TEXT_BLOCK), begin, add_block, whole), lambda s: s["end"] > 0)


def _masked(text: Column, spans: Column) -> Column:
    """``text`` with each of the ``spans``, which do not overlap, replaced by its kind in brackets."""
    kinds = F.array(*[F.lit(f"[{k.upper()}]") for k in KINDS])
    end_before = lambda items, i, first: F.when(i == 0, first).otherwise(F.get(items, i - 1)["end"])

    def block_text(block: Column, start: Column) -> Column:
        part = F.substring(text, start + 1, F.element_at(block, -1)["end"] - start)
        return _with(part, lambda p: F.array_join(F.transform(block, lambda s, i: F.concat(
            F.substring(p, end_before(block, i, start) - start + 1, s["start"] - end_before(block, i, start)), F.get(kinds, s["kind"]))), ""))

    def whole(all_: Column) -> Column:
        parts = F.transform(_blocks(all_, TEXT_BLOCK), lambda block, i: block_text(block, end_before(all_, i * TEXT_BLOCK, F.lit(0))))
        return F.concat(F.array_join(parts, ""), F.substring(text, F.element_at(all_, -1)["end"] + 1, F.length(text)))

    return _with(spans, whole)


def sanitised(docs: DataFrame, rule: Disclosure = Disclosure()) -> DataFrame:
    """``docs`` with every span replaced by its kind in brackets; ``n_chars`` follows where it exists.

    Of overlapping spans the one that starts first is replaced, up to where the last of them ends.
    A null text stays null.
    """
    found = find_personal_data(docs, rule).filter(F.size("spans") > 0).select("row_id", "text_hash", "spans").dropDuplicates(["row_id", "text_hash"])
    row, key, spans = (spare_name(docs, name) for name in ("row", "text_key", "marked"))
    joined = docs.withColumns({row: row_id(), key: text_hash()}).join(found.toDF(row, key, spans), [row, key], "left")
    cleaned = joined.withColumn("text", F.when(F.col(spans).isNull(), F.col("text")).otherwise(_masked(F.col("text"), _merged(F.col(spans)))))
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.when(F.col(spans).isNull(), F.col("n_chars")).otherwise(F.length("text")).cast(docs.schema["n_chars"].dataType))
    return cleaned.drop(row, key, spans)
