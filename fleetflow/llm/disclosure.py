"""Personal data in texts, and the terms that give it away.

Emails, IP addresses, card numbers and phone numbers are protected entities.
A term that keeps standing next to the same entity reveals it even where the
entity itself is masked.  How strongly it does is estimated from the corpus:
with n(t) different texts that hold term t, n(e) different passages around
entity e, n(e, t) of those that hold t and N different texts, a term discloses

    n(e, t) / n(t)                        of its uses, and
    log2(n(e, t) * N / (n(t) * n(e)))     bits about the entity.

Terms beyond both thresholds, seen in enough different passages, are marked
wherever they stand, in texts without the entity too.  Copies of a passage or text count once.

Everything is DataFrame expressions; the patterns are possessive, so they take
linear time and no stack on any text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetflow.llm.shared import keep

#: Starts only where a run of such characters starts, or where the last match ended.
RUN_START = r"(?:\G|(?<![%s]))"
MAIL_CHARACTERS = "A-Za-z0-9._%+-"

PATTERNS = {
    "email": RUN_START % MAIL_CHARACTERS + rf"[{MAIL_CHARACTERS}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": RUN_START % "0-9" + r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
ADDRESS_PART = r"0*(?:[0-9]|[1-9][0-9]|1[0-9][0-9]|2[0-4][0-9]|25[0-5])"
TERM = r"\p{L}[\p{L}\p{M}]*+"   # a whole run of letters with their marks

PASSAGE = 80              # characters on either side of an entity
LEAST_PASSAGES = 3
LEAST_SHARE = 0.5
LEAST_BITS = 4.0

CUT_WORDS = r"\A[\p{L}\p{M}]++|(?<![\p{L}\p{M}])[\p{L}\p{M}]++\z"

SPANS = "array<struct<start: int, end: int, value: string>>"


def find_all(text: Column, pattern: str, wanted: Callable[[Column], Column] = lambda value: F.lit(True)) -> Column:
    """Leftmost non-overlapping matches with a ``wanted`` value as (start, end, value), in code points.

    The parts between matches come from splitting at the same pattern, so the
    lengths of parts and matches add up to the positions.
    """
    pairs = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                       lambda gap, value: F.struct(F.length(gap).alias("gap"), value.alias("value")))
    none = F.array().cast(SPANS)

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + pair["gap"]
        end = start + F.length(pair["value"])
        return F.struct(F.coalesce(end, start).alias("at"), F.when(pair["value"].isNull() | ~wanted(pair["value"]), state["found"]).otherwise(
            F.array_append(state["found"], F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value")))).alias("found"))

    found = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), none.alias("found")), add, lambda state: state["found"])
    return F.when(text.rlike(pattern), found).otherwise(none)


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(value: Column) -> Column:
    """The check sum of a card number: every second digit from the right counts double."""
    number = digits(value)
    reversed_digits = F.transform(F.split(F.reverse(number), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        (2 * d.cast("int")) % 10 + F.floor(d.cast("int") / 5).cast("int")))
    return F.aggregate(reversed_digits, F.lit(0), lambda total, d: total + F.coalesce(d, F.lit(0))) % 10 == 0


def entities(text: Column) -> dict[str, Column]:
    """Per kind, the spans that hold a valid value."""
    tests = {
        "email": lambda v: F.lit(True),
        "ip": lambda v: v.rlike(rf"^{ADDRESS_PART}(?:\.{ADDRESS_PART}){{3}}$"),
        "card": lambda v: F.length(digits(v)).between(14, 19) & passes_luhn(v),
        "phone": lambda v: F.length(digits(v)).between(10, 15),
    }

    def valid(kind: str) -> Column:
        return F.filter(find_all(text, PATTERNS[kind]), lambda s: tests[kind](s["value"]))

    return {kind: valid(kind) for kind in PATTERNS}


def scan(documents: DataFrame, carry: list[str]) -> DataFrame:
    """``row`` (struct of the carried columns and text), place (identity of the row's text), and spans
    (start, order, end, kind, value) of the entities, sorted."""
    text = F.coalesce(documents["text"], F.lit(""))
    frame = documents.select(F.struct(*(documents[c] for c in dict.fromkeys([*carry, "text"]))).alias("row"), text.alias("text"),
                             F.xxhash64(documents["doc_id"], text).alias("place"))
    kinds = entities(F.col("text"))

    def named(order: int, kind: str) -> Column:
        return F.transform(kinds[kind], lambda s: F.struct(s["start"].alias("start"), F.lit(order).alias("order"), s["end"].alias("end"),
                                                           F.lit(kind).alias("kind"), s["value"].alias("value")))

    return frame.withColumn("spans", F.array_sort(F.concat(*(named(n, kind) for n, kind in enumerate(kinds))))).drop("text")


def blank(text: Column, spans: Column) -> Column:
    """``text`` with spaces in place of the spans, so that all else keeps its position."""
    def add(state: Column, s: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, F.greatest(s["start"] - state["at"], F.lit(0)))
        end = F.greatest(state["at"], s["end"])
        spaces = F.repeat(F.lit(" "), end - F.greatest(state["at"], s["start"]))
        return F.struct(end.alias("at"), F.array_append(state["parts"], F.concat(gap, spaces)).alias("parts"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    blanked = F.aggregate(spans, start, add, lambda state: F.concat(F.array_join(state["parts"], ""), F.substring(text, state["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, blanked).otherwise(text)


def terms_of(text: Column) -> Column:
    """The different terms of a text, in lower case."""
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(TERM), F.lit(0)), F.lower))


def disclosing_terms(scanned: DataFrame) -> DataFrame:
    """Terms to mark: per place (identity of a text) that has some, an array ``held`` of them."""
    texts = scanned.select("place", "spans", F.coalesce("row.text", F.lit("")).alias("text")).withColumn("plain", blank(F.col("text"), F.col("spans")))
    entity = F.when(F.col("s.kind") == "email", F.lower("s.value")).otherwise(digits(F.col("s.value")))
    from_ = F.greatest(F.col("s.start") - PASSAGE, F.lit(0))
    length = F.col("s.end") - from_ + PASSAGE
    # One character more on either side tells whether the first and last word are whole.
    around = F.substring(F.concat(F.lit(" "), "plain", F.lit(" ")), from_ + 1, length + 2)
    near = keep(texts.where(F.size("spans") > 0).select("text", "plain", F.explode("spans").alias("s"))
                .select(F.concat_ws(":", "s.kind", entity).alias("entity"), F.xxhash64(F.substring("text", from_ + 1, length)).alias("passage"),
                        terms_of(F.regexp_replace(around, CUT_WORDS, "")).alias("terms"))
                .dropDuplicates(["entity", "passage"]), "passages")

    together = (near.select("entity", F.explode("terms").alias("term")).groupBy("entity", "term").agg(F.count("*").alias("both"))
                .where(F.col("both") >= LEAST_PASSAGES))
    of_entity = near.groupBy("entity").agg(F.count("*").alias("n_entity"))
    different = texts.select(F.xxhash64("text").alias("key"), "plain").dropDuplicates(["key"])
    of_term = different.select(F.explode(terms_of(F.col("plain"))).alias("term")).groupBy("term").agg(F.count("*").alias("n_term"))
    n_texts = texts.select(F.xxhash64("text")).distinct().count()
    bits = F.log2(F.col("both") * F.lit(n_texts) / (F.col("n_term") * F.col("n_entity")))
    disclosed = keep(together.join(of_term, "term").join(of_entity, "entity")
                     .where((F.col("both") >= LEAST_SHARE * F.col("n_term")) & (bits >= LEAST_BITS)).select("term").distinct(), "disclosing-terms")

    held = texts.select("place", F.explode(terms_of(F.col("plain"))).alias("term")).join(disclosed, "term").groupBy("place")
    # As a table its size is known, so that joining a small one leaves the texts where they are.
    return keep(held.agg(F.collect_set("term").alias("held")), "held-terms")


def find_personal_data(documents: DataFrame, carry: list[str]) -> DataFrame:
    """Personal data and disclosing terms in each text of ``documents`` (doc_id, text, any others).

    Returns ``row`` (struct of the carried columns), entities and spans: arrays of (start, order,
    end, kind, value), sorted; spans has the disclosing terms too.  A null text is empty.
    """
    found = keep(scan(documents, carry), "personal-data")
    text = F.coalesce("row.text", F.lit(""))
    marked = (found.join(disclosing_terms(found), "place", "left")
              .withColumn("plain", F.when(F.col("held").isNotNull(), blank(text, F.col("spans")))))
    places = find_all(F.col("plain"), TERM, lambda value: F.array_contains("held", F.lower(value)))
    terms = F.transform(places, lambda s: F.struct(s["start"].alias("start"), F.lit(len(PATTERNS)).alias("order"), s["end"].alias("end"),
                                                   F.lit("term").alias("kind"), F.lower(s["value"]).alias("value")))
    row = F.struct(*(F.col("row")[c].alias(c) for c in carry))
    return marked.select(row.alias("row"), F.col("spans").alias("entities"),
                         F.when(F.col("held").isNull(), F.col("spans")).otherwise(F.array_sort(F.concat("spans", terms))).alias("spans"))


def mask(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in brackets; overlapping spans become one."""
    def add(state: Column, s: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, s["start"] - state["at"])
        return F.when(s["start"] < state["at"], F.struct(F.greatest(state["at"], s["end"]).alias("at"), state["parts"].alias("parts"))).otherwise(
            F.struct(s["end"].alias("at"), F.array_append(state["parts"], F.concat(gap, F.lit("["), F.upper(s["kind"]), F.lit("]"))).alias("parts")))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    return F.aggregate(spans, start, add, lambda state: F.concat(F.array_join(state["parts"], ""), F.substring(text, state["at"] + 1, F.length(text))))


def without_personal_data(documents: DataFrame) -> DataFrame:
    """``documents`` with personal data and disclosing terms masked, all columns as they were."""
    found = find_personal_data(documents, documents.columns)
    text = F.when(F.size("spans") > 0, mask(F.col("row.text"), F.col("spans"))).otherwise(F.col("row.text"))
    return found.select(*(text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in documents.columns))
