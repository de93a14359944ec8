"""Personal data in texts, and the words that give it away.

Patterns find four kinds of protected values: e-mail addresses, IP addresses, payment card
numbers and telephone numbers. A word that stands near such a value can reveal it even after the
value is gone. How strongly is estimated from co-occurrence in the whole corpus:

    disclosure(word, value) = log2( P(value | word) / P(value) )

with probabilities over different texts. A word is flagged if it stands in ``SUPPORT`` different
lines with the value, if a text with the word has the value with probability ``CERTAIN`` or more,
and if it discloses at least the share ``TOLD`` of what the value itself would, -log2 P(value).
The last rule holds for rare and frequent values alike. Copied texts and lines that repeat count
once, so copies neither make ordinary words into clues nor hide real ones. A value written in
several ways, such as a telephone number with and without blanks, is one value. Flagged words are
removed if they always come with the value, and generalised otherwise.

Built-in functions only. The patterns are written so that every text takes time in proportion to
its length: a match can only begin where a run of its characters begins.

Null text is treated as empty. Rows that repeat a doc_id share their flagged words. Spans are
given in code points, with the end exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from finlytics.llm.storage import saved, table

#: The kinds of protected values in order, each with its pattern.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}+",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){15,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A character that every match holds, for a quick look before the pattern is tried.
NEEDED = {"email": "@", "ip": ".", "phone": "+"}
TERM = "term"
WORD = r"[^\p{L}]+"
LEAST_LETTERS = 3
SUPPORT = 5
CERTAIN = 0.5
TOLD = 0.5
SPAN = "array<struct<start: int, end: int, value: string>>"


def located(text: Column, pattern: Column) -> Column:
    """Start, end and value of every match in ``text``.

    The pieces between matches and the matches themselves add up to the places.
    """
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                          F.regexp_extract_all(text, pattern, F.lit(0)).alias("value"))
    start = F.struct(F.lit(0).alias("at"), F.lit(None).cast(SPAN).alias("spans"))

    def step(state: Column, piece: Column) -> Column:
        begin = state["at"] + F.length(piece["gap"])
        end = begin + F.coalesce(F.length(piece["value"]), F.lit(0))
        span = F.struct(begin.alias("start"), end.alias("end"), piece["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(F.coalesce(state["spans"], F.array().cast(SPAN)),
                                                  F.array(span)).cast(SPAN).alias("spans"))

    return F.aggregate(pieces, start, step, lambda s: F.filter(s["spans"], lambda x: x["value"].isNotNull()))


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda x: x.rlike(r"^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    if kind == "phone":
        return F.length(digits(value)).between(8, 15)
    if kind == "card":
        return F.call_function("luhn_check", digits(value))
    return F.lit(True)


def protected(text: Column, kind: str) -> Column:
    """Spans of one kind of protected value."""
    pattern = PATTERNS[kind]
    possible = text.rlike(pattern)
    if kind in NEEDED:
        possible = F.contains(text, F.lit(NEEDED[kind])) & possible
    found = F.filter(located(text, F.lit(pattern)), lambda x: _valid(kind, x["value"]))
    return F.when(possible, found).otherwise(F.array().cast(SPAN))


def normal(kind: str, value: Column) -> Column:
    """The same string for all ways to write a protected value."""
    if kind == "email":
        return F.lower(value)
    if kind == "ip":
        return F.regexp_replace(value, r"(?<![0-9])0+(?=[0-9])", "")
    return digits(value)


def with_protected(docs: DataFrame) -> DataFrame:
    """doc_id and whole text, with an array of spans for each kind."""
    text = F.coalesce("text", F.lit("")).alias("text")
    whole = docs.select("doc_id", text)
    return whole.select("doc_id", "text", *[protected(F.col("text"), kind).alias(kind) for kind in PATTERNS])


def revealing_terms(found: DataFrame) -> DataFrame:
    """Words that give a protected value away: term, value in its normal form, bits and certainty.

    Counts cover every text. Only words next to protected values are counted as pairs.
    """
    texts = found.withColumn("text_id", F.xxhash64("text"))
    values = F.concat(*[F.transform(kind, lambda x: F.struct(
        normal(kind, x["value"]).alias("value"), x["value"].alias("written"))) for kind in PATTERNS])
    some = " or ".join(f"size({kind}) > 0" for kind in PATTERNS)
    near = saved(texts.where(some).select("text_id", "text", F.explode(values).alias("v"))
                 .select("text_id", "text", "v.value", "v.written").distinct()
                 .select("text_id", "value", "written", F.explode(F.split("text", "\n")).alias("line"))
                 .where(F.contains("line", "written")), "value-lines")
    words = F.explode(F.array_distinct(F.split(F.replace("line", "written", F.lit(" ")), WORD)))
    beside = (near.select("text_id", "value", F.xxhash64("line").alias("line"), words.alias("term"))
              .where(F.length("term") >= LEAST_LETTERS))
    count = F.countDistinct("text_id")
    # A word beside many values is certain of none, whatever its count elsewhere.
    pairs = saved(beside.groupBy("value", "term").agg(F.countDistinct("line").alias("lines"), count.alias("both"))
                  .where(F.col("lines") >= SUPPORT)
                  .join(beside.groupBy("term").agg(count.alias("beside_any")), "term")
                  .where(F.col("both") >= CERTAIN * F.col("beside_any")), "value-terms")
    with_value = near.groupBy("value").agg(count.alias("with_value"))
    terms = (words_of(texts, "text_id").join(pairs.select("term").distinct(), "term", "left_semi")
             .groupBy("term").agg(count.alias("with_term")))
    certainty = F.least(F.col("both") / F.col("with_term"), F.lit(1.0))
    whole = F.log2(F.lit(float(texts.select("text_id").distinct().count())) / F.col("with_value"))
    return saved(pairs.join(with_value, "value").join(terms, "term")
                 .select("term", "value", certainty.alias("certainty"), (whole + F.log2(certainty)).alias("bits"),
                         whole.alias("whole"))
                 .where((F.col("certainty") >= CERTAIN) & (F.col("bits") > 0) & (F.col("bits") >= TOLD * F.col("whole")))
                 .drop("whole"), "revealing-terms")


def words_of(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """One row for each distinct word of each document."""
    return docs.select(key, F.explode(F.array_distinct(F.split("text", WORD))).alias("term"))


def personal_data(docs: DataFrame) -> DataFrame:
    """Spans of protected values of each kind, and spans of revealing words as ``term``.

    The words to remove from a document are in ``always``, those to generalise in ``often``.
    """
    found = with_protected(docs)
    terms = revealing_terms(found).groupBy("term").agg(F.max("certainty").alias("certainty"))
    always = F.collect_set(F.when(F.col("certainty") >= 1, F.col("term")))
    often = F.collect_set(F.when(F.col("certainty") < 1, F.col("term")))
    holders = saved(words_of(found).join(terms, "term").groupBy("doc_id")
                    .agg(always.alias("always"), often.alias("often")), "term-holders")
    pattern = F.concat(F.lit(r"(?<!\p{L})(?:"), F.array_join(F.concat("always", "often"), "|"), F.lit(r")(?!\p{L})"))
    return (found.join(holders, "doc_id", "left")
            .withColumn(TERM, F.when(F.col("always").isNotNull(), located(F.col("text"), pattern))
                        .otherwise(F.array().cast(SPAN))))


def sanitised(docs: DataFrame) -> DataFrame:
    """doc_id and text, with protected values replaced by their kind and revealing words gone.

    Words that always come with a value are removed, others become ``<term>``. Where spans
    overlap, the first one decides.
    """
    found = personal_data(docs)

    def labelled(kind: str) -> Column:
        return F.transform(kind, lambda x: F.struct(x["start"], x["end"], F.lit(f"<{kind}>").alias("label")))

    terms = F.transform(TERM, lambda x: F.struct(x["start"], x["end"], F.when(
        F.array_contains("always", x["value"]), "").otherwise(f"<{TERM}>").alias("label")))
    text = F.col("text")
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(state: Column, span: Column) -> Column:
        before = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        ahead = span["start"] >= state["at"]
        return F.struct(F.when(ahead, span["end"]).otherwise(state["at"]).alias("at"),
                        F.when(ahead, F.concat(state["out"], before, span["label"]))
                        .otherwise(state["out"]).alias("out"))

    clean = F.aggregate(F.array_sort(F.concat(*map(labelled, PATTERNS), terms)), start, step, lambda s: F.concat(
        s["out"], F.substring(text, s["at"] + 1, F.length(text))))
    return found.select("doc_id", clean.alias("text"))


def personal_data_job(spark: SparkSession, base: str) -> DataFrame:
    """Number and places of personal data in every document."""
    found = personal_data(table(spark, base, "documents", "doc_id", "text"))

    def listed(kind: str) -> Column:
        return F.transform(kind, lambda x: F.concat_ws(":", F.lit(kind), x["start"], x["end"]))

    def places(*kinds: str) -> Column:
        return F.array_join(F.concat(*map(listed, kinds)), ",")

    return found.select("doc_id", *[F.size(k).cast("long").alias(f"n_{k}") for k in PATTERNS],
                        F.sha2(places(*PATTERNS), 256).alias("base_sha256"),
                        places(*PATTERNS, TERM).alias("spans"))
