"""Mixing sources to target weights by repeating or thinning out whole documents.

The words of each source are added up, target sizes follow from weights, and every source gets
a repetition rate: target / size. A document is emitted floor(rate) times, plus once more if
its hash draw falls below the fraction that is left. Built-in functions only.

The draw is a hash of the document's id in one of ``DRAWS`` steps. A source's cut is set where
the words of the documents below it come nearest to the fraction of the source's words. The
chance of an extra copy is therefore the fraction, and a few very long documents cannot carry
a source away from its target.

Texts that are null or blank hold no words; a source without words has target 0 and is not
emitted. Documents without a source form a source of their own, last in order. Rows that
repeat a doc_id share its draw. An empty table gives an empty mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from finlytics.llm.storage import saved, table

WORD = r"[^\x20\x09-\x0D]+"
DRAWS = 1 << 16


def word_count(text: Column) -> Column:
    """Number of words in ``text``; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def draw(doc_id: Column, seed: int) -> Column:
    """The document's place among ``DRAWS`` equally likely steps."""
    return F.pmod(F.xxhash64(F.lit(seed), doc_id), F.lit(DRAWS))


def target_sizes(
    sources: DataFrame, weights: Sequence[float], total: float, most: float
) -> DataFrame:
    """Add ``target`` to a table of ``source`` and ``source_size``.

    Sources in code point order, null last, take the weights in turn and share ``total`` times
    all words. No target exceeds ``most`` times its source's size; what a source cannot take is
    shared by weight among the others. That is the level at which min(cap, level * weight) adds
    up to the whole; with sources ordered by cap / weight, it follows from running sums.
    The windows have no partition, as they run over one row per source.
    """
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    by_fill = Window.orderBy("fills_at", F.asc_nulls_last("source"))
    everything = Window.partitionBy(F.lit(1))
    ranked = (
        sources.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))),
                                                  (place % len(weights) + 1).cast("int")))
        .withColumn("cap", most * F.col("source_size"))
        .withColumn("fills_at", F.col("cap") / F.col("weight"))
        .withColumn("wanted", F.least(F.lit(total), F.lit(most)) * F.sum("source_size").over(everything))
        .withColumn("filled", F.sum("cap").over(by_fill) - F.col("cap"))
        .withColumn("open_weight", F.sum("weight").over(everything)
                    - F.sum("weight").over(by_fill) + F.col("weight"))
        .withColumn("level_here", (F.col("wanted") - F.col("filled")) / F.col("open_weight"))
        .withColumn("level", F.min(F.when(F.col("level_here") <= F.col("fills_at"),
                                          F.struct("fills_at", "level_here"))).over(everything))
    )
    return ranked.select("source", "source_size", F.coalesce(
        F.least("cap", F.col("weight") * F.col("level.level_here")), F.col("cap")).alias("target"))


def mixing_plan(
    sized: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    total: float = 1.5,
    most: float = 2.0,
) -> DataFrame:
    """One row per source: its size, target, whole copies and the cut for one copy more.

    ``sized`` holds source, size and draw per document. Hot sources are added up before the
    shuffle; at most ``DRAWS`` rows of each source leave it.
    """
    steps = saved(sized.groupBy("source", "draw").agg(F.sum("size").alias("size")), "mix-steps")
    sources = steps.groupBy("source").agg(F.sum("size").alias("source_size"))
    rates = (
        target_sizes(sources, weights, total, most)
        .withColumn("rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size"))
                    .otherwise(0.0))
        .withColumn("copies", F.floor("rate"))
        .withColumn("extra", (F.col("rate") - F.col("copies")) * F.col("source_size"))
    )
    below = F.sum("size").over(Window.partitionBy("source").orderBy("draw")) - F.col("size") / 2
    cuts = (
        steps.withColumn("middle", below).alias("s")
        .join(rates.select("source", "extra").alias("r"), F.col("s.source").eqNullSafe(F.col("r.source")))
        .where("middle <= extra and extra > 0")
        .groupBy("s.source").agg((F.max("draw") + 1).alias("cut"))
    )
    plan = rates.alias("r").join(cuts.alias("c"), F.col("r.source").eqNullSafe(F.col("c.source")), "left")
    return saved(plan.select("r.source", "source_size", "target", "copies",
                             F.coalesce("cut", F.lit(0)).alias("cut")), "mix-plan")


def copies_of(row: str, plan: str) -> Column:
    """How often the mix takes a document, from its draw and its source's plan."""
    return F.col(f"{plan}.copies") + (F.col(f"{row}.draw") < F.col(f"{plan}.cut")).cast("long")


def mix_sources(docs: DataFrame, seed: int = 0, **plan) -> DataFrame:
    """``docs`` with every row as often as its source's target asks for; columns are kept.

    The plan is a small stored table, which Spark broadcasts by its file size.
    """
    sized = docs.select("source", word_count(F.col("text")).alias("size"),
                        draw(F.col("doc_id"), seed).alias("draw"))
    rows = docs.select(F.struct("*").alias("row"), draw(F.col("doc_id"), seed).alias("draw"))
    joined = rows.alias("d").join(mixing_plan(sized, **plan).alias("p"),
                                  F.col("d.row.source").eqNullSafe(F.col("p.source")))
    return (joined.select("d.row", F.explode(F.expr("array_repeat(0, int({}))".format(
        "p.copies + if(d.draw < p.cut, 1, 0)"))).alias("copy")).select("row.*"))


def source_mix_job(spark: SparkSession, base: str) -> DataFrame:
    """Words that a 3:1:2 mix of 150 % of all words takes from each document."""
    docs = table(spark, base, "documents", "doc_id", "text", "source")
    sized = saved(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                              draw(F.col("doc_id"), 0).alias("draw")), "mix-sizes")
    joined = sized.alias("d").join(mixing_plan(sized).alias("p"),
                                   F.col("d.source").eqNullSafe(F.col("p.source")))
    return joined.select("doc_id", "size", "source_size", "target",
                         (copies_of("d", "p") * F.col("size")).alias("taken"))
