"""Deduplication, top-k and shares of a total."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from finlytics.workspace import stored


def dedupe_on_key(df: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Keep one row per key, for feeds whose repeated keys are exact copies (replays).

    Only the key is hashed and shuffled on; the other columns ride along as partial
    aggregates, so a table with a replayed tail costs one shuffle keyed by a near-unique id.
    """
    keys = [key] if isinstance(key, str) else list(key)
    return df.dropDuplicates(keys)


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` (which must end in a unique tie-break).

    Planned as a distributed TakeOrderedAndProject: each partition keeps its own k best.
    """
    return df.orderBy(*order).limit(k)


def with_share_of_total(grouped: DataFrame, part: str, share: str,
                        digits: int = 2) -> DataFrame:
    """Add ``share`` = part / total of all groups * 100, rounded half away from zero.

    ``grouped`` is already aggregated (one row per group), so the total is a one-row aggregate
    joined back on a constant key: its size is one row by construction.
    """
    total = grouped.agg(F.sum(part).alias("_total")).withColumn("_k", F.lit(0))
    joined = grouped.withColumn("_k", F.lit(0)).join(F.broadcast(total), "_k")
    return joined.withColumn(
        share, F.round(F.try_divide(F.col(part) * F.lit(100), F.col("_total")), digits).cast("double")
    ).drop("_k", "_total")


def with_global_rank(df: DataFrame, order: Sequence[str], place: str, total: str) -> DataFrame:
    """Number all rows from 0 in ``order``, a total order, and add how many there are.

    Rows are dealt into ranges that tasks sort on their own; only the ranges' sizes are added up
    in one place.
    """
    ranges = stored(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), "ranges")
    sizes = ranges.groupBy("_range").agg(F.count("*").alias("_size"))
    until = Window.orderBy("_range")
    offsets = sizes.select("_range", (F.sum("_size").over(until) - F.col("_size")).alias("_offset"),
                           F.sum("_size").over(Window.partitionBy()).alias(total))
    within = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return (ranges.withColumn("_within", within).join(offsets, "_range")
            .withColumn(place, F.col("_offset") + F.col("_within") - 1).drop("_range", "_within", "_offset"))
