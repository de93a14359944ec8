"""Meetings of all rows of a group, in tasks of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finlytics.llm.storage import saved

PART = 1024


def meeting_in_parts(rows: DataFrame, key: str, by: str, size: int = PART) -> DataFrame:
    """``rows`` with the columns part, i and j, so that grouping by (key, i, j) lets all meet.

    A group is dealt into parts of about ``size`` rows by a hash of the column ``by``. Part i
    meets part j in one task, and the rows of one part meet where i = j. Groups of one part, by
    far the most, are not repeated.
    """
    parts = saved(rows.groupBy(key).agg(F.ceil(F.count("*") / size).alias("parts")), "parts")
    return (rows.join(parts, key).withColumn("part", F.pmod(F.xxhash64(by), "parts"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .withColumn("i", F.least("part", "other")).withColumn("j", F.greatest("part", "other"))
            .drop("parts", "other"))
