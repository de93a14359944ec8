"""From raw documents to packed training sequences, in five stages.

1. Documents without recognisable language go.
2. Lines that ten documents or more share go.
3. One document of each group of near duplicates stays.
4. Sources are repeated or thinned out towards their target sizes.
5. The documents' tokens are packed into sequences that hold the sources in proportion.

Each stage is a function of (spark, docs, base) and returns a DataFrame; all but the last return
the columns of ``docs``. Every result is stored before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from finlytics.llm import jaccard, language, lines, mixing, packing
from finlytics.llm.storage import saved


def identify_language(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    return language.keep_known_languages(docs)


def drop_frequent_lines(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    return lines.drop_frequent_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    return jaccard.keep_one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    return mixing.mix_sources(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    return packing.pack(docs)


STAGES = [
    ("language", identify_language),
    ("frequent lines", drop_frequent_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Pieces of the packed sequences made from the table ``documents`` in the folder ``base``."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, base), name.replace(" ", "-"))
    return docs
