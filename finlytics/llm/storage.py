"""Intermediate tables in the shared folder, and reading of the corpus tables."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from finlytics.workspace import area

#: Text handled at once by a Python task, so that its arrays stay small whatever the batch.
CHUNK_BYTES = 1 << 20


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet below the shared folder and read back.

    Later steps then start from files that every executor sees, so a lost executor costs
    only its own tasks, and Spark knows the table's true size when it plans joins.
    """
    spark = df.sparkSession
    path = area(spark, "llm", f"{name}-{uuid.uuid4().hex}")
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def saved_by(df: DataFrame, key: str, parts: int, name: str) -> DataFrame:
    """Like ``saved``, in ``parts`` buckets by a hash of the column ``key``.

    ``df`` comes from ``repartition(parts, key)``, so that each bucket is one file. Grouping or
    joining the result by ``key`` reads it where it lies and shuffles only the other side. The
    catalog knows the table just until it is opened; its files stay.
    """
    spark = df.sparkSession
    unique = f"{name}_{uuid.uuid4().hex}"
    (df.write.format("parquet").option("compression", "zstd").bucketBy(parts, key)
     .option("path", area(spark, "llm", unique)).saveAsTable(unique))
    opened = spark.table(unique)
    spark.sql(f"DROP TABLE {unique}")
    return opened


def table(spark: SparkSession, base: str, name: str, *columns: str) -> DataFrame:
    """The named columns of a corpus table in the folder ``base``."""
    return spark.read.parquet(f"{base}/{name}.parquet").select(*columns)


def chunks(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The same rows in slices of about ``CHUNK_BYTES`` of text (one row at least)."""
    for batch in batches:
        start, size = 0, 0
        lengths = pc.binary_length(batch[column]).fill_null(0).to_pylist()
        for row, n in enumerate(lengths):
            if size and size + n > CHUNK_BYTES:
                yield batch.slice(start, row - start)
                start, size = row, 0
            size += n
        if start < batch.num_rows:
            yield batch.slice(start)
