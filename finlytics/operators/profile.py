"""Table profiling: preview, schema, shape, NULL counts and typed summary statistics.

Each statistic that can share a scan does: NULL counts and summaries are one aggregate per
table, unpivoted afterwards, so profiling a wide table is still a single pass.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
                 T.DoubleType, T.DecimalType)


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """Any ``n`` rows of the table, unchanged (a first look; no order is implied)."""
    return df.limit(n)


def schema_report(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per column: table_name, position (from 1), column_name, data_type, nullable."""
    rows = [
        (name, pos, field.name, field.dataType.simpleString(), field.nullable)
        for name, df in tables.items()
        for pos, field in enumerate(df.schema.fields, start=1)
    ]
    schema = "table_name string, position int, column_name string, data_type string, nullable boolean"
    return spark.createDataFrame(rows, schema)


def shape(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table: row_count (all rows) and column_count."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"),
            F.col("row_count"),
            F.lit(len(df.columns)).cast("int").alias("column_count"),
        )
        for name, df in tables.items()
    ]
    return _union_all(parts)


def null_counts_wide(df: DataFrame) -> DataFrame:
    """One row with a NULL count per column, under the column's own name (one pass)."""
    return df.agg(*[(F.count(F.lit(1)) - F.count(F.col(_q(c)))).alias(c) for c in df.columns])


def null_counts(df: DataFrame, table_name: str | None = None) -> DataFrame:
    """Long form: (table_name, column_name, null_count), one pass over the table.

    NaN, empty text and placeholder text are values, not NULL. An empty table gives 0.
    """
    wide = null_counts_wide(df)
    entries = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(_q(c)).cast("long").alias("null_count"))
        for c in df.columns
    ])
    out = wide.select(F.inline(entries))
    if table_name is not None:
        out = out.select(F.lit(table_name).alias("table_name"), "*")
    return out


def describe_columns(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Typed summary, one row per column, from a single aggregate.

    Numeric columns get count, mean, sample stddev, min_num, max_num; text columns get count,
    min_text and max_text in binary order. Other types get only the count.
    """
    columns = columns or df.columns
    types = {f.name: f.dataType for f in df.schema.fields}
    aggs, entries = [], []
    for i, name in enumerate(columns):
        c = F.col(_q(name))
        dtype = types[name]
        aggs.append(F.count(c).alias(f"n{i}"))
        if isinstance(dtype, NUMERIC_TYPES):
            d = c.cast("double")
            aggs += [F.avg(d).alias(f"mean{i}"), F.stddev_samp(d).alias(f"sd{i}"),
                     F.min(d).alias(f"lo{i}"), F.max(d).alias(f"hi{i}")]
            num = [F.col(f"mean{i}"), F.col(f"sd{i}"), F.col(f"lo{i}"), F.col(f"hi{i}")]
            txt = [F.lit(None).cast("string")] * 2
        elif isinstance(dtype, T.StringType):
            aggs += [F.min(c).alias(f"lo{i}"), F.max(c).alias(f"hi{i}")]
            num = [F.lit(None).cast("double")] * 4
            txt = [F.col(f"lo{i}"), F.col(f"hi{i}")]
        else:
            num = [F.lit(None).cast("double")] * 4
            txt = [F.lit(None).cast("string")] * 2
        entries.append(F.struct(
            F.lit(name).alias("column_name"), F.col(f"n{i}").cast("long").alias("count"),
            num[0].alias("mean"), num[1].alias("stddev"), num[2].alias("min_num"),
            num[3].alias("max_num"), txt[0].alias("min_text"), txt[1].alias("max_text"),
        ))
    return df.agg(*aggs).select(F.inline(F.array(*entries)))


def describe_long(df: DataFrame, column: str) -> DataFrame:
    """count, mean, stddev, min and max of one numeric column as (summary, <column>) rows."""
    c = F.col(_q(column)).cast("double")
    stats = df.agg(F.count(c).cast("double").alias("count"), F.avg(c).alias("mean"),
                   F.stddev_samp(c).alias("stddev"), F.min(c).alias("min"),
                   F.max(c).alias("max"))
    entries = F.array(*[
        F.struct(F.lit(s).alias("summary"), F.col(s).alias(column))
        for s in ("count", "mean", "stddev", "min", "max")
    ])
    return stats.select(F.inline(entries))


def _q(name: str) -> str:
    return f"`{name.replace('`', '``')}`"


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
