"""Profiling of every source table: schema, shape, NULL counts and typed summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from finlytics.operators.profile import describe_columns, null_counts, schema_report, shape
from finlytics.sources.tables import LOAN_APPLICATIONS, SOURCE_SCHEMAS, read_source


def source_tables(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    return {name: read_source(spark, base, name) for name in SOURCE_SCHEMAS}


def schema_job(spark: SparkSession, base: str) -> DataFrame:
    return schema_report(spark, source_tables(spark, base))


def shape_job(spark: SparkSession, base: str) -> DataFrame:
    return shape(source_tables(spark, base))


def null_counts_job(spark: SparkSession, base: str) -> DataFrame:
    """NULLs per column of every source table, one aggregate pass per table."""
    parts = [null_counts(df, name) for name, df in source_tables(spark, base).items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def describe_loans_job(spark: SparkSession, base: str) -> DataFrame:
    return describe_columns(read_source(spark, base, "loan_applications"))


# --- DuckDB statements of the same results --------------------------------------------------

def _q(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


SHAPE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count, {len(schema.fields)} AS column_count FROM {name}"
    for name, schema in SOURCE_SCHEMAS.items())

NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, '{f.name}' AS column_name, count(*) - count({_q(f.name)}) AS null_count "
    f"FROM {name}"
    for name, schema in SOURCE_SCHEMAS.items() for f in schema.fields)


def _describe_sql(field) -> str:
    c = _q(field.name)
    if field.dataType.typeName() == "string":
        return (f"SELECT '{field.name}' AS column_name, count({c}) AS count, NULL::DOUBLE AS mean, "
                f"NULL::DOUBLE AS stddev, NULL::DOUBLE AS min_num, NULL::DOUBLE AS max_num, "
                f"min({c} COLLATE \"binary\") AS min_text, max({c} COLLATE \"binary\") AS max_text "
                f"FROM loan_applications")
    return (f"SELECT '{field.name}' AS column_name, count({c}) AS count, avg({c}::DOUBLE) AS mean, "
            f"stddev_samp({c}::DOUBLE) AS stddev, min({c})::DOUBLE AS min_num, max({c})::DOUBLE AS max_num, "
            f"NULL AS min_text, NULL AS max_text FROM loan_applications")


DESCRIBE_LOANS_SQL = "\nUNION ALL\n".join(_describe_sql(f) for f in LOAN_APPLICATIONS.fields)
