"""Monthly retention of customers by the month in which they were first seen."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from finlytics.functions.timecols import parse_day_first, utc_date
from finlytics.plans.sqltext import dparse
from finlytics.sources.tables import read_source
from finlytics.workspace import stored


def month_number(date: Column) -> Column:
    """Months since year 0, so that months can be subtracted."""
    return (F.year(date) * 12 + F.month(date) - 1).cast("int")


def month_text(number: Column) -> Column:
    """``yyyy-MM`` of a month's number."""
    return F.format_string("%04d-%02d", F.floor(number / 12).cast("int"), (number % 12 + 1).cast("int"))


def customer_retention(txns: DataFrame) -> DataFrame:
    """Of the customers first seen in a month, how many transact in each later month.

    Transactions shrink to one row for each customer and month before they are shuffled, so busy
    customers cost no more than others. Months without activity get a row with 0.
    """
    seen = (txns.select("customer_id", month_number(utc_date(parse_day_first(F.col("txn_timestamp")))).alias("month"))
            .where("month is not null"))
    # A customer's months are bounded by the calendar.
    months = seen.groupBy("customer_id").agg(F.min("month").alias("first"), F.collect_set("month").alias("months"))
    active = stored(months.select("first", F.explode("months").alias("month")).groupBy("first", "month")
                    .agg(F.count("*").alias("active")), "cohort-months")
    last = active.agg(F.max("month").alias("last"))
    grid = (active.where("month = first").select("first", F.col("active").alias("cohort_customers"))
            .crossJoin(F.broadcast(last))
            .select("first", "cohort_customers", F.explode(F.sequence("first", "last")).alias("month")))
    customers = F.coalesce("active", F.lit(0)).cast("long")
    return (grid.join(active, ["first", "month"], "left")
            .select(month_text(F.col("first")).alias("cohort_month"), (F.col("month") - F.col("first")).alias("months_since"),
                    "cohort_customers", customers.alias("active_customers"),
                    (customers / F.col("cohort_customers") * 100).alias("retention_pct"))
            .orderBy("cohort_month", "months_since"))


def customer_retention_job(spark: SparkSession, base: str) -> DataFrame:
    return customer_retention(read_source(spark, base, "customer_transactions"))


# The same result as a DuckDB statement.
CUSTOMER_RETENTION_SQL = f"""
WITH t AS (SELECT DISTINCT customer_id, year(d) * 12 + month(d) - 1 AS m
           FROM (SELECT customer_id, {dparse('txn_timestamp')} AS d FROM customer_transactions) WHERE d IS NOT NULL),
c AS (SELECT *, min(m) OVER (PARTITION BY customer_id) AS c FROM t),
g AS (SELECT c, count(*) AS n FROM c WHERE m = c GROUP BY 1),
a AS (SELECT c, m, count(*) AS k FROM c GROUP BY 1, 2)
SELECT printf('%04d-%02d', g.c // 12, g.c % 12 + 1) AS cohort_month, i::INTEGER AS months_since, n AS cohort_customers,
       coalesce(k, 0) AS active_customers, coalesce(k, 0) / n * 100 AS retention_pct
FROM g JOIN range(0, 1000) r(i) ON g.c + i <= (SELECT max(m) FROM t) LEFT JOIN a ON a.c = g.c AND a.m = g.c + i
"""
