"""Answers to an analyst's SQL text over named tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from finlytics.sources.tables import read_source


def query(spark: SparkSession, text: str, **tables: DataFrame) -> DataFrame:
    """The answer to ``text``, in which each of ``tables`` stands under its own name.

    The names hold for this text only: temporary views that the session has under the same names
    are put back.
    """
    before = {v.name: spark.table(v.name) for v in spark.catalog.listTables() if v.isTemporary and v.name in tables}
    try:
        for name, table in tables.items():
            table.createOrReplaceTempView(name)
        return spark.sql(text)
    finally:
        for name in tables:
            if name in before:
                before[name].createOrReplaceTempView(name)
            else:
                spark.catalog.dropTempView(name)


def query_sources(spark: SparkSession, base: str, text: str, names: Sequence[str]) -> DataFrame:
    """The answer to ``text`` over the source tables called ``names``."""
    return query(spark, text, **{name: read_source(spark, base, name) for name in names})


#: Customers that two branches share. Customers with the same set of branches are counted together
#: first, so pairs are formed once for each set, and a set is no longer than the branch directory.
BRANCH_OVERLAP = """
WITH homes AS (
  SELECT array_sort(collect_set(branch_id)) AS branches
  FROM customer_transactions LEFT SEMI JOIN branch_directory USING (branch_id)
  WHERE customer_id IS NOT NULL GROUP BY customer_id),
sets AS (SELECT branches, count(*) AS customers FROM homes GROUP BY branches),
sizes AS (SELECT branch_id, sum(customers) AS customers
          FROM (SELECT explode(branches) AS branch_id, customers FROM sets) GROUP BY branch_id),
firsts AS (SELECT posexplode(branches) AS (place, branch_a), branches, customers FROM sets),
pairs AS (SELECT branch_a, branch_b, sum(customers) AS shared_customers
          FROM (SELECT branch_a, explode(slice(branches, place + 2, size(branches))) AS branch_b, customers FROM firsts)
          GROUP BY branch_a, branch_b)
SELECT branch_a, branch_b, shared_customers, shared_customers / least(a.customers, b.customers) * 100 AS overlap_pct
FROM pairs JOIN sizes a ON a.branch_id = branch_a JOIN sizes b ON b.branch_id = branch_b
"""


def branch_overlap_job(spark: SparkSession, base: str) -> DataFrame:
    return query_sources(spark, base, BRANCH_OVERLAP, ["customer_transactions", "branch_directory"])


# The same result as a DuckDB statement, by a join of customers with themselves.
BRANCH_OVERLAP_SQL = """
WITH m AS (SELECT DISTINCT customer_id, branch_id FROM customer_transactions
           WHERE customer_id IS NOT NULL AND branch_id IN (SELECT branch_id FROM branch_directory)),
n AS (SELECT branch_id, count(*) AS n FROM m GROUP BY 1)
SELECT a.branch_id AS branch_a, b.branch_id AS branch_b, count(*) AS shared_customers,
       count(*) / least(any_value(na.n), any_value(nb.n)) * 100 AS overlap_pct
FROM m a JOIN m b ON a.customer_id = b.customer_id AND a.branch_id < b.branch_id
JOIN n na ON na.branch_id = a.branch_id JOIN n nb ON nb.branch_id = b.branch_id GROUP BY 1, 2
"""
