"""Loading jobs: source tables into the catalog, curated transactions with a quarantine.

Writes replace earlier runs (overwrite mode), so a rerun over the same input leaves the same
tables behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finlytics.functions.timecols import parse_day_first, utc_month_text
from finlytics.operators.ranking import dedupe_on_key
from finlytics.plans.sqltext import dparse
from finlytics.sources.catalog import publish
from finlytics.sources.tables import (
    SOURCE_SCHEMAS,
    check_schema,
    read_source,
    source_path,
)
from finlytics.workspace import area, checkpointed, source_tag

CURATED_COLUMNS = ["transaction_id", "customer_id", "txn_time", "amount", "merchant_category",
                   "channel", "branch_id", "is_international"]


def split_transactions(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good, bad): good rows with typed ``txn_time``; bad rows with a ``reason``.

    A row is bad when its amount is NULL or its time is not strictly dd-MM-yyyy HH:mm. Replays
    are removed on transaction_id first, so each transaction lands once in one of the two.
    """
    uniq = dedupe_on_key(raw, "transaction_id").withColumn(
        "txn_time", parse_day_first(F.col("txn_timestamp")))
    reason = (F.when(F.col("amount").isNull() & F.col("txn_time").isNull(), "missing_amount;bad_timestamp")
              .when(F.col("amount").isNull(), "missing_amount")
              .when(F.col("txn_time").isNull(), "bad_timestamp"))
    # Saved once: the curated table and the quarantine are both written from it.
    tagged = checkpointed(uniq.withColumn("reason", reason))
    good = tagged.filter(F.col("reason").isNull()).select(*CURATED_COLUMNS)
    bad = tagged.filter(F.col("reason").isNotNull()).drop("txn_time")
    return good, bad


def customer_transactions_job(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Curate the transaction feed: typed times, replays removed, bad rows quarantined.

    The curated table is partitioned by transaction month so later reports prune by time.
    """
    raw = check_schema(read_source(spark, base, "customer_transactions"), "customer_transactions")
    good, bad = split_transactions(raw)
    root = out or area(spark, "tables", source_tag(spark, source_path(base, "customer_transactions")))
    # Rows of a month are brought together first, so that few files are written for each; a
    # month with many rows is split over several tasks.
    (good.withColumn("txn_month", utc_month_text(F.col("txn_time"))).hint("rebalance", "txn_month")
     .write.mode("overwrite").partitionBy("txn_month").parquet(f"{root}/curated_transactions"))
    bad.write.mode("overwrite").parquet(f"{root}/quarantined_transactions")
    return spark.read.parquet(f"{root}/curated_transactions").select(*CURATED_COLUMNS)


def load_source_tables_job(spark: SparkSession, base: str) -> DataFrame:
    """Check each source against its declared schema and store it as a catalog table.

    Fails naming every missing or mistyped column. Returns row and column counts of the stored
    tables.
    """
    parts = []
    for name in SOURCE_SCHEMAS:
        df = check_schema(read_source(spark, base, name), name)
        stored = publish(df, name, area(spark, "tables", "sources", source_tag(spark, base), name))
        parts.append(stored.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count",
            F.lit(len(stored.columns)).cast("int").alias("column_count")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


CUSTOMER_TRANSACTIONS_SQL = f"""
SELECT transaction_id, customer_id, {dparse('txn_timestamp')} AS txn_time, amount, merchant_category,
       channel, branch_id, is_international
FROM customer_transactions
WHERE amount IS NOT NULL AND {dparse('txn_timestamp')} IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY transaction_id) = 1
"""

LOAD_SOURCE_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count, {len(schema.fields)} AS column_count FROM {name}"
    for name, schema in SOURCE_SCHEMAS.items())
