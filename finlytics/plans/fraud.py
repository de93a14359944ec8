"""Card-fraud reports over the payment switch feed ``card_payments``.

Redelivered payments repeat a row exactly (same ``payment_id``). Reports over "all rows" keep
them; reports that count payments remove them. Hours are UTC clock hours of the event time.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from finlytics.functions.money import exact_sum, mean_half_up, round_half_up, sum_half_up
from finlytics.functions.rules import first_match
from finlytics.functions.timecols import utc_hour, utc_hour_start
from finlytics.operators.profile import null_counts
from finlytics.operators.ranking import dedupe_on_key
from finlytics.plans.sqltext import dmean, dsum
from finlytics.sources.catalog import publish
from finlytics.sources.tables import read_source
from finlytics.workspace import area

TABLE = "card_payments"
SUMMARY_TABLE = "fraud_summary"
LOG = logging.getLogger(__name__)

# Rule score: amount above 2000 at an Online merchant -> 0.9; above 1000 at a Retail merchant
# -> 0.7; above 500 -> 0.5; otherwise 0.1. Merchant comparison is exact and case-sensitive.
RISK_RULES = ((2000, "Online", 0.9), (1000, "Retail", 0.7), (500, None, 0.5))
RISK_DEFAULT = 0.1
ALERT_SCORE = 0.7


def risk_score_expr(amount: str = "transaction_amount", merchant: str = "merchant_type") -> Column:
    rules = []
    for threshold, wanted, score in RISK_RULES:
        cond = F.col(amount) > F.lit(threshold)
        if wanted is not None:
            cond = cond & (F.col(merchant) == F.lit(wanted))
        rules.append((cond, F.lit(score)))
    return first_match(rules, F.lit(RISK_DEFAULT))


def unique_payments(payments: DataFrame) -> DataFrame:
    return dedupe_on_key(payments, "payment_id")


def class_distribution(payments: DataFrame) -> DataFrame:
    """Rows and percentage of all rows per fraud label (exact decimal percentage)."""
    counts = payments.groupBy(F.col("is_fraud").alias("Class")).agg(
        F.count(F.lit(1)).alias("Transaction_Count"))
    total = counts.agg(F.sum("Transaction_Count").alias("_total")).withColumn("_k", F.lit(0))
    joined = counts.withColumn("_k", F.lit(0)).join(F.broadcast(total), "_k")
    pct = F.try_divide(F.col("Transaction_Count").cast(DecimalType(20, 0)) * F.lit(100),
                       F.col("_total").cast(DecimalType(20, 0)))
    return (joined.select("Class", "Transaction_Count", round_half_up(pct).alias("Percentage"))
            .orderBy(F.asc_nulls_first("Class")))


def amount_stats(payments: DataFrame) -> DataFrame:
    a = F.col("transaction_amount")
    return (payments.groupBy(F.col("is_fraud").alias("Class")).agg(
        mean_half_up(a).alias("Avg_Amount"), round_half_up(F.max(a)).alias("Max_Amount"),
        round_half_up(F.min(a)).alias("Min_Amount"),
        round_half_up(F.stddev_samp(a)).alias("Std_Amount"))
        .orderBy(F.asc_nulls_first("Class")))


def hourly_counts(payments: DataFrame) -> DataFrame:
    label = F.col("is_fraud")
    return (payments.groupBy(utc_hour(F.col("transaction_time")).alias("Hour")).agg(
        F.sum((label == 1).cast("long")).alias("Fraud_Count"),
        F.sum((label == 0).cast("long")).alias("Non_Fraud_Count"))
        .orderBy(F.asc_nulls_first("Hour")))


def label_mean(payments: DataFrame) -> DataFrame:
    return payments.groupBy("is_fraud").agg(
        round_half_up(F.avg("is_fraud"), 4).alias("Avg_Is_Fraud")).select("Avg_Is_Fraud", "is_fraud")


def summary(payments: DataFrame) -> DataFrame:
    a = F.col("transaction_amount")
    return payments.groupBy(F.col("is_fraud").alias("Fraud_Flag")).agg(
        F.count(F.lit(1)).alias("Transaction_Count"), mean_half_up(a).alias("Avg_Amount"),
        sum_half_up(a).alias("Total_Amount"), round_half_up(F.stddev_samp(a)).alias("Std_Amount"))


def risk_score(payments: DataFrame) -> DataFrame:
    return payments.select("payment_id", "transaction_amount", "merchant_type",
                           risk_score_expr().alias("Fraud_Risk_Score"), "is_fraud")


def rule_confusion(payments: DataFrame) -> DataFrame:
    uniq = unique_payments(payments)
    return uniq.groupBy(risk_score_expr().alias("Fraud_Risk_Score"), "is_fraud").agg(
        F.count(F.lit(1)).alias("payments"), sum_half_up("transaction_amount").alias("amount_total"))


def rate_by_merchant_type(payments: DataFrame) -> DataFrame:
    labelled = unique_payments(payments).filter(F.col("is_fraud").isNotNull())
    fraud = F.col("is_fraud") == 1
    agg = labelled.groupBy("merchant_type").agg(
        F.count(F.lit(1)).alias("payments"), F.count(F.when(fraud, 1)).alias("fraud_payments"),
        exact_sum(F.when(fraud, F.col("transaction_amount"))).alias("_loss"))
    return agg.select("merchant_type", "payments", "fraud_payments",
                      (F.col("fraud_payments") / F.col("payments")).alias("fraud_rate"),
                      F.coalesce(round_half_up("_loss"), F.lit(0.0)).alias("fraud_amount"))


def hourly_label_report(payments: DataFrame) -> DataFrame:
    uniq = unique_payments(payments).filter(F.col("transaction_time").isNotNull())
    agg = uniq.groupBy(utc_hour_start(F.col("transaction_time")).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("payments"),
        F.count(F.when(F.col("is_fraud") == 1, 1)).alias("fraud_payments"),
        F.count(F.when(F.col("is_fraud").isNull(), 1)).alias("unlabelled"))
    labelled = F.col("payments") - F.col("unlabelled")
    return agg.withColumn("fraud_share", F.try_divide(F.col("fraud_payments").cast("double"),
                                                      labelled.cast("double")))


# --- jobs over a source folder --------------------------------------------------------------

def _payments(spark: SparkSession, base: str) -> DataFrame:
    return read_source(spark, base, TABLE)


def class_distribution_job(spark, base):
    return class_distribution(_payments(spark, base))


def amount_stats_job(spark, base):
    return amount_stats(_payments(spark, base))


def hourly_counts_job(spark, base):
    return hourly_counts(_payments(spark, base))


def label_mean_job(spark, base):
    return label_mean(_payments(spark, base))


def risk_score_job(spark, base):
    return risk_score(_payments(spark, base))


def rule_confusion_job(spark, base):
    return rule_confusion(_payments(spark, base))


def rate_by_merchant_type_job(spark, base):
    return rate_by_merchant_type(_payments(spark, base))


def hourly_label_report_job(spark, base):
    return hourly_label_report(_payments(spark, base))


def batch_report_job(spark: SparkSession, base: str, table: str = SUMMARY_TABLE,
                     path: str | None = None) -> DataFrame:
    """Fraud summary per label stored as ``table``, replacing any earlier copy.

    Registers the payments as SQL view ``card_payments``, logs NULL counts per column, computes
    the summary with SQL, writes it once in overwrite mode and returns the stored rows.
    """
    _payments(spark, base).createOrReplaceTempView(TABLE)
    report = null_counts(spark.table(TABLE), TABLE).collect()
    LOG.info("card_payments null counts: %s", {r["column_name"]: r["null_count"] for r in report})
    stored = summary(spark.sql(f"SELECT * FROM {TABLE}"))
    try:
        return publish(stored, table, path or area(spark, "tables", table))
    finally:
        spark.catalog.dropTempView(TABLE)


# --- DuckDB statements of the same results --------------------------------------------------

_HOUR = "hour(transaction_time AT TIME ZONE 'UTC')::INTEGER"
_UNIQUE = "(SELECT * FROM card_payments QUALIFY row_number() OVER (PARTITION BY payment_id) = 1)"
_SCORE = """CASE WHEN transaction_amount > 2000 AND merchant_type = 'Online' THEN 0.9
            WHEN transaction_amount > 1000 AND merchant_type = 'Retail' THEN 0.7
            WHEN transaction_amount > 500 THEN 0.5 ELSE 0.1 END::DOUBLE"""

CLASS_DISTRIBUTION_SQL = """
SELECT is_fraud AS Class, count(*) AS Transaction_Count,
       round(count(*)::DECIMAL(20,0) * 100 / (SELECT count(*) FROM card_payments), 2)::DOUBLE AS Percentage
FROM card_payments GROUP BY 1 ORDER BY 1 NULLS FIRST
"""
AMOUNT_STATS_SQL = f"""
SELECT is_fraud AS Class, {dmean('transaction_amount')} AS Avg_Amount,
       round(max(transaction_amount), 2) AS Max_Amount, round(min(transaction_amount), 2) AS Min_Amount,
       round(stddev_samp(transaction_amount), 2) AS Std_Amount
FROM card_payments GROUP BY 1 ORDER BY 1 NULLS FIRST
"""
HOURLY_COUNTS_SQL = f"""
SELECT {_HOUR} AS Hour, sum((is_fraud = 1)::BIGINT) AS Fraud_Count, sum((is_fraud = 0)::BIGINT) AS Non_Fraud_Count
FROM card_payments GROUP BY 1 ORDER BY 1 NULLS FIRST
"""
LABEL_MEAN_SQL = "SELECT round(avg(is_fraud), 4) AS Avg_Is_Fraud, is_fraud FROM card_payments GROUP BY is_fraud"
SUMMARY_SQL = f"""
SELECT is_fraud AS Fraud_Flag, count(*) AS Transaction_Count, {dmean('transaction_amount')} AS Avg_Amount,
       {dsum('transaction_amount')} AS Total_Amount, round(stddev_samp(transaction_amount), 2) AS Std_Amount
FROM card_payments GROUP BY 1
"""
RISK_SCORE_SQL = f"""
SELECT payment_id, transaction_amount, merchant_type, {_SCORE} AS Fraud_Risk_Score, is_fraud FROM card_payments
"""
RULE_CONFUSION_SQL = f"""
SELECT {_SCORE} AS Fraud_Risk_Score, is_fraud, count(*) AS payments, {dsum('transaction_amount')} AS amount_total
FROM {_UNIQUE} GROUP BY 1, 2
"""
RATE_BY_MERCHANT_TYPE_SQL = """
SELECT merchant_type, count(*) AS payments, count(*) FILTER (WHERE is_fraud = 1) AS fraud_payments,
       (count(*) FILTER (WHERE is_fraud = 1))::DOUBLE / count(*) AS fraud_rate,
       coalesce(round(sum(transaction_amount::DECIMAL(18,2)) FILTER (WHERE is_fraud = 1), 2)::DOUBLE, 0) AS fraud_amount
FROM (SELECT * FROM card_payments QUALIFY row_number() OVER (PARTITION BY payment_id) = 1)
WHERE is_fraud IS NOT NULL GROUP BY 1
"""
HOURLY_LABEL_REPORT_SQL = f"""
SELECT date_trunc('hour', transaction_time AT TIME ZONE 'UTC') AS hour_start, count(*) AS payments,
       count(*) FILTER (WHERE is_fraud = 1) AS fraud_payments,
       count(*) FILTER (WHERE is_fraud IS NULL) AS unlabelled,
       (count(*) FILTER (WHERE is_fraud = 1))::DOUBLE / NULLIF(count(*) - count(*) FILTER (WHERE is_fraud IS NULL), 0) AS fraud_share
FROM {_UNIQUE} WHERE transaction_time IS NOT NULL GROUP BY 1
"""
