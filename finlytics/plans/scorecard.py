"""Monthly scorecard of the whole business, from the source tables of the catalog."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finlytics.functions.money import sum_half_up
from finlytics.functions.timecols import parse_day_first, utc_month_text
from finlytics.operators.ranking import dedupe_on_key
from finlytics.plans.sqltext import dparse, dsum
from finlytics.plans.transactions import DIGITAL_CHANNELS
from finlytics.sources.catalog import publish, register_sources
from finlytics.sources.tables import read_source
from finlytics.workspace import area

SCORECARD_TABLE = "monthly_scorecard"
SOURCES = ("customer_transactions", "card_payments", "insurance_claims", "branch_performance")
COUNTS = ("active_customers", "fraud_payments", "claims")
SUMS = ("spend", "digital_spend", "fraud_losses", "claimed", "branch_revenue", "branch_profit")
COLUMNS = ("active_customers", "spend", "digital_spend", "fraud_payments", "fraud_losses", "claims", "claimed",
           "branch_revenue", "branch_profit")
MONTH = r"^[0-9]{4}-(0[1-9]|1[0-2])\z"


def monthly_scorecard(txns: DataFrame, payments: DataFrame, claims: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per month found in any of the tables. Each is summed up by month before they meet."""
    digital = F.lower(F.trim("channel")).isin(*DIGITAL_CHANNELS)
    spend = (dedupe_on_key(txns.withColumn("month", utc_month_text(parse_day_first(F.col("txn_timestamp"))))
                           .select("transaction_id", "customer_id", "month", "amount", digital.alias("digital")), "transaction_id")
             .groupBy("month").agg(F.count_distinct("customer_id").alias("active_customers"), sum_half_up("amount").alias("spend"),
                                   sum_half_up(F.when(F.col("digital"), F.col("amount"))).alias("digital_spend")))
    fraud = F.col("is_fraud") == 1
    cards = (dedupe_on_key(payments.select("payment_id", utc_month_text(F.col("transaction_time")).alias("month"), "is_fraud",
                                           "transaction_amount"), "payment_id")
             .groupBy("month").agg(F.count(F.when(fraud, 1)).alias("fraud_payments"),
                                   sum_half_up(F.when(fraud, F.col("transaction_amount"))).alias("fraud_losses")))
    claimed = claims.groupBy(F.date_format("Claim_Date", "yyyy-MM").alias("month")).agg(
        F.count("*").alias("claims"), sum_half_up("Claim_Amount").alias("claimed"))
    branches = lines.where(F.col("Month").rlike(MONTH)).groupBy(F.col("Month").alias("month")).agg(
        sum_half_up("Revenue").alias("branch_revenue"), sum_half_up("Profit").alias("branch_profit"))
    parts = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [spend, cards, claimed, branches])
    values = {c: F.coalesce(F.max(c), F.lit(0)) for c in COUNTS} | {c: F.max(c) for c in SUMS}
    return parts.where("month is not null").groupBy("month").agg(*[values[c].alias(c) for c in COLUMNS])


def monthly_scorecard_job(spark: SparkSession, base: str, table: str = SCORECARD_TABLE) -> DataFrame:
    """Take the sources by their names in the catalog and store the scorecard as ``table``.

    Sources that lie in a folder are entered into the catalog first, where they are. A rerun
    replaces the stored scorecard.
    """
    database = register_sources(spark, base, SOURCES)
    return publish(monthly_scorecard(*[read_source(spark, database, name) for name in SOURCES]), table,
                   area(spark, "tables", table))


# The same result as a DuckDB statement.
MONTHLY_SCORECARD_SQL = f"""
WITH t AS (SELECT strftime({dparse('txn_timestamp')}, '%Y-%m') AS month, count(DISTINCT customer_id) AS active_customers,
                  {dsum('amount')} AS spend,
                  {dsum("CASE WHEN lower(trim(channel)) IN ('mobile', 'online', 'wallet') THEN amount END")} AS digital_spend
           FROM (SELECT * FROM customer_transactions QUALIFY row_number() OVER (PARTITION BY transaction_id) = 1) GROUP BY 1),
p AS (SELECT strftime(transaction_time AT TIME ZONE 'UTC', '%Y-%m') AS month, count(*) FILTER (WHERE is_fraud = 1) AS fraud_payments,
             {dsum('CASE WHEN is_fraud = 1 THEN transaction_amount END')} AS fraud_losses
      FROM (SELECT * FROM card_payments QUALIFY row_number() OVER (PARTITION BY payment_id) = 1) GROUP BY 1),
c AS (SELECT strftime(Claim_Date, '%Y-%m') AS month, count(*) AS claims, {dsum('Claim_Amount')} AS claimed
      FROM insurance_claims GROUP BY 1),
b AS (SELECT Month AS month, {dsum('Revenue')} AS branch_revenue, {dsum('Profit')} AS branch_profit
      FROM branch_performance WHERE regexp_full_match(Month, '[0-9]{{4}}-(0[1-9]|1[0-2])') GROUP BY 1),
m AS (SELECT month FROM t UNION SELECT month FROM p UNION SELECT month FROM c UNION SELECT month FROM b)
SELECT month, coalesce(active_customers, 0) AS active_customers, spend, digital_spend,
       coalesce(fraud_payments, 0) AS fraud_payments, fraud_losses, coalesce(claims, 0) AS claims, claimed,
       branch_revenue, branch_profit
FROM m LEFT JOIN t USING (month) LEFT JOIN p USING (month) LEFT JOIN c USING (month) LEFT JOIN b USING (month)
WHERE month IS NOT NULL
"""
