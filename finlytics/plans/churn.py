"""Which customers will fall silent for the next three months."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finlytics.functions.timecols import parse_day_first, utc_date
from finlytics.operators.ml import fit_logistic, positive_probability
from finlytics.plans.retention import month_number
from finlytics.sources.tables import read_source
from finlytics.workspace import stored

AHEAD = 3
FEATURES = ["months_silent", "months_known", "active_share", "log_days_3", "log_days_12"]


def _past(months: DataFrame, now: int) -> DataFrame:
    """What is known of each customer from the months before ``now``, and whether they then fall silent."""
    def days(span: int):
        return F.log1p(F.coalesce(F.sum(F.when(before & (F.col("month") >= now - span), F.col("days"))), F.lit(0)))

    month, before = F.col("month"), F.col("month") < now
    first = F.min(F.when(before, month))
    last = F.max(F.when(before, month))
    return months.groupBy("customer_id").agg(
        (now - last).cast("double").alias("months_silent"), F.log1p(now - first).alias("months_known"),
        (F.count(F.when(before, 1)) / (now - first)).alias("active_share"), days(3).alias("log_days_3"), days(12).alias("log_days_12"),
        F.when(F.max(month.between(now, now + AHEAD - 1)), 0).otherwise(1).alias("went_silent"),
    ).where("months_silent is not null")


def _predicted(months: DataFrame, now: int, name: str) -> DataFrame:
    """The probability of silence in the ``AHEAD`` months from ``now``, learnt one such span earlier."""
    train, customers = _past(months, now - AHEAD), _past(months, now)
    if train.isEmpty():
        # Nobody has been seen for long enough to learn from.
        return customers.select("customer_id", "went_silent", F.lit(0.5).alias(name))
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    model = fit_logistic(train, [assembler], "went_silent", max_iter=50, penalty=0.001)
    return model.transform(customers).select("customer_id", "went_silent", positive_probability().alias(name))


def customer_churn(txns: DataFrame) -> DataFrame:
    """Probability that a customer makes no transaction in the three months after the latest one.

    The method is tested on the last three months: ``test_probability`` comes from earlier
    transactions only. Transactions shrink to active days per customer and month first, so
    repeated rows change nothing and busy customers cost no more than others.
    """
    date = utc_date(parse_day_first(F.col("txn_timestamp")))
    days = txns.select("customer_id", date.alias("date")).where("date is not null").distinct()
    months = stored(days.groupBy("customer_id", month_number(F.col("date")).alias("month")).agg(F.count("*").alias("days")),
                    "customer-months")
    latest = months.agg(F.max("month")).first()[0] or 0
    coming = _predicted(months, latest + 1, "churn_probability").drop("went_silent")
    tested = _predicted(months, latest + 1 - AHEAD, "test_probability")
    return coming.join(tested, "customer_id", "left").select(
        "customer_id", "churn_probability", "went_silent", "test_probability")


def customer_churn_job(spark: SparkSession, base: str) -> DataFrame:
    return customer_churn(read_source(spark, base, "customer_transactions"))
