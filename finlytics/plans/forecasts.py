"""Forecast of each branch's monthly revenue, checked on the last known quarter."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finlytics.functions.money import exact_sum
from finlytics.plans.retention import month_number, month_text
from finlytics.sources.tables import read_source
from finlytics.workspace import stored

MONTH_PATTERN = r"^[0-9]{4}-(0[1-9]|1[0-2])\z"
HORIZON = 3


def revenue_forecast(lines: DataFrame, directory: DataFrame, months: int = 12) -> DataFrame:
    """Revenue of every directory branch for the last known quarter and the one after it.

    The forecast is the branch's mean over the last ``months`` months before the quarter in
    question, so it covers a whole year's season and single large months weigh little. The last
    known quarter is forecast without its own months, which shows how good the method is.
    """
    number = month_number(F.to_date(F.concat("Month", F.lit("-01"))))
    valid = lines.where(F.col("Month").rlike(MONTH_PATTERN))
    reported = valid.groupBy(F.trim("Branch_Name").alias("Branch_Name"), number.alias("known")).agg(
        exact_sum("Revenue").alias("revenue"))
    branches = directory.select("branch_id", "Branch_Name")
    # One row for each branch and month from here on.
    monthly = stored(reported.join(branches, "Branch_Name").select("branch_id", "known", "revenue"), "branch-months")
    known = monthly.agg(F.min("known").alias("first"), F.max("known").alias("last"))
    wanted = F.sequence(F.col("last") - HORIZON + 1, F.col("last") + HORIZON)
    grid = (branches.select("branch_id").crossJoin(F.broadcast(known))
            .select("branch_id", "first", "last", F.explode(wanted).alias("month"))
            .withColumn("until", F.when(F.col("month") <= F.col("last"), F.col("last") - HORIZON).otherwise(F.col("last"))))
    length = F.least(F.lit(months), F.col("until") - F.col("first") + 1)
    used = F.col("known").between(F.col("until") - months + 1, F.col("until"))

    def total(which):
        return F.coalesce(F.sum(F.when(which, F.col("revenue"))).cast("double"), F.lit(0.0))

    sums = grid.join(monthly, "branch_id", "left").groupBy("branch_id", "month", "last", length.alias("length")).agg(
        total(F.col("known") == F.col("month")).alias("actual"), total(used).alias("past"))
    return sums.select(
        "branch_id", month_text(F.col("month")).alias("month"),
        F.when(F.col("month") <= F.col("last"), F.col("actual")).alias("actual_revenue"),
        F.when(F.col("length") > 0, F.col("past") / F.col("length")).otherwise(0.0).alias("forecast_revenue"),
    ).orderBy("branch_id", "month")


def revenue_forecast_job(spark: SparkSession, base: str) -> DataFrame:
    return revenue_forecast(read_source(spark, base, "branch_performance"), read_source(spark, base, "branch_directory"))
