"""What the saved default model says about the loan book: expected losses and approval cut-offs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from finlytics.functions.money import exact_sum, round_half_up, sum_half_up
from finlytics.operators.ranking import with_global_rank
from finlytics.plans.models import scored_loans

RISK_GROUPS = 10


def expected_loss(scored: DataFrame) -> DataFrame:
    """Expected against real default amounts per purpose, without any recovery.

    Losses are summed to a millionth, so the order of rows does not change a cent.
    """
    known = F.col("default_probability").isNotNull()
    expected = F.col("default_probability") * F.col("loan_amount")
    defaulted = F.when(known & (F.col("loan_status") == 1), F.col("loan_amount"))
    return scored.groupBy("purpose").agg(
        F.count("*").alias("loans"), sum_half_up("loan_amount").alias("exposure"),
        F.count("default_probability").alias("scored_loans"),
        F.coalesce(round_half_up(exact_sum(expected, 6)), F.lit(0.0)).alias("expected_loss"),
        F.coalesce(sum_half_up(defaulted), F.lit(0.0)).alias("defaulted_amount"))


def approval_cutoffs(scored: DataFrame, groups: int = RISK_GROUPS) -> DataFrame:
    """Loans in ``groups`` of equal size from safest to riskiest, and what each cut-off would do.

    The last three columns suppose that a group and all safer ones are approved.
    """
    ranked = with_global_rank(
        scored.where("default_probability is not null").select("loan_id", "default_probability", "loan_status"),
        ["default_probability", "loan_id"], "place", "rows")
    # The first (rows mod groups) groups hold one loan more than the others.
    size, more, place = F.floor(F.col("rows") / groups), F.col("rows") % groups, F.col("place")
    large = more * (size + 1)
    group = F.when(place < large, F.floor(place / (size + 1))).otherwise(more + F.floor((place - large) / size))
    per = ranked.groupBy((group + 1).cast("int").alias("risk_group")).agg(
        F.count("*").alias("loans"), F.max("default_probability").alias("cutoff"),
        F.count(F.when(F.col("loan_status") == 1, 1)).alias("bad"), F.count(F.when(F.col("loan_status") == 0, 1)).alias("good"))
    # One row per group from here on.
    approved = Window.orderBy("risk_group")
    declined = approved.rowsBetween(1, Window.unboundedFollowing)
    return per.select(
        "risk_group", "loans", "cutoff", (F.col("bad") / F.col("loans") * 100).alias("default_pct"),
        (F.sum("bad").over(approved) / F.sum("loans").over(approved) * 100).alias("approved_default_pct"),
        F.coalesce(F.sum("bad").over(declined), F.lit(0)).alias("declined_defaults"),
        F.coalesce(F.sum("good").over(declined), F.lit(0)).alias("declined_repaid"))


def expected_loss_job(spark: SparkSession, base: str) -> DataFrame:
    return expected_loss(scored_loans(spark, base))


def approval_cutoffs_job(spark: SparkSession, base: str) -> DataFrame:
    return approval_cutoffs(scored_loans(spark, base))
