"""Rules that the source feeds must keep, and the rows that break them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from finlytics.functions.timecols import parse_day_first
from finlytics.plans.forecasts import MONTH_PATTERN
from finlytics.plans.sqltext import dparse
from finlytics.sources.tables import read_source, source_path
from finlytics.workspace import area, source_tag


@dataclass(frozen=True)
class Rule:
    """A rule for each row of ``table``.

    ``holds`` is a condition on the row, ``once`` a column that no earlier row may have used, and
    ``known_in`` a table that must hold the value of ``column`` under the same name.
    """

    name: str
    table: str
    holds: Column | None = None
    once: str | None = None
    column: str | None = None
    known_in: str | None = None


def source_rules() -> list[Rule]:
    channels, statuses = ("POS", "Online", "Mobile", "ATM", "Wallet"), ("Approved", "Pending", "Rejected", "Under Review")
    return [
        Rule("transaction_time", "customer_transactions", parse_day_first(F.col("txn_timestamp")).isNotNull()),
        Rule("transaction_channel", "customer_transactions", F.col("channel").isin(*channels)),
        Rule("transaction_branch", "customer_transactions", column="branch_id", known_in="branch_directory"),
        Rule("transaction_once", "customer_transactions", once="transaction_id"),
        Rule("payment_once", "card_payments", once="payment_id"),
        Rule("payment_merchant", "card_payments", column="payment_id", known_in="payment_merchants"),
        Rule("claim_status", "insurance_claims", F.col("Claim_Status").isin(*statuses)),
        Rule("claim_registered", "insurance_claims", column="Claim_ID", known_in="claim_register"),
        Rule("payout_once", "claim_payouts", once="Payout_ID"),
        Rule("payout_claim", "claim_payouts", column="Claim_ID", known_in="insurance_claims"),
        Rule("branch_name", "branch_performance", column="Branch_Name", known_in="branch_directory"),
        Rule("branch_month", "branch_performance", F.col("Month").rlike(MONTH_PATTERN)),
    ]


def failing_rows(spark: SparkSession, base: str, table: str, rules: list[Rule]) -> DataFrame:
    """Each row of a table that breaks rules, once for each of them, as ``rule``, ``source_table`` and ``record``.

    All conditions on single rows are judged in one pass. A missing value breaks a rule.
    """
    rows = read_source(spark, base, table)
    record = F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("record")

    def broken(df: DataFrame, name: str) -> DataFrame:
        return df.select(F.lit(name).alias("rule"), F.lit(table).alias("source_table"), record)

    plain = [rule for rule in rules if rule.holds is not None]
    parts = []
    if plain:
        names = F.array_compact(F.array(*[
            F.when(~F.coalesce(rule.holds, F.lit(False)), F.lit(rule.name)) for rule in plain]))
        parts.append(rows.select(names.alias("names"), record).where(F.size("names") > 0)
                     .select(F.explode("names").alias("rule"), F.lit(table).alias("source_table"), "record"))
    for rule in rules:
        if rule.once:
            number = F.row_number().over(Window.partitionBy(rule.once).orderBy(rule.once))
            copies = rows.withColumn("_copy", number).where((F.col("_copy") > 1) | F.col(rule.once).isNull())
            parts.append(broken(copies.drop("_copy"), rule.name))
        if rule.known_in:
            known = read_source(spark, base, rule.known_in).select(rule.column).distinct()
            parts.append(broken(rows.join(known, rule.column, "left_anti").select(rows.columns), rule.name))
    out = parts[0]
    for part in parts[1:]:
        out = out.union(part)
    return out


def audit_sources(spark: SparkSession, base: str, rules: list[Rule] | None = None) -> DataFrame:
    """Rows checked and rows failed for each rule; every failing row is kept for repair.

    Failing rows go to the folder that ``failures_path`` names, in a folder for each rule, and
    replace those of earlier runs.
    """
    rules = source_rules() if rules is None else rules
    path, tables = failures_path(spark, base), list(dict.fromkeys(rule.table for rule in rules))
    for number, table in enumerate(tables):
        failing_rows(spark, base, table, [rule for rule in rules if rule.table == table]).write.mode(
            "append" if number else "overwrite").partitionBy("rule").parquet(path)
    failed = spark.read.schema("source_table string, record string, rule string").parquet(path).groupBy("rule").agg(
        F.count("*").alias("failed"))
    sizes = None
    for table in tables:
        size = read_source(spark, base, table).agg(F.lit(table).alias("table"), F.count("*").alias("rows_checked"))
        sizes = size if sizes is None else sizes.union(size)
    return (spark.createDataFrame([(rule.name, rule.table) for rule in rules], "rule string, table string")
            .join(sizes, "table").join(failed, "rule", "left")
            .select("rule", "rows_checked", F.coalesce("failed", F.lit(0)).cast("long").alias("rows_failed")))


def failures_path(spark: SparkSession, base: str) -> str:
    return area(spark, "tables", "quality_failures", source_tag(spark, source_path(base, "sources")))


def audit_sources_job(spark: SparkSession, base: str) -> DataFrame:
    return audit_sources(spark, base)


def _count(rule: str, table: str, failed: str) -> str:
    return f"SELECT '{rule}' AS rule, count(*) AS rows_checked, {failed} AS rows_failed FROM {table}"


def _where(condition: str) -> str:
    return f"count(*) FILTER (WHERE NOT coalesce({condition}, false))"


# The same result as a DuckDB statement.
AUDIT_SOURCES_SQL = " UNION ALL ".join([
    _count("transaction_time", "customer_transactions", _where(f"({dparse('txn_timestamp')}) IS NOT NULL")),
    _count("transaction_channel", "customer_transactions", _where("channel IN ('POS', 'Online', 'Mobile', 'ATM', 'Wallet')")),
    _count("transaction_branch", "customer_transactions", _where("branch_id IN (SELECT branch_id FROM branch_directory)")),
    _count("transaction_once", "customer_transactions", "count(*) - count(DISTINCT transaction_id)"),
    _count("payment_once", "card_payments", "count(*) - count(DISTINCT payment_id)"),
    _count("payment_merchant", "card_payments", _where("payment_id IN (SELECT payment_id FROM payment_merchants)")),
    _count("claim_status", "insurance_claims", _where("Claim_Status IN ('Approved', 'Pending', 'Rejected', 'Under Review')")),
    _count("claim_registered", "insurance_claims", _where("Claim_ID IN (SELECT Claim_ID FROM claim_register)")),
    _count("payout_once", "claim_payouts", "count(*) - count(DISTINCT Payout_ID)"),
    _count("payout_claim", "claim_payouts", _where("Claim_ID IN (SELECT Claim_ID FROM insurance_claims)")),
    _count("branch_name", "branch_performance", _where("Branch_Name IN (SELECT Branch_Name FROM branch_directory)")),
    _count("branch_month", "branch_performance", _where("regexp_full_match(Month, '[0-9]{4}-(0[1-9]|1[0-2])')")),
])
