"""Edge cases of the column helpers and small operators, on rows built here."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from finlytics.functions.money import mean_half_up, sum_half_up
from finlytics.functions.rules import band, canonical_label
from finlytics.functions.geo import haversine_km
from finlytics.functions.timecols import parse_day_first, utc_hour
from finlytics.operators.profile import null_counts
from finlytics.plans import branches, claims, fraud, loans, transactions


def test_parse_day_first_is_strict(spark):
    texts = ["01-02-2024 09:05", "31-02-2024 10:00", "1-2-2024 9:05", "01-02-2024 09:05:30",
             "2024-02-01 09:05", "n/a", "", None, "29-02-2024 23:59", "01-02-2024 24:00",
             " 01-02-2024 09:05", "01-02-2024  09:05", "01-02-2024 09:05\n"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_day_first(F.col("t"))).collect()]
    assert got[0] == dt.datetime(2024, 2, 1, 9, 5)
    assert got[8] == dt.datetime(2024, 2, 29, 23, 59)
    assert all(v is None for i, v in enumerate(got) if i not in (0, 8))


def test_hour_and_weekday_do_not_depend_on_session_zone(spark):
    df = spark.createDataFrame([("07-01-2024 23:30",)], "t string").select(
        parse_day_first(F.col("t")).alias("ts"))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = df.select(utc_hour(F.col("ts")).alias("h")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row.h == 23


def test_money_rounds_half_away_from_zero(spark):
    # 1.005 is stored as 1.00499999... as a double; the exact decimal sum rounds it up.
    df = spark.createDataFrame([("a", 1.005), ("b", -1.005), ("c", 0.1), ("c", 0.2), ("d", None)],
                               "k string, x double")
    got = {r.k: (r.s, r.m) for r in df.groupBy("k").agg(
        sum_half_up("x", scale=3).alias("s"), mean_half_up("x", scale=3).alias("m")).collect()}
    assert got["a"] == (1.01, 1.01)
    assert got["b"] == (-1.01, -1.01)
    assert got["c"] == (0.3, 0.15)
    assert got["d"] == (None, None)


@pytest.mark.parametrize("value,expected", [(9999.99, "Low"), (10000.0, "Medium"), (29999.99, "Medium"),
                                            (30000.0, "High"), (None, "High")])
def test_loan_amount_band(spark, value, expected):
    df = spark.createDataFrame([(value,)], "x double")
    assert df.select(band(F.col("x"), loans.AMOUNT_EDGES, loans.AMOUNT_LABELS)).first()[0] == expected


@pytest.mark.parametrize("age,expected", [(29, "Below 30"), (30, "30-49"), (50, "50-69"),
                                          (70, "70+"), (None, "70+"), (999, "70+")])
def test_age_band(spark, age, expected):
    df = spark.createDataFrame([(age,)], "x int")
    assert df.select(band(F.col("x"), claims.AGE_EDGES, claims.AGE_LABELS)).first()[0] == expected


@pytest.mark.parametrize("amount,merchant,expected", [
    (2000.01, "Online", 0.9), (2000.0, "Online", 0.5), (5000.0, "Retail", 0.7), (1000.0, "Retail", 0.5),
    (5000.0, "online", 0.5), (5000.0, None, 0.5), (500.0, "Travel", 0.1), (None, "Online", 0.1)])
def test_fraud_rule_score(spark, amount, merchant, expected):
    df = spark.createDataFrame([(amount, merchant)], "transaction_amount double, merchant_type string")
    assert df.select(fraud.risk_score_expr()).first()[0] == expected


@pytest.mark.parametrize("amount,status,expected", [
    (150001.0, "Rejected", 0.9), (150000.0, "Rejected", 0.5), (100001.0, "Pending", 0.7),
    (100000.0, "Pending", 0.5), (50000.0, "Approved", 0.2), (None, "Rejected", 0.2),
    (120000.0, "pending", 0.5)])
def test_claim_rule_score(spark, amount, status, expected):
    df = spark.createDataFrame([(amount, status)], "Claim_Amount double, Claim_Status string")
    assert df.select(claims.risk_score_expr()).first()[0] == expected


@pytest.mark.parametrize("pz,sz,expected", [
    (-1.5, -1.0, "Average"), (-1.51, 3.0, "Underperforming"), (3.0, -1.01, "Underperforming"),
    (1.51, 1.01, "Top Performer"), (1.51, 1.0, "Average"), (None, -2.0, "Underperforming"),
    (None, None, "Average")])
def test_branch_status(spark, pz, sz, expected):
    df = spark.createDataFrame([(pz, sz)], "Profit_ZScore double, Satisfaction_ZScore double")
    assert df.select(branches.performance_status()).first()[0] == expected


def test_margin_guards_zero_revenue(spark):
    df = spark.createDataFrame([("a", 200.0, 25.0), ("a", 100.0, -5.0), ("a", 0.0, 5.0), ("a", None, 1.0)],
                               "Branch_Name string, Revenue double, Profit double")
    got = [r.Profit_Margin_Percent for r in branches.profit_margin(df).collect()]
    assert got == [12.5, -5.0, None, None]


def test_null_counts_of_empty_table_are_zero(spark):
    empty = spark.createDataFrame([], "a int, b string")
    rows = {r.column_name: r.null_count for r in null_counts(empty, "t").collect()}
    assert rows == {"a": 0, "b": 0}


def test_hourly_fraud_counts_ignore_odd_labels(spark):
    t = dt.datetime(2024, 1, 1, 10, 15, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(t, 1), (t, 0), (t, 2), (t, None), (None, None)],
                               "transaction_time timestamp, is_fraud int")
    rows = {r.Hour: (r.Fraud_Count, r.Non_Fraud_Count) for r in fraud.hourly_counts(df).collect()}
    assert rows == {10: (1, 1), None: (None, None)}


def test_amount_stats_of_single_row_group(spark):
    df = spark.createDataFrame([(1, 10.0)], "is_fraud int, transaction_amount double")
    row = fraud.amount_stats(df).first()
    assert row.Std_Amount is None and row.Avg_Amount == 10.0


def test_weekday_sunday_is_one(spark):
    df = spark.createDataFrame([("07-01-2024 10:00", 5.0)], "txn_timestamp string, amount double")
    from finlytics.plans.transactions import weekday_spend
    assert weekday_spend(df).first().day_of_week == 1


def test_haversine_quarter_meridian(spark):
    d = spark.range(1).select(haversine_km(*map(F.lit, (0.0, 0.0, 90.0, 0.0)))).first()[0]
    assert d == pytest.approx(math.pi / 2 * 6371.0)


def test_canonical_label_merges_case_and_spaces(spark):
    texts = ["online", " ATM", "Mobile ", "WALLET", "POS", "Pos ", "Kiosk ", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(canonical_label(F.col("t"), ("POS", "Online", "Mobile", "ATM",
                                                                  "Wallet"))).collect()]
    assert got == ["Online", "ATM", "Mobile", "Wallet", "POS", "POS", "Kiosk", "", None]


def test_channel_month_spend_counts_replays_once(spark):
    rows = [(1, 10, "05-01-2024 10:00", 10.005, "online"),
            (1, 10, "05-01-2024 10:00", 10.005, "online"),   # replayed delivery
            (2, 11, "06-01-2024 11:00", 20.0, "Online "),
            (3, 10, "07-01-2024 12:00", 30.0, "ATM"),
            (4, 12, "n/a", 99.0, "ATM"),                      # time does not parse
            (5, 13, "01-02-2024 00:00", None, "POS")]
    txns = spark.createDataFrame(rows, "transaction_id bigint, customer_id bigint, "
                                       "txn_timestamp string, amount double, channel string")
    got = {(r.channel, r.month): r for r in transactions.channel_month_spend(txns).collect()}
    assert set(got) == {("Online", "2024-01"), ("ATM", "2024-01"), ("POS", "2024-02")}
    online = got[("Online", "2024-01")]
    assert (online.txn_count, online.customers, online.total_spend) == (2, 2, 30.01)
    assert online.spend_share_pct == 50.01
    assert got[("ATM", "2024-01")].spend_share_pct == 49.99
    pos = got[("POS", "2024-02")]
    assert (pos.txn_count, pos.total_spend, pos.spend_share_pct) == (1, None, None)


def test_staff_productivity_ratios(spark):
    directory = spark.createDataFrame(
        [("BR0001", "North Hub", "North", "Active", 12), ("BR0002", "South Hub", "South", "Active", 0),
         ("BR0003", "East Hub", "East", "Closed", None)],
        "branch_id string, Branch_Name string, Region string, Branch_Status string, Staff_Count int")
    txns = spark.createDataFrame(
        [(1, 7, "BR0001"), (1, 7, "BR0001"), (2, 8, "BR0001"), (3, 8, "BR0002")],
        "transaction_id bigint, customer_id bigint, branch_id string")
    lines = spark.createDataFrame(
        [("North Hub", 27000.0, 100.0), ("North Hub ", 487.14, -40.0), ("South Hub", 50.0, 5.0)],
        "Branch_Name string, Revenue double, Profit double")
    got = {r.branch_id: r for r in branches.staff_productivity(directory, txns, lines).collect()}
    north = got["BR0001"]
    assert (north.active_customers, north.total_revenue) == (2, 27487.14)
    assert north.revenue_per_staff == 2290.60   # 2290.595 exactly, rounded half up
    assert (north.profit_per_staff, north.customers_per_staff) == (5.0, 0.17)
    assert got["BR0002"].revenue_per_staff is None and got["BR0002"].active_customers == 1
    assert got["BR0003"].total_revenue is None and got["BR0003"].active_customers == 0
