"""Fraud incidents of a card, and merchants at which suspicious payments take place."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from finlytics.functions.geo import haversine_km
from finlytics.functions.money import exact_sum, round_half_up
from finlytics.functions.timecols import utc_hour_start
from finlytics.operators.ranking import dedupe_on_key
from finlytics.operators.sequence import with_prefix_totals, with_previous
from finlytics.sources.tables import read_source
from finlytics.streaming.monitor import FRAUD_MONITOR_SQL, fraud_monitor
from finlytics.streaming.payments import BURST_PAYMENTS, GEO_INCONSISTENT_SQL, GEO_MIN_KM, GEO_MIN_KMH
from finlytics.workspace import stored

GAP_HOURS = 24


def fraud_incidents(payments: DataFrame, alerts: DataFrame, gap_hours: int = GAP_HOURS) -> DataFrame:
    """Confirmed fraud per card, cut into incidents where nothing happens for over ``gap_hours``.

    ``avoidable_losses`` is what arrived after the incident's first alert, and would not have been
    lost had the card been blocked then. A card's history is split by day, so one card with very
    many payments is still shared out over tasks.
    """
    fraud = dedupe_on_key(payments.where("is_fraud = 1 and transaction_time is not null"), "payment_id").select(
        "payment_id", "card_id", "transaction_amount", "received_at", F.unix_micros("transaction_time").alias("t"))
    alerted = alerts.select("payment_id", F.lit(1).alias("alerted"))
    fraud = stored(fraud.join(alerted, "payment_id", "left"), "fraud-payments")
    order, seconds = ["t", "payment_id"], F.floor(F.col("t") / 1_000_000)
    begins = F.col("prev_t").isNull() | (F.col("t") - F.col("prev_t") > gap_hours * 3_600_000_000)
    linked = stored(with_previous(fraud, ["card_id"], order, ["t"], seconds).withColumn("begins", begins.cast("int")),
                    "fraud-gaps")
    numbered = with_prefix_totals(linked, ["card_id"], order, {"earlier": F.col("begins")}, seconds).withColumn(
        "incident", F.coalesce("earlier", F.lit(0)) + F.col("begins"))
    numbered = stored(numbered.select("card_id", "incident", "payment_id", "t", "transaction_amount", "received_at", "alerted"),
                      "fraud-incidents")
    arrival = F.struct("received_at", "payment_id")
    first_alert = numbered.where("alerted = 1").groupBy("card_id", "incident").agg(F.min(arrival).alias("first_alert"))
    after = F.when(arrival > F.col("first_alert"), F.col("transaction_amount"))
    per = numbered.join(first_alert, ["card_id", "incident"], "left").groupBy("card_id", "incident").agg(
        F.timestamp_micros(F.min("t")).alias("incident_start"), F.count("*").alias("fraud_payments"),
        exact_sum("transaction_amount").alias("losses"), F.count("alerted").alias("alerts"),
        exact_sum(after).alias("avoidable_losses"))
    return per.drop("incident").withColumns({
        c: F.coalesce(round_half_up(c), F.lit(0.0)) for c in ("losses", "avoidable_losses")})


def alert_merchants(payments: DataFrame, merchants: DataFrame) -> DataFrame:
    """Payments per merchant that belong to a burst or to an impossible journey of their card.

    A burst is ``BURST_PAYMENTS`` or more payments of a card within one clock hour. A journey leads
    impossibly fast from the card's previous position. Both count the card's payments anywhere.
    """
    paid = stored(dedupe_on_key(payments, "payment_id").select(
        "payment_id", "card_id", "latitude", "longitude", F.unix_micros("transaction_time").alias("t"),
        utc_hour_start(F.col("transaction_time")).alias("hour")), "unique-payments")
    placed = with_previous(paid.dropna(subset=["t", "latitude", "longitude"]), ["card_id"], ["t", "payment_id"],
                           ["t", "latitude", "longitude"], F.floor(F.col("t") / 1_000_000))
    distance = haversine_km(F.col("prev_latitude"), F.col("prev_longitude"), F.col("latitude"), F.col("longitude"))
    hours = (F.col("t") - F.col("prev_t")) / 3.6e9
    journeys = placed.where((distance > GEO_MIN_KM) & ((hours <= 0) | (distance / hours > GEO_MIN_KMH))).select(
        "payment_id", F.lit(True).alias("journey"))
    within = F.count("t").over(Window.partitionBy("card_id", "hour"))
    flagged = (paid.where("t is not null").select("payment_id", (within >= BURST_PAYMENTS).alias("burst")).where("burst")
               .join(journeys, "payment_id", "full"))
    known = merchants.select("payment_id", "merchant_id")
    joined = paid.select("payment_id").join(known, "payment_id", "left").join(flagged, "payment_id", "left")
    either = F.col("journey").isNotNull() | F.col("burst").isNotNull()
    return joined.groupBy("merchant_id").agg(
        F.count("*").alias("payments"), F.count("journey").alias("journey_payments"), F.count("burst").alias("burst_payments"),
        (F.count(F.when(either, 1)) / F.count("*") * 100).alias("alert_pct"))


def fraud_incidents_job(spark: SparkSession, base: str) -> DataFrame:
    return fraud_incidents(read_source(spark, base, "card_payments"), fraud_monitor(spark, base))


def alert_merchants_job(spark: SparkSession, base: str) -> DataFrame:
    return alert_merchants(read_source(spark, base, "card_payments"), read_source(spark, base, "payment_merchants"))


# --- The same results as DuckDB statements ---------------------------------------------------

_UNIQUE = "(SELECT * FROM card_payments QUALIFY row_number() OVER (PARTITION BY payment_id) = 1)"
FRAUD_INCIDENTS_SQL = f"""
WITH a AS ({FRAUD_MONITOR_SQL}),
f AS (SELECT *, payment_id IN (SELECT payment_id FROM a) AS alerted,
             coalesce(transaction_time - lag(transaction_time) OVER w > INTERVAL 24 HOUR, true) AS begins
      FROM {_UNIQUE} WHERE is_fraud = 1 AND transaction_time IS NOT NULL
      WINDOW w AS (PARTITION BY card_id ORDER BY transaction_time, payment_id)),
n AS (SELECT *, sum(begins::INTEGER) OVER (PARTITION BY card_id ORDER BY transaction_time, payment_id) AS incident FROM f),
s AS (SELECT *, coalesce(max(alerted::INTEGER) OVER (PARTITION BY card_id, incident ORDER BY received_at, payment_id
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS blocked FROM n)
SELECT card_id, min(transaction_time) AS incident_start, count(*) AS fraud_payments,
       coalesce(sum(transaction_amount::DECIMAL(18,2))::DOUBLE, 0) AS losses, count(*) FILTER (WHERE alerted) AS alerts,
       coalesce(sum(transaction_amount::DECIMAL(18,2)) FILTER (WHERE blocked = 1)::DOUBLE, 0) AS avoidable_losses
FROM s GROUP BY card_id, incident
"""
ALERT_MERCHANTS_SQL = f"""
WITH j AS ({GEO_INCONSISTENT_SQL}),
p AS (SELECT payment_id, merchant_id, payment_id IN (SELECT payment_id FROM j) AS journey,
             transaction_time IS NOT NULL
             AND count(*) OVER (PARTITION BY card_id, date_trunc('hour', transaction_time AT TIME ZONE 'UTC')) >= 3 AS burst
      FROM {_UNIQUE} LEFT JOIN payment_merchants USING (payment_id))
SELECT merchant_id, count(*) AS payments, count(*) FILTER (WHERE journey) AS journey_payments,
       count(*) FILTER (WHERE burst) AS burst_payments, count(*) FILTER (WHERE journey OR burst) / count(*) * 100 AS alert_pct
FROM p GROUP BY 1
"""
