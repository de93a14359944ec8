"""Streaming jobs over the card-payment switch feed.

A redelivered payment is recognised by its payment_id however late it comes, and a first delivery
counts however late it comes. The ids seen stay in streaming state, spread over the shuffle
partitions; a large feed needs the RocksDB state store, which keeps them on disk.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finlytics.functions.geo import haversine_km
from finlytics.functions.timecols import utc_hour, utc_hour_start
from finlytics.operators.ml import positive_probability
from finlytics.plans.fraud import ALERT_SCORE, risk_score_expr
from finlytics.plans.models import fraud_classifier, fraud_features, fraud_model_dir
from finlytics.streaming.common import (
    latest_per_key,
    read_feed,
    read_log,
    run_available,
    stream_area,
    versioned_batch_writer,
)
from finlytics.streaming.history import rocksdb_state, with_card_history
from finlytics.workspace import path_exists

TABLE = "card_payments"
# The clock of a watermark is the newest event value seen. For window ends that is up to an hour
# ahead of the newest payment, so two hours of lateness after the end take three hours of delay.
BURST_DELAY = "10801 seconds"
BURST_PAYMENTS = 3
# Impossible travel: more than 100 km from the previous payment at above 900 km/h.
GEO_MIN_KM, GEO_MIN_KMH = 100.0, 900.0
ALERT_PROBABILITY = 0.5


def unique_feed(spark: SparkSession, base: str) -> DataFrame:
    """The payment feed without redelivered copies (one row per payment_id)."""
    return read_feed(spark, base, TABLE).dropDuplicates(["payment_id"])


def ingest_payments(spark: SparkSession, base: str) -> DataFrame:
    """Append each distinct payment once to a curated Parquet folder; return its content."""
    root = stream_area(spark, base, TABLE, "curated_payments")
    writer = unique_feed(spark, base).writeStream.format("parquet").outputMode("append").option(
        "path", f"{root}/data")
    run_available(writer, f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/data")


def high_value_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Alert once per payment whose rule score is at least 0.7; alerts append to a sink."""
    root = stream_area(spark, base, TABLE, "high_value_alerts")
    alerts = unique_feed(spark, base).select(
        "payment_id", "card_id", "transaction_time", "transaction_amount", "merchant_type",
        risk_score_expr().alias("Fraud_Risk_Score"),
    ).filter(F.col("Fraud_Risk_Score") >= ALERT_SCORE)
    writer = alerts.writeStream.format("parquet").outputMode("append").option("path", f"{root}/data")
    run_available(writer, f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/data")


def fraud_hourly_counts(spark: SparkSession, base: str) -> DataFrame:
    """Running fraud / genuine counts per hour of day, kept in streaming state.

    Updated groups of each micro-batch are logged; the result is the last logged row per hour.
    """
    root = stream_area(spark, base, TABLE, "fraud_hourly_counts")
    counts = unique_feed(spark, base).groupBy(utc_hour(F.col("transaction_time")).alias("Hour")).agg(
        F.count(F.when(F.col("is_fraud") == 1, 1)).alias("Fraud_Count"),
        F.count(F.when(F.col("is_fraud") == 0, 1)).alias("Non_Fraud_Count"))
    writer = counts.writeStream.outputMode("update").foreachBatch(versioned_batch_writer(f"{root}/log"))
    run_available(writer, f"{root}/checkpoint")
    log = read_log(spark, f"{root}/log", "Hour int, Fraud_Count long, Non_Fraud_Count long")
    return latest_per_key(log, ["Hour"], ["batch_id"]).select(
        "Hour", "Fraud_Count", "Non_Fraud_Count").orderBy(F.asc_nulls_first("Hour"))


def high_frequency_cards(spark: SparkSession, base: str, threshold: int = BURST_PAYMENTS) -> DataFrame:
    """Cards with ``threshold`` or more payments in one clock hour, two hours' lateness allowed.

    The watermark is on the window's end, so a payment counts exactly when it arrives within
    the allowance after its hour closes; state for a window is dropped once it is passed.
    """
    root = stream_area(spark, base, TABLE, "high_frequency_cards")
    feed = read_feed(spark, base, TABLE).filter(F.col("transaction_time").isNotNull())
    start = utc_hour_start(F.col("transaction_time"))
    windows = (feed.withColumn("window_start", start)
               .withColumn("window_end", F.col("window_start") + F.expr("INTERVAL 1 HOUR"))
               .withWatermark("window_end", BURST_DELAY)
               .dropDuplicates(["payment_id", "window_end"])
               .groupBy("card_id", "window_start", "window_end")
               .agg(F.count(F.lit(1)).alias("payments")))
    writer = windows.writeStream.outputMode("update").foreachBatch(versioned_batch_writer(f"{root}/log"))
    run_available(writer, f"{root}/checkpoint")
    log = read_log(spark, f"{root}/log",
                   "card_id long, window_start timestamp, window_end timestamp, payments long")
    latest = latest_per_key(log, ["card_id", "window_start"], ["batch_id"])
    return latest.filter(F.col("payments") >= threshold).select("card_id", "window_start", "payments")


# --- payments judged by their card's history -------------------------------------------------

def geo_inconsistent(spark: SparkSession, base: str) -> DataFrame:
    """Payments impossibly far from the card's previous payment, judged as they arrive.

    A late payment changes its successor's predecessor, so the successor is judged again. The
    sink holds every payment that was impossible when it arrived and all later judgements; the
    last one counts.
    """
    root = stream_area(spark, base, TABLE, "impossible_travel")
    feed = read_feed(spark, base, TABLE).dropna(subset=["transaction_time", "latitude", "longitude"])
    distance = haversine_km(F.col("prev_latitude"), F.col("prev_longitude"), F.col("latitude"), F.col("longitude"))
    hours = (F.col("t") - F.col("prev_t")) / 3.6e9
    judged = with_card_history(feed, judge_again=True).select(
        "payment_id", "card_id", F.col("prev_payment_id").alias("prev_transaction_id"), distance.alias("distance_km"),
        F.when(hours > 0, distance / hours).alias("speed_kmh"), "version", "again")
    impossible = (F.col("distance_km") > GEO_MIN_KM) & (
        F.col("speed_kmh").isNull() | (F.col("speed_kmh") > GEO_MIN_KMH))
    writer = judged.where(impossible | F.col("again")).writeStream.option("path", f"{root}/judgements")
    with rocksdb_state(spark):
        run_available(writer, f"{root}/checkpoint")
    log = spark.read.parquet(f"{root}/judgements")
    return latest_per_key(log, ["payment_id"], ["version"]).filter(impossible).drop("version", "again")


def fraud_model_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Every payment's fraud probability from the saved model, and whether to alert on it.

    The model is loaded as ``fraud_classifier`` saved it for this source; that job runs first if it
    never did. Payments are scored once, when they arrive, from their card's earlier arrivals.
    """
    path = fraud_model_dir(spark, base)
    if not path_exists(spark, path):
        fraud_classifier(spark, base)
    root = stream_area(spark, base, TABLE, "fraud_model_scores")
    past = with_card_history(read_feed(spark, base, TABLE))
    features = fraud_features(
        past, F.floor(F.col("t") / 1_000_000), F.floor(F.col("prev_t") / 1_000_000),
        F.try_divide("sum_latitude", "positions"), F.try_divide("sum_longitude", "positions"), F.col("prior_payments"))
    probability = positive_probability()
    scored = PipelineModel.load(path).transform(features).select(
        "payment_id", "card_id", probability.alias("fraud_probability"),
        (probability > ALERT_PROBABILITY).cast("int").alias("is_alert"))
    with rocksdb_state(spark):
        run_available(scored.writeStream.option("path", f"{root}/scores"), f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/scores")


# --- jobs over a source folder --------------------------------------------------------------

def ingest_payments_job(spark, base):
    return ingest_payments(spark, base)


def high_value_alerts_job(spark, base):
    return high_value_alerts(spark, base)


def fraud_hourly_counts_job(spark, base):
    return fraud_hourly_counts(spark, base)


def high_frequency_cards_job(spark, base):
    return high_frequency_cards(spark, base)


def geo_inconsistent_job(spark, base):
    return geo_inconsistent(spark, base)


def fraud_model_alerts_job(spark, base):
    return fraud_model_alerts(spark, base)


# --- DuckDB statements of the same results (batch definitions) ------------------------------

_UNIQUE = "(SELECT * FROM card_payments QUALIFY row_number() OVER (PARTITION BY payment_id) = 1)"
INGEST_PAYMENTS_SQL = f"SELECT * FROM {_UNIQUE}"
HIGH_VALUE_ALERTS_SQL = f"""
SELECT * FROM (
  SELECT payment_id, card_id, transaction_time, transaction_amount, merchant_type,
         CASE WHEN transaction_amount > 2000 AND merchant_type = 'Online' THEN 0.9
              WHEN transaction_amount > 1000 AND merchant_type = 'Retail' THEN 0.7
              WHEN transaction_amount > 500 THEN 0.5 ELSE 0.1 END::DOUBLE AS Fraud_Risk_Score
  FROM {_UNIQUE}) WHERE Fraud_Risk_Score >= 0.7
"""
FRAUD_HOURLY_COUNTS_SQL = f"""
SELECT hour(transaction_time AT TIME ZONE 'UTC')::INTEGER AS Hour,
       count(*) FILTER (WHERE is_fraud = 1) AS Fraud_Count, count(*) FILTER (WHERE is_fraud = 0) AS Non_Fraud_Count
FROM {_UNIQUE} GROUP BY 1 ORDER BY 1 NULLS FIRST
"""
GEO_INCONSISTENT_SQL = f"""
WITH p AS (SELECT payment_id, card_id, epoch_us(transaction_time) AS t, latitude, longitude,
                  lag(payment_id) OVER w AS prev_id, lag(epoch_us(transaction_time)) OVER w AS pt,
                  lag(latitude) OVER w AS plat, lag(longitude) OVER w AS plon
           FROM {_UNIQUE} WHERE transaction_time IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
           WINDOW w AS (PARTITION BY card_id ORDER BY transaction_time, payment_id)),
d AS (SELECT payment_id, card_id, prev_id AS prev_transaction_id,
             2 * 6371 * asin(sqrt(least(1, greatest(0, pow(sin(radians(latitude - plat) / 2), 2)
               + cos(radians(plat)) * cos(radians(latitude)) * pow(sin(radians(longitude - plon) / 2), 2))))) AS distance_km,
             (t - pt) / 3.6e9 AS hours
      FROM p WHERE prev_id IS NOT NULL)
SELECT payment_id, card_id, prev_transaction_id, distance_km,
       CASE WHEN hours > 0 THEN distance_km / hours END AS speed_kmh
FROM d WHERE distance_km > 100 AND (hours <= 0 OR distance_km / hours > 900)
"""
