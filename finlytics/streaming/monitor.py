"""An endless watch over card payments that stores an alert soon after each suspicious payment.

A payment is judged once, when it arrives, from its own columns and its card's earlier arrivals.
The state of a card is four numbers and a position, however long its history is.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from typing import Any

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from finlytics.functions.geo import haversine_km
from finlytics.plans.fraud import ALERT_SCORE, risk_score_expr
from finlytics.streaming.common import read_feed, stream_area
from finlytics.streaming.history import by_card, rocksdb_state
from finlytics.streaming.payments import GEO_MIN_KM, GEO_MIN_KMH, TABLE

# Spark checks stateful processors in a process that may not find the application's modules, so
# this one is sent along with the processor.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

HOUR = 3_600_000_000
STATE = "last_t long, second_last_t long, place_t long, place_latitude double, place_longitude double"
WATCHED = ("payment_id long, card_id long, score double, t long, latitude double, longitude double, "
           f"arrived long, {STATE}")
_Watched = Row(*[column.split()[0] for column in WATCHED.split(", ")])


class LatestArrivals(StatefulProcessor):
    """Emits each payment with its card's last two times and last position before it arrived."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.card = handle.getValueState("card", STATE)

    def handleInputRows(self, key: Any, rows: Iterator[Row], timerValues: Any) -> Iterator[Row]:
        before = tuple(self.card.get()) if self.card.exists() else (None,) * 5
        for row in sorted(rows, key=lambda r: (r.received, r.payment_id)):
            yield _Watched(row.payment_id, key[0], row.score, row.t, row.latitude, row.longitude, row.arrived, *before)
            if row.t is not None:
                placed = row.latitude is not None and row.longitude is not None
                before = (row.t, before[0], *((row.t, row.latitude, row.longitude) if placed else before[2:]))
        self.card.update(before)

    def close(self) -> None:
        pass


def judged_payments(feed: DataFrame) -> DataFrame:
    """The alerts for a stream of payments: those with at least one flag at 1.

    - ``is_high_value``: the rule score is high enough for an alert.
    - ``is_burst``: this payment and the card's last two arrivals lie within an hour.
    - ``is_journey``: nobody travels that fast from the card's last known position.
    """
    # Times travel as numbers, which Python takes up much faster than timestamps.
    watched = by_card(feed.dropDuplicates(["payment_id"]).select(
        "payment_id", "card_id", risk_score_expr().alias("score"), F.unix_micros("transaction_time").alias("t"),
        "latitude", "longitude", F.unix_micros("received_at").alias("received"),
        F.unix_micros("arrived_at").alias("arrived")), LatestArrivals(), WATCHED)
    times = [F.col(c) for c in ("t", "last_t", "second_last_t")]
    burst = F.col("second_last_t").isNotNull() & (F.greatest(*times) - F.least(*times) <= HOUR)
    distance = haversine_km(F.col("place_latitude"), F.col("place_longitude"), F.col("latitude"), F.col("longitude"))
    hours = F.abs(F.col("t") - F.col("place_t")) / HOUR
    journey = (distance > GEO_MIN_KM) & ((hours == 0) | (distance > hours * GEO_MIN_KMH))
    flags = {"is_high_value": F.col("score") >= ALERT_SCORE, "is_burst": F.col("t").isNotNull() & burst, "is_journey": journey}
    return watched.select("payment_id", "card_id", *[
        F.coalesce(flag.cast("int"), F.lit(0)).alias(name) for name, flag in flags.items()], F.timestamp_micros("arrived").alias("arrived_at")).where(
        "is_high_value + is_burst + is_journey > 0")


def watch_payments(spark: SparkSession, base: str, every: str = "1 second") -> StreamingQuery:
    """Start the watch, or resume it where it stopped. It runs until ``stop()`` is called.

    New files of the feed are taken up ``every`` so often. Each alert is stored exactly once, also
    when the watch is broken off and started again.
    """
    root = stream_area(spark, base, TABLE, "fraud_watch")
    feed = read_feed(spark, base, TABLE).withColumn("arrived_at", F.col("_metadata.file_modification_time"))
    writer = judged_payments(feed).writeStream.option("path", f"{root}/alerts").option(
        "checkpointLocation", f"{root}/checkpoint").trigger(processingTime=every)
    with rocksdb_state(spark):
        return writer.start()


def fraud_alerts(spark: SparkSession, base: str) -> DataFrame:
    """The alerts stored so far, with the seconds from a payment's arrival in the feed to its alert.

    Payments that were there before the watch began have waited for it, so their delay is long.
    """
    alerts = spark.read.parquet(f"{stream_area(spark, base, TABLE, 'fraud_watch')}/alerts")
    delay = (F.unix_millis(F.col("_metadata.file_modification_time")) - F.unix_millis("arrived_at")) / 1000
    return alerts.select("payment_id", "card_id", "is_high_value", "is_burst", "is_journey", delay.alias("delay_s"))


def fraud_monitor(spark: SparkSession, base: str) -> DataFrame:
    """Run the watch until it has judged every payment that is there, and return all alerts."""
    watch = watch_payments(spark, base)
    try:
        watch.processAllAvailable()
    finally:
        watch.stop()
    return fraud_alerts(spark, base).drop("delay_s")


def fraud_monitor_job(spark: SparkSession, base: str) -> DataFrame:
    return fraud_monitor(spark, base)


# The same alerts as a DuckDB statement over all payments in order of arrival.
FRAUD_MONITOR_SQL = """
WITH u AS (SELECT *, epoch_us(transaction_time) AS t,
                  CASE WHEN transaction_time IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
                       THEN {'t': epoch_us(transaction_time), 'lat': latitude, 'lon': longitude} END AS place
           FROM card_payments QUALIFY row_number() OVER (PARTITION BY payment_id) = 1),
timed AS (SELECT payment_id, t, latitude, longitude, lag(t) OVER w AS t1, lag(t, 2) OVER w AS t2,
                 last_value(place IGNORE NULLS) OVER (PARTITION BY card_id ORDER BY received_at, payment_id
                                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS p
          FROM u WHERE t IS NOT NULL WINDOW w AS (PARTITION BY card_id ORDER BY received_at, payment_id)),
far AS (SELECT *, abs(t - p.t) / 3.6e9 AS hours,
               2 * 6371 * asin(sqrt(least(1, pow(sin(radians(latitude - p.lat) / 2), 2)
                 + cos(radians(p.lat)) * cos(radians(latitude)) * pow(sin(radians(longitude - p.lon) / 2), 2)))) AS km
        FROM timed),
flags AS (SELECT u.payment_id, card_id,
                 coalesce((transaction_amount > 2000 AND merchant_type = 'Online')
                          OR (transaction_amount > 1000 AND merchant_type = 'Retail'), false)::INTEGER AS is_high_value,
                 coalesce(t2 IS NOT NULL AND greatest(far.t, t1, t2) - least(far.t, t1, t2) <= 3600000000, false)::INTEGER AS is_burst,
                 coalesce(far.latitude IS NOT NULL AND far.longitude IS NOT NULL AND p IS NOT NULL AND km > 100
                          AND (hours = 0 OR km / hours > 900), false)::INTEGER AS is_journey
          FROM u LEFT JOIN far USING (payment_id))
SELECT * FROM flags WHERE is_high_value + is_burst + is_journey > 0
"""
