"""Streaming job over the core-banking transaction feed: running hourly spend per channel.

Replays repeat a transaction exactly and late rows must still count however late, so replay
detection keeps every seen transaction_id in streaming state (use the RocksDB state store
provider at scale; state is spread over shuffle partitions by key hash).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finlytics.functions.money import exact_sum, round_half_up
from finlytics.functions.timecols import parse_day_first, utc_hour_start
from finlytics.plans.sqltext import dparse, dsum
from finlytics.streaming.common import (
    latest_per_key,
    read_feed,
    read_log,
    run_available,
    stream_area,
    versioned_batch_writer,
)

TABLE = "customer_transactions"


def channel_hourly_spend(spark: SparkSession, base: str) -> DataFrame:
    """Hourly transaction count and spend per channel, maintained from the feed as a stream."""
    root = stream_area(spark, base, TABLE, "channel_hourly_spend")
    feed = read_feed(spark, base, TABLE)
    parsed = (feed.withColumn("txn_time", parse_day_first(F.col("txn_timestamp")))
              .filter(F.col("txn_time").isNotNull())
              .dropDuplicates(["transaction_id"]))
    hourly = parsed.groupBy(utc_hour_start(F.col("txn_time")).alias("window_start"), "channel").agg(
        F.count(F.lit(1)).alias("txn_count"), exact_sum("amount").alias("spend"))
    writer = hourly.writeStream.outputMode("update").foreachBatch(versioned_batch_writer(f"{root}/log"))
    run_available(writer, f"{root}/checkpoint")
    log = read_log(spark, f"{root}/log",
                   "window_start timestamp, channel string, txn_count long, spend decimal(28,2)")
    latest = latest_per_key(log, ["window_start", "channel"], ["batch_id"])
    return latest.select("window_start", "channel", "txn_count",
                         round_half_up("spend").alias("total_spend"))


def channel_hourly_spend_job(spark, base):
    return channel_hourly_spend(spark, base)


CHANNEL_HOURLY_SPEND_SQL = f"""
WITH u AS (SELECT *, {dparse('txn_timestamp')} AS txn_time
           FROM customer_transactions QUALIFY row_number() OVER (PARTITION BY transaction_id) = 1)
SELECT date_trunc('hour', txn_time) AS window_start, channel, count(*) AS txn_count,
       {dsum('amount')} AS total_spend
FROM u WHERE txn_time IS NOT NULL GROUP BY 1, 2
"""
