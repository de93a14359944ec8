"""Merchants where card data was probably stolen.

If data leaks at a merchant, many cards used there suffer fraud elsewhere soon afterwards. Each
merchant's share of such cards is held against the share of all merchants.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from finlytics.operators.ranking import dedupe_on_key
from finlytics.operators.stats import proportion_zscores
from finlytics.sources.tables import read_source
from finlytics.workspace import stored

WINDOW_HOURS = 720
SUSPECT_Z = 3.0


def _first_two(fraud: DataFrame, time: str, best: str, descending: bool) -> DataFrame:
    """The best ``time`` of a card's span, its merchant, and the best one at any other merchant."""
    order = Window.partitionBy("card_id", "span").orderBy(F.desc(time) if descending else F.asc(time), "merchant_id")
    ranked = fraud.withColumn("rank", F.row_number().over(order)).where("rank <= 2")
    return ranked.groupBy("card_id", "span").agg(
        F.max(F.when(F.col("rank") == 1, F.col("merchant_id"))).alias(f"{best}_at"),
        F.max(F.when(F.col("rank") == 1, F.col(time))).alias(best),
        F.max(F.when(F.col("rank") == 2, F.col(time))).alias(f"{best}_elsewhere"))


def compromise_merchants(payments: DataFrame, merchants: DataFrame, hours: int = WINDOW_HOURS) -> DataFrame:
    """Each merchant's customer cards, those hit by fraud elsewhere within ``hours``, and a z-score.

    Time is cut into spans as long as the window, so a payment's window ends in the next span. For
    each card and span it is enough to know the first and the last fraud, and those at any other
    merchant than theirs. No payment meets another one, so a busy card costs no more than its rows.
    """
    span = hours * 3_600_000_000
    placed = stored(
        dedupe_on_key(payments, "payment_id").where("transaction_time is not null and is_fraud in (0, 1)")
        .join(merchants.select("payment_id", "merchant_id"), "payment_id")
        .select("card_id", "merchant_id", "is_fraud", F.unix_micros("transaction_time").alias("t"))
        .withColumn("span", F.floor(F.col("t") / span))
        .groupBy("card_id", "merchant_id", "is_fraud", "span").agg(F.min("t").alias("first"), F.max("t").alias("last")),
        "card-spans")
    fraud = placed.where("is_fraud = 1")
    now = _first_two(fraud, "last", "latest", True)
    soon = _first_two(fraud, "first", "earliest", False).withColumn("span", F.col("span") - 1)
    visits = placed.where("is_fraud = 0").join(now, ["card_id", "span"], "left").join(soon, ["card_id", "span"], "left")

    def elsewhere(best: str):
        return F.when(F.col(f"{best}_at") == F.col("merchant_id"), F.col(f"{best}_elsewhere")).otherwise(F.col(best))

    hit = F.coalesce(elsewhere("latest") > F.col("first"), F.lit(False)) | F.coalesce(
        elsewhere("earliest") <= F.col("last") + span, F.lit(False))
    cards = visits.groupBy("merchant_id", "card_id").agg(F.max(hit.cast("int")).alias("hit"))
    counts = cards.groupBy("merchant_id").agg(F.count("*").alias("cards"), F.sum("hit").alias("hit_cards"))
    return proportion_zscores(stored(counts, "merchant-cards"), "hit_cards", "cards", "z").withColumn(
        "is_suspect", F.when(F.col("z") > SUSPECT_Z, 1).otherwise(0))


def compromise_merchants_job(spark: SparkSession, base: str) -> DataFrame:
    return compromise_merchants(read_source(spark, base, "card_payments"), read_source(spark, base, "payment_merchants"))


# The same result as a DuckDB statement.
COMPROMISE_MERCHANTS_SQL = """
WITH p AS (SELECT card_id, merchant_id, is_fraud, transaction_time AS t
           FROM (SELECT * FROM card_payments QUALIFY row_number() OVER (PARTITION BY payment_id) = 1)
           JOIN payment_merchants USING (payment_id) WHERE transaction_time IS NOT NULL),
c AS (SELECT merchant_id, card_id, max(EXISTS (
        SELECT 1 FROM p f WHERE f.card_id = g.card_id AND f.is_fraud = 1 AND f.merchant_id <> g.merchant_id
        AND f.t > g.t AND f.t <= g.t + INTERVAL 720 HOUR)::INTEGER) AS hit
      FROM p g WHERE is_fraud = 0 GROUP BY 1, 2),
m AS (SELECT merchant_id, count(*) AS cards, sum(hit)::BIGINT AS hit_cards FROM c GROUP BY 1),
r AS (SELECT *, sum(hit_cards) OVER () / sum(cards) OVER () AS p FROM m),
z AS (SELECT *, CASE WHEN p > 0 AND p < 1 THEN (hit_cards - cards * p) / sqrt(cards * p * (1 - p)) END AS z FROM r)
SELECT merchant_id, cards, hit_cards, z, CASE WHEN z > 3 THEN 1 ELSE 0 END AS is_suspect FROM z
"""
