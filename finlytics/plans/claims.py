"""Insurance claim screening: per-status summaries, rule scores, duplicates and anomalies.

Input is ``insurance_claims`` with one row per claim submission (``Claim_ID`` unique). Text
keys (status, region) are grouped exactly as stored, so variant spellings stay apart.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finlytics.functions.money import exact_sum, mean_half_up, round_half_up, sum_half_up
from finlytics.functions.rules import band, first_match, safe_ratio
from finlytics.operators.profile import null_counts
from finlytics.operators.sequence import with_previous
from finlytics.operators.stats import exact_quantiles, zscores
from finlytics.plans.sqltext import dmean, dsum
from finlytics.sources.catalog import merge_by_key, publish
from finlytics.sources.tables import read_source
from finlytics.workspace import area, checkpointed

TABLE = "insurance_claims"
SUMMARY_TABLE = "insurance_claim_summary"
LOG = logging.getLogger(__name__)

# Age bands: upper edges (exclusive) and labels; a NULL age falls to the last band.
AGE_EDGES = (30, 50, 70)
AGE_LABELS = ("Below 30", "30-49", "50-69", "70+")

# Rule score: amount above 150000 and Rejected -> 0.9; above 100000 and Pending -> 0.7;
# above 50000 -> 0.5; otherwise 0.2. Status comparison is exact and case-sensitive.
RISK_RULES = ((150000, "Rejected", 0.9), (100000, "Pending", 0.7), (50000, None, 0.5))
RISK_DEFAULT = 0.2
HIGH_SCORE = 0.7

DUPLICATE_WINDOW_DAYS = 30
ANOMALY_Z = 3.0
STATUSES = {"Approved": "Approved", "Pending": "Pending", "Rejected": "Rejected",
            "Under Review": "Under_Review"}


def status_counts(claims: DataFrame) -> DataFrame:
    return claims.groupBy("Claim_Status").agg(F.count(F.lit(1)).alias("Claim_Count"))


def amount_stats(claims: DataFrame) -> DataFrame:
    a = F.col("Claim_Amount")
    return claims.groupBy("Claim_Status").agg(
        mean_half_up(a).alias("Avg_Amount"), round_half_up(F.max(a)).alias("Max_Amount"),
        round_half_up(F.min(a)).alias("Min_Amount"),
        round_half_up(F.stddev_samp(a)).alias("Std_Amount"))


def age_groups(claims: DataFrame) -> DataFrame:
    return (claims.groupBy(band(F.col("Age"), AGE_EDGES, AGE_LABELS).alias("Age_Group"))
            .agg(mean_half_up("Claim_Amount").alias("Avg_Claim_Amount"),
                 F.count(F.lit(1)).alias("Total_Claims"))
            .orderBy("Age_Group"))


def region_summary(claims: DataFrame) -> DataFrame:
    return (claims.groupBy("Region").agg(F.count(F.lit(1)).alias("Claim_Count"),
                                         mean_half_up("Claim_Amount").alias("Avg_Claim_Amount"))
            .orderBy(F.desc("Claim_Count"), F.asc_nulls_first("Region")))


def monthly_trend(claims: DataFrame) -> DataFrame:
    return (claims.groupBy(F.date_format("Claim_Date", "yyyy-MM").alias("Month"))
            .agg(F.count(F.lit(1)).alias("Total_Claims"),
                 mean_half_up("Claim_Amount").alias("Avg_Claim_Amount"))
            .orderBy(F.asc_nulls_first("Month")))


def risk_score_expr():
    amount, status = F.col("Claim_Amount"), F.col("Claim_Status")
    rules = []
    for threshold, wanted, score in RISK_RULES:
        cond = amount > F.lit(threshold)
        if wanted is not None:
            cond = cond & (status == F.lit(wanted))
        rules.append((cond, F.lit(score)))
    return first_match(rules, F.lit(RISK_DEFAULT))


def risk_score(claims: DataFrame) -> DataFrame:
    return claims.select("Claim_ID", "Claim_Amount", "Claim_Status",
                         risk_score_expr().alias("Claim_Risk_Score"))


def summary(claims: DataFrame) -> DataFrame:
    return claims.groupBy("Claim_Status").agg(
        F.count(F.lit(1)).alias("Claim_Count"),
        mean_half_up("Claim_Amount").alias("Avg_Claim_Amount"),
        sum_half_up("Claim_Amount").alias("Total_Claim_Value"))


def duplicates(claims: DataFrame, window_days: int = DUPLICATE_WINDOW_DAYS,
               bucket_days: int = 31) -> DataFrame:
    """Claims repeating the previous claim of the same policy and amount within the window.

    The previous claim is found per (policy, amount) in date order, windowing within month-long
    date buckets with exact boundary repair, so even one policy and amount holding a large
    share of all claims is spread over many tasks.
    """
    valid = claims.filter(F.col("Claim_Date").isNotNull() & F.col("Claim_Amount").isNotNull())
    seconds = F.unix_date("Claim_Date").cast("long") * 86400
    with_prev = with_previous(valid.select("Claim_ID", "Policy_ID", "Claim_Date", "Claim_Amount"),
                              ["Policy_ID", "Claim_Amount"], ["Claim_Date", "Claim_ID"],
                              ["Claim_ID", "Claim_Date"], seconds, bucket_days * 86400)
    out = with_prev.select(
        "Claim_ID", "Policy_ID", "Claim_Date", "Claim_Amount",
        F.col("prev_Claim_ID").alias("original_claim_id"),
        F.datediff(F.col("Claim_Date"), F.col("prev_Claim_Date")).alias("days_apart"))
    return (out.filter(F.col("days_apart").between(0, window_days))
            .orderBy("Claim_Date", "Claim_ID"))


def premium_anomalies(claims: DataFrame, threshold: float = ANOMALY_Z) -> DataFrame:
    ratios = claims.select("Claim_ID", "Policy_ID",
                           safe_ratio(F.col("Claim_Amount"), F.col("Premium_Amount")).alias("ratio"))
    scored = zscores(ratios, {"ratio": "z"})
    return scored.filter(F.col("z") > threshold).select("Claim_ID", "Policy_ID", "ratio", "z")


def amount_outliers(claims: DataFrame, k: float = 1.5) -> DataFrame:
    """Flag amounts beyond ``k`` IQRs from the region's exact quartiles."""
    quartiles = exact_quantiles(claims, "Claim_Amount", [0.25, 0.75], by=["Region"],
                                names=["q1", "q3"]).drop("n_values")
    joined = claims.select("Claim_ID", "Region", "Claim_Amount").join(
        quartiles.withColumnRenamed("Region", "_r"),
        F.col("Region").eqNullSafe(F.col("_r")), "left").drop("_r")
    iqr = F.col("q3") - F.col("q1")
    outside = ((F.col("Claim_Amount") < F.col("q1") - k * iqr)
               | (F.col("Claim_Amount") > F.col("q3") + k * iqr))
    return joined.select("Claim_ID", "Region", "Claim_Amount", "q1", "q3",
                         F.when(outside, 1).otherwise(0).alias("is_outlier"))


def policy_history(claims: DataFrame) -> DataFrame:
    """Per policy: claims, total claimed, largest premium, loss ratio, first and last claim.

    One hash aggregate with map-side combining, so a heavy policy costs one partial row per
    task in the shuffle.
    """
    agg = claims.groupBy("Policy_ID").agg(
        F.count(F.lit(1)).alias("claims"), exact_sum("Claim_Amount").alias("_total"),
        F.max("Premium_Amount").alias("premium"), F.min("Claim_Date").alias("first_claim"),
        F.max("Claim_Date").alias("last_claim"))
    return agg.select("Policy_ID", "claims", round_half_up("_total").alias("total_claimed"),
                      "premium", safe_ratio(F.col("_total"), F.col("premium")).alias("loss_ratio"),
                      "first_claim", "last_claim")


def region_status_pivot(claims: DataFrame) -> DataFrame:
    """One count column per known status, plus Other and Total, in a single aggregate."""
    status = F.col("Claim_Status")
    known = list(STATUSES)
    counts = [F.count(F.when(status == F.lit(s), 1)).alias(col) for s, col in STATUSES.items()]
    other = F.count(F.when(status.isNull() | ~status.isin(*known), 1)).alias("Other")
    return claims.groupBy("Region").agg(*counts, other, F.count(F.lit(1)).alias("Total"))


def amount_percentiles(claims: DataFrame, accuracy: int = 10000) -> DataFrame:
    agg = claims.groupBy("Region", "Claim_Status").agg(
        F.count("Claim_Amount").alias("n_amounts"),
        F.percentile_approx("Claim_Amount", [0.5, 0.95], accuracy).alias("_q"))
    return agg.select("Region", "Claim_Status", "n_amounts", F.col("_q")[0].alias("p50"),
                      F.col("_q")[1].alias("p95"))


def risk_review_queue(claims: DataFrame) -> DataFrame:
    """Claims needing manual review: high rule score, duplicate suspicion or premium anomaly."""
    scored = claims.select("Claim_ID", "Policy_ID", risk_score_expr().alias("Claim_Risk_Score"))
    dup = duplicates(claims).select("Claim_ID", F.lit(1).alias("_dup"))
    anomaly = premium_anomalies(claims).select("Claim_ID", F.lit(1).alias("_anom"))
    joined = scored.join(dup, "Claim_ID", "left").join(anomaly, "Claim_ID", "left")
    flags = joined.select(
        "Claim_ID", "Policy_ID", "Claim_Risk_Score",
        (F.col("Claim_Risk_Score") >= HIGH_SCORE).cast("int").alias("is_high_score"),
        F.coalesce("_dup", F.lit(0)).alias("is_duplicate"),
        F.coalesce("_anom", F.lit(0)).alias("is_premium_anomaly"))
    reasons = F.col("is_high_score") + F.col("is_duplicate") + F.col("is_premium_anomaly")
    return (flags.withColumn("reasons", reasons.cast("int")).filter(F.col("reasons") > 0)
            .orderBy(F.desc("reasons"), F.desc("Claim_Risk_Score"), F.asc("Claim_ID")))


def settlement_lag(claims: DataFrame, register: DataFrame) -> DataFrame:
    """Days from loss to entry and from entry to settlement, per status.

    Claims without a row in the register, or with a date missing, have no lag but are counted.
    """
    lags = checkpointed(claims.select("Claim_ID", "Claim_Status", "Claim_Date").join(register, "Claim_ID", "left").select(
        "Claim_Status", F.datediff("Entry_Date", "Claim_Date").alias("entry"),
        F.datediff("Settlement_Date", "Entry_Date").alias("settlement")))
    out = lags.groupBy("Claim_Status").agg(
        F.count("*").alias("claims"), F.count("entry").alias("entered"), F.avg("entry").alias("avg_entry_days"),
        F.max("entry").alias("max_entry_days"), F.count("settlement").alias("settled"),
        F.avg("settlement").alias("avg_settlement_days"), F.max("settlement").alias("max_settlement_days")).alias("s")
    for lag in ("entry", "settlement"):
        medians = exact_quantiles(lags, lag, [0.5], by=["Claim_Status"], names=[f"median_{lag}_days"])
        medians = medians.select(F.col("Claim_Status").alias(f"of_{lag}"), f"median_{lag}_days")
        out = out.join(medians, F.col("Claim_Status").eqNullSafe(F.col(f"of_{lag}")), "left")
    return out.select("Claim_Status", "claims", "entered", "avg_entry_days", "median_entry_days", "max_entry_days",
                      "settled", "avg_settlement_days", "median_settlement_days", "max_settlement_days")


# --- jobs over a source folder --------------------------------------------------------------

def _claims(spark: SparkSession, base: str) -> DataFrame:
    return read_source(spark, base, TABLE)


def status_counts_job(spark, base):
    return status_counts(_claims(spark, base))


def amount_stats_job(spark, base):
    return amount_stats(_claims(spark, base))


def age_groups_job(spark, base):
    return age_groups(_claims(spark, base))


def region_summary_job(spark, base):
    return region_summary(_claims(spark, base))


def monthly_trend_job(spark, base):
    return monthly_trend(_claims(spark, base))


def risk_score_job(spark, base):
    return risk_score(_claims(spark, base))


def duplicates_job(spark, base):
    return duplicates(_claims(spark, base))


def premium_anomalies_job(spark, base):
    return premium_anomalies(_claims(spark, base))


def amount_outliers_job(spark, base):
    return amount_outliers(_claims(spark, base))


def policy_history_job(spark, base):
    return policy_history(_claims(spark, base))


def region_status_pivot_job(spark, base):
    return region_status_pivot(_claims(spark, base))


def amount_percentiles_job(spark, base):
    return amount_percentiles(_claims(spark, base))


def settlement_lag_job(spark, base):
    return settlement_lag(_claims(spark, base), read_source(spark, base, "claim_register"))


def risk_review_queue_job(spark, base):
    return risk_review_queue(_claims(spark, base))


def screening_report_job(spark: SparkSession, base: str, table: str = SUMMARY_TABLE,
                         path: str | None = None) -> DataFrame:
    """Per-status claim summary stored as ``table`` (replacing any earlier copy).

    Registers the claims as SQL view ``insurance_claims``, logs NULL counts per column, writes
    the summary once in overwrite mode and returns the stored rows.
    """
    claims = _claims(spark, base)
    claims.createOrReplaceTempView(TABLE)
    report = null_counts(spark.table(TABLE), TABLE).collect()
    LOG.info("insurance_claims null counts: %s", {r["column_name"]: r["null_count"] for r in report})
    stored = summary(spark.table(TABLE))
    try:
        return publish(stored, table, path or area(spark, "tables", table))
    finally:
        spark.catalog.dropTempView(TABLE)


def upsert_job(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Merge all claims into a claims table keyed by Claim_ID, twice; the second is a no-op.

    Without a ``target``, each call starts an empty table of its own.
    """
    target = target or area(spark, "tables", "claims_merged", uuid.uuid4().hex)
    batch = _claims(spark, base)
    merge_by_key(spark, batch, target, "Claim_ID")
    return merge_by_key(spark, batch, target, "Claim_ID")


# --- DuckDB statements of the same results --------------------------------------------------

STATUS_COUNTS_SQL = "SELECT Claim_Status, count(*) AS Claim_Count FROM insurance_claims GROUP BY 1"
AMOUNT_STATS_SQL = f"""
SELECT Claim_Status, {dmean('Claim_Amount')} AS Avg_Amount, round(max(Claim_Amount), 2) AS Max_Amount,
       round(min(Claim_Amount), 2) AS Min_Amount, round(stddev_samp(Claim_Amount), 2) AS Std_Amount
FROM insurance_claims GROUP BY 1
"""
AGE_GROUPS_SQL = f"""
SELECT CASE WHEN Age < 30 THEN 'Below 30' WHEN Age < 50 THEN '30-49' WHEN Age < 70 THEN '50-69'
            ELSE '70+' END AS Age_Group, {dmean('Claim_Amount')} AS Avg_Claim_Amount, count(*) AS Total_Claims
FROM insurance_claims GROUP BY 1 ORDER BY 1
"""
REGION_SUMMARY_SQL = f"""
SELECT Region, count(*) AS Claim_Count, {dmean('Claim_Amount')} AS Avg_Claim_Amount
FROM insurance_claims GROUP BY 1 ORDER BY Claim_Count DESC, Region ASC NULLS FIRST
"""
MONTHLY_TREND_SQL = f"""
SELECT strftime(Claim_Date, '%Y-%m') AS Month, count(*) AS Total_Claims,
       {dmean('Claim_Amount')} AS Avg_Claim_Amount
FROM insurance_claims GROUP BY 1 ORDER BY 1 NULLS FIRST
"""
_SCORE = """CASE WHEN Claim_Amount > 150000 AND Claim_Status = 'Rejected' THEN 0.9
            WHEN Claim_Amount > 100000 AND Claim_Status = 'Pending' THEN 0.7
            WHEN Claim_Amount > 50000 THEN 0.5 ELSE 0.2 END::DOUBLE"""
RISK_SCORE_SQL = f"SELECT Claim_ID, Claim_Amount, Claim_Status, {_SCORE} AS Claim_Risk_Score FROM insurance_claims"
SUMMARY_SQL = f"""
SELECT Claim_Status, count(*) AS Claim_Count, {dmean('Claim_Amount')} AS Avg_Claim_Amount,
       {dsum('Claim_Amount')} AS Total_Claim_Value
FROM insurance_claims GROUP BY 1
"""
_DUPS = """
SELECT * FROM (
  SELECT Claim_ID, Policy_ID, Claim_Date, Claim_Amount,
         lag(Claim_ID) OVER w AS original_claim_id, (Claim_Date - lag(Claim_Date) OVER w)::INTEGER AS days_apart
  FROM insurance_claims WHERE Claim_Date IS NOT NULL AND Claim_Amount IS NOT NULL
  WINDOW w AS (PARTITION BY Policy_ID, Claim_Amount ORDER BY Claim_Date, Claim_ID))
WHERE days_apart BETWEEN 0 AND 30"""
DUPLICATES_SQL = _DUPS + " ORDER BY Claim_Date, Claim_ID"
_ANOMALIES = """
WITH r AS (SELECT Claim_ID, Policy_ID, Claim_Amount / NULLIF(Premium_Amount, 0) AS ratio FROM insurance_claims),
m AS (SELECT avg(ratio) AS mu, stddev_samp(ratio) AS sd FROM r)
SELECT Claim_ID, Policy_ID, ratio, (ratio - mu) / NULLIF(sd, 0) AS z FROM r, m
WHERE (ratio - mu) / NULLIF(sd, 0) > 3"""
PREMIUM_ANOMALIES_SQL = _ANOMALIES
AMOUNT_OUTLIERS_SQL = """
WITH q AS (SELECT Region, quantile_cont(Claim_Amount, 0.25) AS q1, quantile_cont(Claim_Amount, 0.75) AS q3
           FROM insurance_claims GROUP BY Region)
SELECT c.Claim_ID, c.Region, c.Claim_Amount, q.q1, q.q3,
       CASE WHEN c.Claim_Amount < q.q1 - 1.5 * (q.q3 - q.q1) OR c.Claim_Amount > q.q3 + 1.5 * (q.q3 - q.q1)
            THEN 1 ELSE 0 END AS is_outlier
FROM insurance_claims c LEFT JOIN q ON c.Region IS NOT DISTINCT FROM q.Region
"""
POLICY_HISTORY_SQL = f"""
SELECT Policy_ID, count(*) AS claims, {dsum('Claim_Amount')} AS total_claimed, max(Premium_Amount) AS premium,
       sum(Claim_Amount::DECIMAL(18,2))::DOUBLE / NULLIF(max(Premium_Amount), 0) AS loss_ratio,
       min(Claim_Date) AS first_claim, max(Claim_Date) AS last_claim
FROM insurance_claims GROUP BY Policy_ID
"""
REGION_STATUS_PIVOT_SQL = """
SELECT Region, count(*) FILTER (WHERE Claim_Status = 'Approved') AS Approved,
       count(*) FILTER (WHERE Claim_Status = 'Pending') AS Pending,
       count(*) FILTER (WHERE Claim_Status = 'Rejected') AS Rejected,
       count(*) FILTER (WHERE Claim_Status = 'Under Review') AS Under_Review,
       count(*) FILTER (WHERE Claim_Status IS NULL OR Claim_Status NOT IN ('Approved', 'Pending', 'Rejected', 'Under Review')) AS Other,
       count(*) AS Total
FROM insurance_claims GROUP BY Region
"""
RISK_REVIEW_QUEUE_SQL = f"""
WITH s AS (SELECT Claim_ID, Policy_ID, {_SCORE} AS Claim_Risk_Score FROM insurance_claims),
d AS ({_DUPS}),
a AS ({_ANOMALIES}),
f AS (SELECT s.Claim_ID, s.Policy_ID, s.Claim_Risk_Score,
             CASE WHEN s.Claim_Risk_Score >= 0.7 THEN 1 ELSE 0 END AS is_high_score,
             CASE WHEN d.Claim_ID IS NOT NULL THEN 1 ELSE 0 END AS is_duplicate,
             CASE WHEN a.Claim_ID IS NOT NULL THEN 1 ELSE 0 END AS is_premium_anomaly
      FROM s LEFT JOIN d ON s.Claim_ID = d.Claim_ID LEFT JOIN a ON s.Claim_ID = a.Claim_ID)
SELECT *, (is_high_score + is_duplicate + is_premium_anomaly)::INTEGER AS reasons FROM f
WHERE is_high_score + is_duplicate + is_premium_anomaly > 0
ORDER BY reasons DESC, Claim_Risk_Score DESC, Claim_ID
"""
SETTLEMENT_LAG_SQL = """
SELECT Claim_Status, count(*) AS claims,
       count(e) AS entered, avg(e) AS avg_entry_days, median(e) AS median_entry_days, max(e)::INTEGER AS max_entry_days,
       count(s) AS settled, avg(s) AS avg_settlement_days, median(s) AS median_settlement_days,
       max(s)::INTEGER AS max_settlement_days
FROM (SELECT Claim_Status, Entry_Date - Claim_Date AS e, Settlement_Date - Entry_Date AS s
      FROM insurance_claims LEFT JOIN claim_register USING (Claim_ID))
GROUP BY Claim_Status
"""
UPSERT_SQL = "SELECT * FROM insurance_claims"
