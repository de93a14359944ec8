"""Customer-transaction reports: spend by category, channel, hour, weekday, branch and flag.

Input is the core-banking feed ``customer_transactions``. Replayed deliveries repeat a row
exactly; reports that count transactions remove them on ``transaction_id``, reports over "all
rows" keep them, as each report states. Money sums are exact decimals rounded half away from
zero (see ``finlytics.functions.money``). Text keys are grouped exactly as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from finlytics.functions.money import (as_decimal, exact_sum, mean_half_up, round_half_up,
                                       share_pct_half_up, sum_half_up)
from finlytics.functions.rules import canonical_label, first_match
from finlytics.functions.timecols import parse_day_first, utc_date, utc_hour, utc_month_text
from finlytics.operators.profile import describe_long, preview
from finlytics.operators.ranking import dedupe_on_key, top_k, with_share_of_total
from finlytics.operators.stats import exact_quantiles, pearson
from finlytics.plans.sqltext import dmean, dparse, dsum
from finlytics.sources.tables import read_source
from finlytics.workspace import checkpointed

TABLE = "customer_transactions"
DIGITAL_CHANNELS = ("mobile", "online", "wallet")
# The channels of the core-banking feed, spelled as the feed normally spells them.
CHANNELS = ("POS", "Online", "Mobile", "ATM", "Wallet")


def _txns(spark: SparkSession, base: str) -> DataFrame:
    return read_source(spark, base, TABLE)


def with_txn_time(txns: DataFrame) -> DataFrame:
    """Add ``txn_time``: the strict day-first parse of ``txn_timestamp`` (NULL when bad)."""
    return txns.withColumn("txn_time", parse_day_first(F.col("txn_timestamp")))


def unique_transactions(txns: DataFrame) -> DataFrame:
    """One row per transaction_id (replays are exact copies)."""
    return dedupe_on_key(txns, "transaction_id")


def timed_transactions(txns: DataFrame) -> DataFrame:
    """One row per transaction_id, with ``txn_time`` in place of its text.

    The text is parsed first, so that replays are removed from short rows of fixed width.
    """
    return unique_transactions(with_txn_time(txns).drop("txn_timestamp"))


# --- profiling ------------------------------------------------------------------------------

def preview_rows(txns: DataFrame, n: int = 5) -> DataFrame:
    return preview(txns, n)


def describe_amount(txns: DataFrame) -> DataFrame:
    return describe_long(txns, "amount")


# --- counts and spend by key ----------------------------------------------------------------

def distinct_counts(txns: DataFrame) -> DataFrame:
    """Exact distinct non-NULL counts of the five identifying columns, in one aggregate."""
    return txns.agg(
        F.count_distinct("transaction_id").alias("unique_txns"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.count_distinct("merchant_category").alias("merchant_categories"),
        F.count_distinct("channel").alias("channels"),
        F.count_distinct("branch_id").alias("branches"),
    )


APPROX_COLUMNS = {
    "unique_txns": "transaction_id",
    "unique_customers": "customer_id",
    "merchant_categories": "merchant_category",
    "channels": "channel",
    "branches": "branch_id",
}


def approx_distinct_counts(txns: DataFrame, log2_entries: int = 15) -> DataFrame:
    """Distinct counts from theta sketches, in one pass.

    A sketch keeps up to ``2 ** log2_entries`` hashes and is exact below that; above it the
    standard error is under one percent. Sketches are merged map-side.
    """
    return txns.agg(*[
        F.theta_sketch_estimate(F.theta_sketch_agg(F.col(c), log2_entries)).cast("long").alias(name)
        for name, c in APPROX_COLUMNS.items()])


def top_categories(txns: DataFrame, k: int = 10) -> DataFrame:
    counts = txns.groupBy("merchant_category").agg(F.count(F.lit(1)).alias("count"))
    return top_k(counts, [F.desc("count"), F.asc_nulls_first("merchant_category")], k)


def channel_share(txns: DataFrame) -> DataFrame:
    """Spend per channel and its percentage of all spend, from unrounded exact sums."""
    sums = txns.groupBy("channel").agg(exact_sum("amount").alias("_spend"))
    shared = with_share_of_total(sums, "_spend", "spend_share_pct")
    return shared.select(
        "channel", round_half_up("_spend").alias("total_spend"), "spend_share_pct"
    ).orderBy(F.desc_nulls_last("total_spend"), F.asc_nulls_first("channel"))


def international_spend(txns: DataFrame) -> DataFrame:
    return (txns.groupBy("is_international")
            .agg(sum_half_up("amount").alias("total_spend"))
            .orderBy(F.asc_nulls_first("is_international")))


def top_category_avg(txns: DataFrame, k: int = 10) -> DataFrame:
    avgs = txns.groupBy("merchant_category").agg(mean_half_up("amount").alias("avg_spend"))
    return top_k(avgs, [F.desc_nulls_last("avg_spend"), F.asc_nulls_first("merchant_category")], k)


def parse_timestamps(txns: DataFrame) -> DataFrame:
    return txns.select("transaction_id", "txn_timestamp",
                       parse_day_first(F.col("txn_timestamp")).alias("txn_time"))


def hourly_profile(txns: DataFrame) -> DataFrame:
    return (with_txn_time(txns)
            .groupBy(utc_hour(F.col("txn_time")).alias("txn_hour"))
            .agg(mean_half_up("amount").alias("avg_amount"),
                 F.count(F.lit(1)).alias("txn_count"))
            .orderBy(F.asc_nulls_first("txn_hour")))


def weekday_spend(txns: DataFrame) -> DataFrame:
    return (with_txn_time(txns)
            .groupBy(F.dayofweek(utc_date(F.col("txn_time"))).alias("day_of_week"))
            .agg(sum_half_up("amount").alias("total_spend"))
            .orderBy(F.asc_nulls_first("day_of_week")))


def top_branches(txns: DataFrame, k: int = 10) -> DataFrame:
    spend = txns.groupBy("branch_id").agg(sum_half_up("amount").alias("total_spend"),
                                          F.count(F.lit(1)).alias("txn_count"))
    return top_k(spend, [F.desc_nulls_last("total_spend"), F.asc_nulls_first("branch_id")], k)


def amount_intl_corr(txns: DataFrame, nulls_as_zero: bool = True) -> DataFrame:
    """Pearson correlation of amount and the international flag.

    By default a NULL in either column counts as 0; with ``nulls_as_zero=False`` incomplete
    pairs are dropped instead. NULL when either side is constant.
    """
    x = F.col("amount").cast("double")
    y = F.col("is_international").cast("double")
    if nulls_as_zero:
        x, y = F.coalesce(x, F.lit(0.0)), F.coalesce(y, F.lit(0.0))
    return txns.agg(pearson(x, y).alias("correlation"))


def category_spend(txns: DataFrame) -> DataFrame:
    return (txns.groupBy("merchant_category").agg(sum_half_up("amount").alias("total_spend"))
            .orderBy(F.desc_nulls_last("total_spend"), F.asc_nulls_first("merchant_category")))


def channel_spend(txns: DataFrame) -> DataFrame:
    return (txns.groupBy("channel").agg(sum_half_up("amount").alias("total_spend"))
            .orderBy(F.desc_nulls_last("total_spend"), F.asc_nulls_first("channel")))


def hourly_counts(txns: DataFrame) -> DataFrame:
    return (with_txn_time(txns)
            .groupBy(utc_hour(F.col("txn_time")).alias("txn_hour"))
            .agg(F.count(F.lit(1)).alias("txn_count"))
            .orderBy(F.asc_nulls_first("txn_hour")))


def channel_international_rollup(txns: DataFrame) -> DataFrame:
    """Detail, per-channel subtotal and grand total rows from one ROLLUP aggregate."""
    rolled = txns.rollup("channel", "is_international").agg(
        F.count(F.lit(1)).alias("txn_count"),
        sum_half_up("amount").alias("total_spend"),
        F.grouping_id().alias("_gid"),
    )
    level = (F.when(F.col("_gid") == 0, "detail").when(F.col("_gid") == 1, "channel")
             .otherwise("all"))
    return rolled.select(level.alias("level"), "channel", "is_international", "txn_count",
                         "total_spend")


# --- customer views -------------------------------------------------------------------------

def customer_segments(txns: DataFrame) -> DataFrame:
    """Recency, frequency and spend per customer with a spend-tertile segment.

    The tertile cuts are exact linear-interpolated quantiles over customers, computed without
    gathering all customers into one task (``exact_quantiles``).
    """
    uniq = timed_transactions(txns)
    # Saved once: the latest time, the cuts and the segments all read this table.
    per_customer = checkpointed(uniq.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("txn_count"),
        exact_sum("amount").cast("double").alias("total_spend"),
        F.max("txn_time").alias("last_txn_time"),
    ))
    latest = per_customer.agg(F.max("last_txn_time").alias("_latest"))
    cuts = exact_quantiles(per_customer, "total_spend", [1 / 3, 2 / 3], names=["_p1", "_p2"])
    joined = per_customer.crossJoin(F.broadcast(latest)).crossJoin(F.broadcast(cuts))
    recency = F.floor(
        (F.unix_micros("_latest") - F.unix_micros("last_txn_time")) / F.lit(86_400_000_000)
    ).cast("int")
    segment = (F.when(F.col("total_spend").isNull(), F.lit(None))
               .when(F.col("total_spend") <= F.col("_p1"), "Low")
               .when(F.col("total_spend") > F.col("_p2"), "High")
               .otherwise("Mid"))
    return joined.select("customer_id", "txn_count", "total_spend", "last_txn_time",
                         recency.alias("recency_days"), segment.alias("segment"))


def customer_monthly_spend(txns: DataFrame) -> DataFrame:
    """Transactions and spend per customer and calendar month; unparsed times are left out.

    The grouping runs with map-side partial aggregation, so the heavy aggregator account sends
    one partial row per task to the shuffle rather than its rows.
    """
    uniq = timed_transactions(txns).filter(F.col("txn_time").isNotNull())
    return uniq.groupBy("customer_id", utc_month_text(F.col("txn_time")).alias("month")).agg(
        F.count(F.lit(1)).alias("txn_count"), sum_half_up("amount").alias("total_spend"))


def top_customers(txns: DataFrame, k: int = 100) -> DataFrame:
    uniq = unique_transactions(txns)
    spend = (uniq.groupBy("customer_id")
             .agg(exact_sum("amount").alias("_spend"), F.count(F.lit(1)).alias("txn_count"))
             .filter(F.col("_spend").isNotNull()))
    best = top_k(spend, [F.desc("_spend"), F.asc("customer_id")], k)
    # At most k rows remain, so numbering them in one partition is cheap.
    w = Window.orderBy(F.desc("_spend"), F.asc("customer_id"))
    return best.select(F.row_number().over(w).cast("int").alias("rank"), "customer_id",
                       round_half_up("_spend").alias("total_spend"), "txn_count")


def digital_share(txns: DataFrame, digital: tuple[str, ...] = DIGITAL_CHANNELS) -> DataFrame:
    """Spend through digital channels against all others, as two rows, from one aggregate."""
    uniq = unique_transactions(txns)
    is_digital = F.lower(F.trim(F.col("channel"))).isin(*digital)
    amount = F.col("amount")
    sums = uniq.agg(
        exact_sum(F.when(is_digital, amount)).alias("d"),
        exact_sum(F.when(~is_digital | F.col("channel").isNull(), amount)).alias("o"),
    )
    total = F.coalesce(F.col("d"), F.lit(0)) + F.coalesce(F.col("o"), F.lit(0))
    has_total = F.col("d").isNotNull() | F.col("o").isNotNull()

    def row(name: str, part: str):
        share = F.when(has_total, F.try_divide(F.col(part) * F.lit(100), total))
        return F.struct(F.lit(name).alias("channel_group"),
                        round_half_up(part).alias("total_spend"),
                        round_half_up(share).alias("spend_share_pct"))

    return sums.select(F.inline(F.array(row("Digital", "d"), row("Other", "o"))))


def channel_month_spend(txns: DataFrame) -> DataFrame:
    """Spend, transactions and distinct customers per channel and month, with each channel's
    percentage of that month's spend, to follow the move to digital channels over time.

    Replays count once; transactions whose time does not parse are left out. Channel spellings
    that differ only in case or outer spaces are merged. Distinct customers are counted by
    Spark's two-level distinct aggregation, which first reduces each task to one row per
    (channel, month, customer), so the heavy aggregator account adds a handful of rows to the
    shuffle. The monthly share runs over the aggregate (channels x months rows).
    """
    uniq = timed_transactions(txns).filter(F.col("txn_time").isNotNull())
    per = uniq.groupBy(canonical_label(F.col("channel"), CHANNELS).alias("channel"),
                       utc_month_text(F.col("txn_time")).alias("month")).agg(
        F.count(F.lit(1)).alias("txn_count"), F.count_distinct("customer_id").alias("customers"),
        exact_sum("amount").alias("_spend"))
    month_total = F.sum("_spend").over(Window.partitionBy("month"))
    return per.select("channel", "month", "txn_count", "customers",
                      round_half_up("_spend").alias("total_spend"),
                      share_pct_half_up(F.col("_spend"), month_total).alias("spend_share_pct"))


def region_spend(txns: DataFrame, directory: DataFrame) -> DataFrame:
    """Spend, transactions and customers per directory region (unknown branches: NULL).

    The directory is a small reference table; the planner broadcasts it when its measured size
    is under the broadcast threshold and falls back to a shuffle join otherwise.
    """
    uniq = unique_transactions(txns)
    regions = directory.select("branch_id", "Region")
    joined = uniq.join(regions, "branch_id", "left")
    return joined.groupBy("Region").agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.count_distinct("customer_id").alias("customers"),
        sum_half_up("amount").alias("total_spend"),
    )


def amount_percentiles(txns: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 99th percentile per channel (rank error <= n / accuracy)."""
    probs = [0.25, 0.5, 0.75, 0.99]
    agg = txns.groupBy("channel").agg(
        F.count("amount").alias("n_amounts"),
        F.percentile_approx("amount", probs, accuracy).alias("_q"),
    )
    return agg.select("channel", "n_amounts", *[
        F.col("_q")[i].alias(name) for i, name in enumerate(["p25", "p50", "p75", "p99"])
    ])


def daily_rolling_spend(txns: DataFrame) -> DataFrame:
    """Daily spend and a trailing seven-day total over a gap-free calendar.

    The calendar spans the first to the last parsed day, so its length is bounded by the date
    range, not by the data volume; the rolling window runs over that small daily table.
    """
    uniq = timed_transactions(txns).filter(F.col("txn_time").isNotNull())
    daily = uniq.groupBy(utc_date(F.col("txn_time")).alias("day")).agg(
        F.count(F.lit(1)).alias("txn_count"), exact_sum("amount").alias("_spend"))
    calendar = daily.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).select(
        F.explode(F.sequence("lo", "hi")).alias("day"))
    full = calendar.join(daily, "day", "left").select(
        "day", F.coalesce("txn_count", F.lit(0)).cast("long").alias("txn_count"),
        F.coalesce("_spend", F.lit(0).cast("decimal(28,2)")).alias("_spend"))
    w = Window.orderBy("day").rowsBetween(-6, 0)
    return full.select("day", "txn_count", round_half_up("_spend").alias("day_spend"),
                       round_half_up(F.sum("_spend").over(w)).alias("rolling_7d_spend"))


STUDY_KEYS = ["merchant_category", "channel", "branch_id", "is_international", "txn_hour",
              "day_of_week"]


def study_totals(txns: DataFrame) -> DataFrame:
    """One aggregate that every spending report of the study is read from.

    Grouping sets give one row per value of each study key on its own (category, channel,
    branch, flag, hour, weekday) and one grand-total row; ``dimension`` names the key a row
    belongs to, or 'total'. Each row holds the row count and exact decimal sums of amounts and
    squared amounts, so counts, sums, means, standard deviations and the amount/flag
    correlation all derive without another scan. A task's partial aggregate holds at most one
    row per key value, so the shuffle is bounded by the key cardinalities, not by the number
    of transactions or by the product of the keys.
    """
    t = with_txn_time(txns)
    keyed = t.select(
        "merchant_category", "channel", "branch_id", "is_international",
        utc_hour(F.col("txn_time")).alias("txn_hour"),
        F.dayofweek(utc_date(F.col("txn_time"))).alias("day_of_week"),
        "amount", as_decimal("amount").alias("_x"))
    # Squared once per row here, rather than once per grouping set after the expansion.
    keyed = keyed.withColumn("_x2", F.col("_x") * F.col("_x"))
    dimension = first_match([(F.grouping(k) == 0, k) for k in STUDY_KEYS], "total")
    return keyed.groupingSets([[k] for k in STUDY_KEYS] + [[]], *STUDY_KEYS).agg(
        dimension.alias("dimension"), F.count(F.lit(1)).alias("n"),
        F.count("amount").alias("n_amt"), F.sum("_x").alias("s"), F.sum("_x2").alias("s2"),
        F.min("amount").alias("lo"), F.max("amount").alias("hi"))


def _mean_of(s: str = "s", n: str = "n_amt"):
    return round_half_up(F.try_divide(F.col(s).cast("decimal(30,2)"), F.col(n)))


def customer_transaction_analysis(txns: DataFrame) -> DataFrame:
    """The whole transaction study as one long table: (report, key, metric, value).

    All spending reports come from one shared aggregate (``study_totals``): the table is
    scanned once for them and once more for the exact distinct counts, instead of once per
    report. The aggregate is checkpointed to the shared folder, so the reports re-read its few
    hundred rows rather than recomputing it, and losing an executor does not send them back to
    the raw table.
    """
    totals_by_key = checkpointed(study_totals(txns))

    def by(key: str) -> DataFrame:
        return totals_by_key.filter(F.col("dimension") == key)

    def long(report: str, df: DataFrame, key: str, metrics: list[str]) -> DataFrame:
        entries = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
                            for m in metrics])
        return df.select(F.lit(report).alias("report"), F.col(key).cast("string").alias("key"),
                         F.inline(entries))

    on_total = F.col("dimension") == "total"
    on_flag = F.col("dimension") == "is_international"
    y = F.coalesce("is_international", F.lit(0))
    totals = totals_by_key.filter(on_total | on_flag).agg(
        F.sum(F.when(on_total, F.col("n_amt"))).alias("count"),
        F.sum(F.when(on_total, F.col("s"))).cast("decimal(30,2)").alias("_s"),
        F.sum(F.when(on_total, F.col("s2"))).alias("_s2"),
        F.min(F.when(on_total, F.col("lo"))).alias("min"),
        F.max(F.when(on_total, F.col("hi"))).alias("max"),
        F.sum(F.when(on_total, F.col("n"))).alias("_n"),
        F.sum(F.when(on_flag, F.coalesce("s", F.lit(0)) * y)).alias("_sxy"),
        F.sum(F.when(on_flag, F.col("n") * y)).alias("_sy"),
        F.sum(F.when(on_flag, F.col("n") * y * y)).alias("_syy"))
    n_amt = F.col("count").cast("decimal(20,0)")
    var = F.try_divide(F.col("_s2") - F.try_divide(F.col("_s") * F.col("_s"), n_amt),
                       n_amt - F.lit(1))
    n = F.col("_n").cast("decimal(20,0)")
    cov = n * F.col("_sxy") - F.col("_s") * F.col("_sy")
    vx = n * F.col("_s2") - F.col("_s") * F.col("_s")
    vy = n * F.col("_syy") - F.col("_sy") * F.col("_sy")
    summary = totals.select(
        F.col("count").cast("double").alias("count"),
        F.try_divide(F.col("_s"), n_amt).cast("double").alias("mean"),
        F.when(F.col("count") > 1, F.sqrt(var.cast("double"))).alias("stddev"),
        "min", "max",
        F.try_divide(cov.cast("double"), F.sqrt(vx.cast("double") * vy.cast("double")))
        .alias("correlation"),
        F.lit(None).cast("string").alias("k"))
    describe = summary.select(F.inline(F.array(*[
        F.struct(F.lit(m).alias("summary"), F.col(m).alias("amount"))
        for m in ("count", "mean", "stddev", "min", "max")])))

    by_cat = by("merchant_category").select(
        "merchant_category", F.col("n").alias("count"), _mean_of().alias("avg_spend"),
        round_half_up("s").alias("total_spend"))
    share = with_share_of_total(by("channel").select("channel", F.col("s").alias("_spend")),
                                "_spend", "spend_share_pct").select(
        "channel", round_half_up("_spend").alias("total_spend"), "spend_share_pct")
    by_hour = by("txn_hour").select("txn_hour", _mean_of().alias("avg_amount"),
                                    F.col("n").alias("txn_count"))
    by_branch = by("branch_id").select("branch_id", round_half_up("s").alias("total_spend"),
                                       F.col("n").alias("txn_count"))

    def spend_by(key: str) -> DataFrame:
        return by(key).select(key, round_half_up("s").alias("total_spend"))

    parts = [
        long("profile_amount", describe, "summary", ["amount"]),
        long("top_categories", top_k(by_cat, [F.desc("count"), F.asc_nulls_first("merchant_category")], 10),
             "merchant_category", ["count"]),
        long("channel_share", share, "channel", ["total_spend", "spend_share_pct"]),
        long("international_spend", spend_by("is_international"), "is_international",
             ["total_spend"]),
        long("top_category_avg", top_k(by_cat, [F.desc_nulls_last("avg_spend"),
                                                F.asc_nulls_first("merchant_category")], 10),
             "merchant_category", ["avg_spend"]),
        long("hourly_profile", by_hour, "txn_hour", ["avg_amount", "txn_count"]),
        long("weekday_spend", spend_by("day_of_week"), "day_of_week", ["total_spend"]),
        long("top_branches", top_k(by_branch, [F.desc_nulls_last("total_spend"),
                                               F.asc_nulls_first("branch_id")], 10),
             "branch_id", ["total_spend", "txn_count"]),
        long("category_spend", by_cat, "merchant_category", ["total_spend"]),
        long("channel_spend", share, "channel", ["total_spend"]),
        long("hourly_counts", by_hour, "txn_hour", ["txn_count"]),
        long("amount_intl_corr", summary, "k", ["correlation"]),
        long("distinct_counts", distinct_counts(txns).withColumn("k", F.lit(None)), "k",
             ["unique_txns", "unique_customers", "merchant_categories", "channels", "branches"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- jobs over a source folder --------------------------------------------------------------

def preview_job(spark: SparkSession, base: str) -> DataFrame:
    return preview_rows(_txns(spark, base))


def describe_amount_job(spark: SparkSession, base: str) -> DataFrame:
    return describe_amount(_txns(spark, base))


def distinct_counts_job(spark: SparkSession, base: str) -> DataFrame:
    return distinct_counts(_txns(spark, base))


def approx_distinct_counts_job(spark: SparkSession, base: str) -> DataFrame:
    return approx_distinct_counts(_txns(spark, base))


def top_categories_job(spark: SparkSession, base: str) -> DataFrame:
    return top_categories(_txns(spark, base))


def channel_share_job(spark: SparkSession, base: str) -> DataFrame:
    return channel_share(_txns(spark, base))


def international_spend_job(spark: SparkSession, base: str) -> DataFrame:
    return international_spend(_txns(spark, base))


def top_category_avg_job(spark: SparkSession, base: str) -> DataFrame:
    return top_category_avg(_txns(spark, base))


def parse_timestamps_job(spark: SparkSession, base: str) -> DataFrame:
    return parse_timestamps(_txns(spark, base))


def hourly_profile_job(spark: SparkSession, base: str) -> DataFrame:
    return hourly_profile(_txns(spark, base))


def weekday_spend_job(spark: SparkSession, base: str) -> DataFrame:
    return weekday_spend(_txns(spark, base))


def top_branches_job(spark: SparkSession, base: str) -> DataFrame:
    return top_branches(_txns(spark, base))


def amount_intl_corr_job(spark: SparkSession, base: str) -> DataFrame:
    return amount_intl_corr(_txns(spark, base))


def category_spend_job(spark: SparkSession, base: str) -> DataFrame:
    return category_spend(_txns(spark, base))


def channel_spend_job(spark: SparkSession, base: str) -> DataFrame:
    return channel_spend(_txns(spark, base))


def hourly_counts_job(spark: SparkSession, base: str) -> DataFrame:
    return hourly_counts(_txns(spark, base))


def channel_international_rollup_job(spark: SparkSession, base: str) -> DataFrame:
    return channel_international_rollup(_txns(spark, base))


def customer_segments_job(spark: SparkSession, base: str) -> DataFrame:
    return customer_segments(_txns(spark, base))


def customer_monthly_spend_job(spark: SparkSession, base: str) -> DataFrame:
    return customer_monthly_spend(_txns(spark, base))


def top_customers_job(spark: SparkSession, base: str) -> DataFrame:
    return top_customers(_txns(spark, base))


def digital_share_job(spark: SparkSession, base: str) -> DataFrame:
    return digital_share(_txns(spark, base))


def channel_month_spend_job(spark: SparkSession, base: str) -> DataFrame:
    return channel_month_spend(_txns(spark, base))


def region_spend_job(spark: SparkSession, base: str) -> DataFrame:
    return region_spend(_txns(spark, base), read_source(spark, base, "branch_directory"))


def amount_percentiles_job(spark: SparkSession, base: str) -> DataFrame:
    return amount_percentiles(_txns(spark, base))


def daily_rolling_spend_job(spark: SparkSession, base: str) -> DataFrame:
    return daily_rolling_spend(_txns(spark, base))


def customer_transaction_analysis_job(spark: SparkSession, base: str) -> DataFrame:
    return customer_transaction_analysis(_txns(spark, base))


# --- DuckDB statements of the same results --------------------------------------------------

_PARSED = f"(SELECT *, {dparse('txn_timestamp')} AS txn_time FROM customer_transactions)"
_UNIQUE = "(SELECT * FROM customer_transactions QUALIFY row_number() OVER (PARTITION BY transaction_id) = 1)"

DISTINCT_COUNTS_SQL = """
SELECT count(DISTINCT transaction_id) AS unique_txns, count(DISTINCT customer_id) AS unique_customers,
       count(DISTINCT merchant_category) AS merchant_categories, count(DISTINCT channel) AS channels,
       count(DISTINCT branch_id) AS branches
FROM customer_transactions
"""

TOP_CATEGORIES_SQL = """
SELECT merchant_category, count(*) AS count FROM customer_transactions
GROUP BY merchant_category ORDER BY count DESC, merchant_category ASC NULLS FIRST LIMIT 10
"""

CHANNEL_SHARE_SQL = f"""
WITH g AS (SELECT channel, sum(amount::DECIMAL(18,2)) AS s FROM customer_transactions GROUP BY channel),
     t AS (SELECT sum(s) AS total FROM g)
SELECT channel, round(s, 2)::DOUBLE AS total_spend,
       round(s * 100 / NULLIF(total, 0), 2)::DOUBLE AS spend_share_pct
FROM g, t ORDER BY total_spend DESC NULLS LAST
"""

INTERNATIONAL_SPEND_SQL = f"""
SELECT is_international, {dsum('amount')} AS total_spend FROM customer_transactions
GROUP BY is_international ORDER BY is_international NULLS FIRST
"""

TOP_CATEGORY_AVG_SQL = f"""
SELECT merchant_category, {dmean('amount')} AS avg_spend FROM customer_transactions
GROUP BY merchant_category ORDER BY avg_spend DESC NULLS LAST, merchant_category ASC NULLS FIRST LIMIT 10
"""

PARSE_TIMESTAMPS_SQL = f"""
SELECT transaction_id, txn_timestamp, {dparse('txn_timestamp')} AS txn_time FROM customer_transactions
"""

HOURLY_PROFILE_SQL = f"""
SELECT hour(txn_time)::INTEGER AS txn_hour, {dmean('amount')} AS avg_amount, count(*) AS txn_count
FROM {_PARSED} GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

WEEKDAY_SPEND_SQL = f"""
SELECT (dayofweek(txn_time) + 1)::INTEGER AS day_of_week, {dsum('amount')} AS total_spend
FROM {_PARSED} GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

TOP_BRANCHES_SQL = f"""
SELECT branch_id, {dsum('amount')} AS total_spend, count(*) AS txn_count FROM customer_transactions
GROUP BY branch_id ORDER BY total_spend DESC NULLS LAST, branch_id ASC NULLS FIRST LIMIT 10
"""

AMOUNT_INTL_CORR_SQL = """
SELECT CASE WHEN isnan(c) THEN NULL ELSE c END AS correlation FROM (
  SELECT regr_sxy(coalesce(is_international, 0)::DOUBLE, coalesce(amount, 0))
         / NULLIF(sqrt(regr_sxx(coalesce(is_international, 0)::DOUBLE, coalesce(amount, 0))
                       * regr_syy(coalesce(is_international, 0)::DOUBLE, coalesce(amount, 0))), 0) AS c
  FROM customer_transactions)
"""

CATEGORY_SPEND_SQL = f"""
SELECT merchant_category, {dsum('amount')} AS total_spend FROM customer_transactions
GROUP BY merchant_category ORDER BY total_spend DESC NULLS LAST
"""

CHANNEL_SPEND_SQL = f"""
SELECT channel, {dsum('amount')} AS total_spend FROM customer_transactions
GROUP BY channel ORDER BY total_spend DESC NULLS LAST
"""

HOURLY_COUNTS_SQL = f"""
SELECT hour(txn_time)::INTEGER AS txn_hour, count(*) AS txn_count FROM {_PARSED}
GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

CHANNEL_INTERNATIONAL_ROLLUP_SQL = f"""
SELECT CASE grouping(channel, is_international) WHEN 0 THEN 'detail' WHEN 1 THEN 'channel' ELSE 'all' END AS level,
       channel, is_international, count(*) AS txn_count, {dsum('amount')} AS total_spend
FROM customer_transactions GROUP BY ROLLUP (channel, is_international)
"""

CUSTOMER_SEGMENTS_SQL = f"""
WITH u AS (SELECT *, {dparse('txn_timestamp')} AS txn_time FROM {_UNIQUE}),
c AS (SELECT customer_id, count(*) AS txn_count, sum(amount::DECIMAL(18,2))::DOUBLE AS total_spend,
             max(txn_time) AS last_txn_time FROM u GROUP BY customer_id),
q AS (SELECT quantile_cont(total_spend, 1/3) AS p1, quantile_cont(total_spend, 2/3) AS p2 FROM c),
m AS (SELECT max(txn_time) AS latest FROM u)
SELECT customer_id, txn_count, total_spend, last_txn_time,
       floor(epoch_us(latest - last_txn_time) / 86400000000)::INTEGER AS recency_days,
       CASE WHEN total_spend IS NULL THEN NULL WHEN total_spend <= p1 THEN 'Low'
            WHEN total_spend > p2 THEN 'High' ELSE 'Mid' END AS segment
FROM c, q, m
"""

CUSTOMER_MONTHLY_SPEND_SQL = f"""
WITH u AS (SELECT *, {dparse('txn_timestamp')} AS txn_time FROM {_UNIQUE})
SELECT customer_id, strftime(txn_time, '%Y-%m') AS month, count(*) AS txn_count,
       {dsum('amount')} AS total_spend
FROM u WHERE txn_time IS NOT NULL GROUP BY 1, 2
"""

TOP_CUSTOMERS_SQL = f"""
WITH c AS (SELECT customer_id, sum(amount::DECIMAL(18,2)) AS s, count(*) AS txn_count
           FROM {_UNIQUE} GROUP BY customer_id HAVING count(amount) > 0)
SELECT row_number() OVER (ORDER BY s DESC, customer_id)::INTEGER AS rank, customer_id,
       round(s, 2)::DOUBLE AS total_spend, txn_count
FROM c ORDER BY s DESC, customer_id LIMIT 100
"""

DIGITAL_SHARE_SQL = f"""
WITH g AS (SELECT CASE WHEN lower(trim(channel)) IN ('mobile', 'online', 'wallet') THEN 'Digital'
                       ELSE 'Other' END AS channel_group, amount FROM {_UNIQUE}),
k AS (SELECT * FROM (VALUES ('Digital'), ('Other')) AS t(channel_group)),
s AS (SELECT k.channel_group, sum(g.amount::DECIMAL(18,2)) AS s
      FROM k LEFT JOIN g ON g.channel_group = k.channel_group GROUP BY k.channel_group),
t AS (SELECT sum(s) AS total FROM s)
SELECT channel_group, round(s, 2)::DOUBLE AS total_spend,
       round(s * 100 / NULLIF(total, 0), 2)::DOUBLE AS spend_share_pct FROM s, t
"""

CHANNEL_MONTH_SPEND_SQL = f"""
WITH u AS (SELECT *, {dparse('txn_timestamp')} AS txn_time FROM {_UNIQUE}),
g AS (SELECT CASE lower(trim(channel)) WHEN 'pos' THEN 'POS' WHEN 'online' THEN 'Online'
                  WHEN 'mobile' THEN 'Mobile' WHEN 'atm' THEN 'ATM' WHEN 'wallet' THEN 'Wallet'
                  ELSE trim(channel) END AS channel,
             strftime(txn_time, '%Y-%m') AS month, count(*) AS txn_count,
             count(DISTINCT customer_id) AS customers, sum(amount::DECIMAL(18,2)) AS s
      FROM u WHERE txn_time IS NOT NULL GROUP BY 1, 2)
SELECT channel, month, txn_count, customers, round(s, 2)::DOUBLE AS total_spend,
       round(s * 100 / NULLIF(sum(s) OVER (PARTITION BY month), 0), 2)::DOUBLE AS spend_share_pct
FROM g
"""

REGION_SPEND_SQL = f"""
SELECT d.Region, count(*) AS txn_count, count(DISTINCT u.customer_id) AS customers,
       {dsum('u.amount')} AS total_spend
FROM {_UNIQUE} u LEFT JOIN branch_directory d ON u.branch_id = d.branch_id GROUP BY d.Region
"""

DAILY_ROLLING_SPEND_SQL = f"""
WITH u AS (SELECT *, {dparse('txn_timestamp')} AS txn_time FROM {_UNIQUE}),
d AS (SELECT txn_time::DATE AS day, count(*) AS txn_count, sum(amount::DECIMAL(18,2)) AS s
      FROM u WHERE txn_time IS NOT NULL GROUP BY 1),
cal AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM d),
f AS (SELECT cal.day, coalesce(d.txn_count, 0) AS txn_count, coalesce(d.s, 0) AS s
      FROM cal LEFT JOIN d ON cal.day = d.day)
SELECT day, txn_count, round(s, 2)::DOUBLE AS day_spend,
       round(sum(s) OVER (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW), 2)::DOUBLE AS rolling_7d_spend
FROM f ORDER BY day
"""

DESCRIBE_AMOUNT_SQL = """
SELECT 'count' AS summary, count(amount)::DOUBLE AS amount FROM customer_transactions
UNION ALL SELECT 'mean', avg(amount) FROM customer_transactions
UNION ALL SELECT 'stddev', stddev_samp(amount) FROM customer_transactions
UNION ALL SELECT 'min', min(amount) FROM customer_transactions
UNION ALL SELECT 'max', max(amount) FROM customer_transactions
"""
