"""Branch performance review: KPIs, margins, rankings, trends and z-score grading.

Input is ``branch_performance``: reported lines with no key, where lines for the same branch,
product and month accumulate and some lines are resubmitted exactly. Reports here count all
lines as delivered. Branch names are compared exactly as stored.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from finlytics.functions.money import as_decimal, exact_sum, mean_half_up, round_half_up, sum_half_up
from finlytics.functions.rules import first_match
from finlytics.operators.profile import null_counts
from finlytics.operators.ranking import dedupe_on_key, top_k
from finlytics.operators.stats import zscores, zscores_of_few
from finlytics.plans.sqltext import dmean, dquot, dsum
from finlytics.sources.tables import read_source

TABLE = "branch_performance"
LOG = logging.getLogger(__name__)

# Grading thresholds on z-scores: profit below -1.5 or satisfaction below -1.0 is
# underperforming; profit above 1.5 and satisfaction above 1.0 is a top performer.
UNDER_PROFIT_Z, UNDER_SATISFACTION_Z = -1.5, -1.0
TOP_PROFIT_Z, TOP_SATISFACTION_Z = 1.5, 1.0

KPI_COLUMNS = ["Branch_Name", "Total_Revenue", "Total_Profit", "Avg_Satisfaction"]
VALID_MONTH = r"^[0-9]{4}-(0[1-9]|1[0-2])$"


def _kpis_by(lines: DataFrame, key: str) -> DataFrame:
    return lines.groupBy(key).agg(
        sum_half_up("Revenue").alias("Total_Revenue"),
        sum_half_up("Profit").alias("Total_Profit"),
        mean_half_up("Customer_Satisfaction").alias("Avg_Satisfaction"),
    )


def branch_kpis(lines: DataFrame) -> DataFrame:
    return _kpis_by(lines, "Branch_Name").orderBy(
        F.desc_nulls_last("Total_Profit"), F.asc_nulls_first("Branch_Name"))


def region_kpis(lines: DataFrame) -> DataFrame:
    return _kpis_by(lines, "Region").orderBy(
        F.desc_nulls_last("Total_Profit"), F.asc_nulls_first("Region"))


def margin_percent(profit: str = "Profit", revenue: str = "Revenue"):
    """Profit / Revenue * 100 in exact decimals, rounded half away from zero; NULL on 0."""
    return round_half_up(F.try_divide(as_decimal(profit) * F.lit(100), as_decimal(revenue)))


def profit_margin(lines: DataFrame) -> DataFrame:
    return lines.select("Branch_Name", "Revenue", "Profit",
                        margin_percent().alias("Profit_Margin_Percent"))


def avg_margin(lines: DataFrame) -> DataFrame:
    """Unweighted mean of the rounded line margins per branch (not total profit / revenue)."""
    return (profit_margin(lines).groupBy("Branch_Name")
            .agg(mean_half_up("Profit_Margin_Percent").alias("Avg_Profit_Margin"))
            .orderBy(F.desc_nulls_last("Avg_Profit_Margin"), F.asc_nulls_first("Branch_Name")))


def product_kpis(lines: DataFrame) -> DataFrame:
    return (lines.groupBy("Product_Type").agg(
        mean_half_up("Revenue").alias("Avg_Revenue"),
        mean_half_up("Profit").alias("Avg_Profit"),
        mean_half_up("Customer_Satisfaction").alias("Avg_Satisfaction"),
    ).orderBy(F.desc_nulls_last("Avg_Profit"), F.asc_nulls_first("Product_Type")))


def top_profit(lines: DataFrame, k: int = 5) -> DataFrame:
    return top_k(_kpis_by(lines, "Branch_Name"),
                 [F.desc_nulls_last("Total_Profit"), F.asc_nulls_first("Branch_Name")], k)


def low_satisfaction(lines: DataFrame, k: int = 5) -> DataFrame:
    return top_k(_kpis_by(lines, "Branch_Name"),
                 [F.asc_nulls_first("Avg_Satisfaction"), F.asc_nulls_first("Branch_Name")], k)


def monthly_trend(lines: DataFrame) -> DataFrame:
    return (lines.groupBy("Month").agg(sum_half_up("Revenue").alias("Total_Revenue"),
                                       sum_half_up("Profit").alias("Total_Profit"))
            .orderBy(F.asc_nulls_first("Month")))


def branch_zscores(lines: DataFrame) -> DataFrame:
    """Branch KPIs plus z-scores of the rounded total profit and mean satisfaction.

    KPIs, moments and grades come from one read of the lines, so that they always agree.
    """
    return zscores_of_few(_kpis_by(lines, "Branch_Name"),
                          {"Total_Profit": "Profit_ZScore", "Avg_Satisfaction": "Satisfaction_ZScore"})


def _underperforming():
    return ((F.col("Profit_ZScore") < UNDER_PROFIT_Z)
            | (F.col("Satisfaction_ZScore") < UNDER_SATISFACTION_Z))


def underperformers(lines: DataFrame) -> DataFrame:
    return branch_zscores(lines).filter(_underperforming()).withColumn(
        "Performance_Status", F.lit("Underperforming"))


def performance_status():
    """Underperforming, else Top Performer, else Average; NULL comparisons are false."""
    top = (F.col("Profit_ZScore") > TOP_PROFIT_Z) & (F.col("Satisfaction_ZScore") > TOP_SATISFACTION_Z)
    return first_match([(_underperforming(), "Underperforming"), (top, "Top Performer")], "Average")


def performance_review(lines: DataFrame) -> DataFrame:
    return branch_zscores(lines).withColumn("Performance_Status", performance_status())


def region_zscores(lines: DataFrame) -> DataFrame:
    per_branch = lines.groupBy("Region", "Branch_Name").agg(
        sum_half_up("Profit").alias("Total_Profit"),
        mean_half_up("Customer_Satisfaction").alias("Avg_Satisfaction"),
    )
    return zscores(per_branch,
                   {"Total_Profit": "Profit_ZScore", "Avg_Satisfaction": "Satisfaction_ZScore"},
                   by=["Region"])


def month_over_month(lines: DataFrame) -> DataFrame:
    """Monthly revenue per branch beside the preceding calendar month's revenue.

    The previous month is found by an equi-join on (branch, month - 1) over the monthly
    aggregate, so a gap month gives NULL rather than the last month that had lines.
    """
    valid = lines.filter(F.col("Month").rlike(VALID_MONTH) & F.col("Branch_Name").isNotNull())
    monthly = valid.groupBy("Branch_Name", "Month").agg(exact_sum("Revenue").alias("_rev"))
    month_date = F.to_date(F.concat(F.col("Month"), F.lit("-01")), "yyyy-MM-dd")
    cur = monthly.withColumn("_prev_key", F.add_months(month_date, -1))
    prev = monthly.select(F.col("Branch_Name").alias("_pb"),
                          F.to_date(F.concat(F.col("Month"), F.lit("-01")), "yyyy-MM-dd").alias("_pm"),
                          F.col("_rev").alias("_prev_rev"))
    joined = cur.join(prev, (cur["Branch_Name"] == prev["_pb"]) & (cur["_prev_key"] == prev["_pm"]),
                      "left")
    growth = F.try_divide((F.col("_rev") - F.col("_prev_rev")) * F.lit(100), F.col("_prev_rev"))
    return joined.select("Branch_Name", "Month", round_half_up("_rev").alias("revenue"),
                         round_half_up("_prev_rev").alias("prev_revenue"),
                         round_half_up(growth).alias("growth_pct"))


def directory_reconciliation(lines: DataFrame, directory: DataFrame) -> DataFrame:
    """Every branch name of either side with its line count, directory code and match status."""
    reported = (lines.filter(F.col("Branch_Name").isNotNull()).groupBy("Branch_Name")
                .agg(F.count(F.lit(1)).alias("performance_lines")))
    listed = directory.groupBy("Branch_Name").agg(F.min("branch_id").alias("branch_id"))
    joined = reported.join(listed, "Branch_Name", "full_outer")
    status = (F.when(F.col("performance_lines").isNotNull() & F.col("branch_id").isNotNull(), "matched")
              .when(F.col("performance_lines").isNotNull(), "only_in_performance")
              .otherwise("only_in_directory"))
    return joined.select("Branch_Name", "branch_id",
                         F.coalesce("performance_lines", F.lit(0)).cast("long").alias("performance_lines"),
                         status.alias("status"))


def customer_activity(directory: DataFrame, txns: DataFrame, lines: DataFrame) -> DataFrame:
    """Per directory branch: distinct customers and spend from transactions, reported results.

    Both sides are aggregated to one row per branch before joining, so the join inputs are
    bounded by the number of branches, not by the number of transactions.
    """
    uniq = dedupe_on_key(txns, "transaction_id")
    activity = uniq.groupBy("branch_id").agg(
        F.count_distinct("customer_id").alias("_customers"), exact_sum("amount").alias("_spend"))
    results = lines.groupBy("Branch_Name").agg(exact_sum("Revenue").alias("_rev"),
                                               exact_sum("Profit").alias("_profit"))
    joined = (directory.select("branch_id", "Branch_Name", "Region")
              .join(activity, "branch_id", "left")
              .join(results, "Branch_Name", "left"))
    customers = F.coalesce("_customers", F.lit(0)).cast("long")
    return joined.select(
        "branch_id", "Branch_Name", "Region", customers.alias("customers"),
        round_half_up("_spend").alias("txn_spend"), round_half_up("_rev").alias("total_revenue"),
        round_half_up("_profit").alias("total_profit"),
        F.when(F.col("_rev") != 0, F.try_divide(F.col("_rev").cast("double"), customers.cast("double")))
        .alias("revenue_per_customer"),
    )


def staff_productivity(directory: DataFrame, txns: DataFrame, lines: DataFrame) -> DataFrame:
    """Per directory branch: reported revenue and active customers per staff member.

    Revenue and profit come from all reported lines whose branch name matches the directory's
    after trimming outer spaces; active customers are the distinct customers of its
    transactions (replays count once). A missing or zero staff count gives NULL ratios. Each
    input is reduced to one row per branch before the joins, so the joins never see more rows
    than there are branches.
    """
    uniq = dedupe_on_key(txns, "transaction_id")
    customers = uniq.groupBy("branch_id").agg(F.count_distinct("customer_id").alias("_customers"))
    results = lines.groupBy(F.trim("Branch_Name").alias("_name")).agg(
        exact_sum("Revenue").alias("_rev"), exact_sum("Profit").alias("_profit"))
    joined = (directory.select("branch_id", "Branch_Name", "Region", "Branch_Status", "Staff_Count",
                               F.trim("Branch_Name").alias("_name"))
              .join(customers, "branch_id", "left")
              .join(results, "_name", "left"))
    staff = F.when(F.col("Staff_Count") > 0, F.col("Staff_Count"))
    active = F.coalesce("_customers", F.lit(0)).cast("long")
    return joined.select(
        "branch_id", "Branch_Name", "Region", "Branch_Status", "Staff_Count",
        active.alias("active_customers"), round_half_up("_rev").alias("total_revenue"),
        round_half_up("_profit").alias("total_profit"),
        round_half_up(F.try_divide(F.col("_rev"), staff)).alias("revenue_per_staff"),
        round_half_up(F.try_divide(F.col("_profit"), staff)).alias("profit_per_staff"),
        round_half_up(F.try_divide(active.cast("decimal(20,0)"), staff)).alias("customers_per_staff"),
    )


def profit_gaps(lines: DataFrame) -> DataFrame:
    """Each branch's profit per product against what all other branches earn on the same revenue.

    The margin of the others is the product's total without the branch. NULL where no other branch
    sells the product or where the others have no revenue. The window runs over a row per branch.
    """
    per = lines.dropna(subset=["Branch_Name", "Product_Type", "Revenue", "Profit"]).groupBy(
        F.trim("Branch_Name").alias("Branch_Name"), "Product_Type").agg(
        exact_sum("Revenue").alias("_revenue"), exact_sum("Profit").alias("_profit"))
    product = Window.partitionBy("Product_Type")

    def others(column: str) -> Column:
        return (F.sum(column).over(product) - F.col(column)).cast("double")

    margin = F.try_divide(others("_profit"), others("_revenue"))
    gap = F.col("_profit").cast("double") - F.col("peer_margin") * F.col("_revenue").cast("double")
    return per.withColumn("peer_margin", margin).select(
        "Branch_Name", "Product_Type", round_half_up("_revenue").alias("revenue"), round_half_up("_profit").alias("profit"),
        "peer_margin", round_half_up(gap).alias("profit_gap"))


# --- jobs over a source folder --------------------------------------------------------------

def _lines(spark: SparkSession, base: str) -> DataFrame:
    return read_source(spark, base, TABLE)


def branch_kpis_job(spark, base):
    return branch_kpis(_lines(spark, base))


def region_kpis_job(spark, base):
    return region_kpis(_lines(spark, base))


def profit_margin_job(spark, base):
    return profit_margin(_lines(spark, base))


def avg_margin_job(spark, base):
    return avg_margin(_lines(spark, base))


def product_kpis_job(spark, base):
    return product_kpis(_lines(spark, base))


def top_profit_job(spark, base):
    return top_profit(_lines(spark, base))


def low_satisfaction_job(spark, base):
    return low_satisfaction(_lines(spark, base))


def monthly_trend_job(spark, base):
    return monthly_trend(_lines(spark, base))


def branch_zscores_job(spark, base):
    return branch_zscores(_lines(spark, base))


def underperformers_job(spark, base):
    return underperformers(_lines(spark, base))


def region_zscores_job(spark, base):
    return region_zscores(_lines(spark, base))


def month_over_month_job(spark, base):
    return month_over_month(_lines(spark, base))


def directory_reconciliation_job(spark, base):
    return directory_reconciliation(_lines(spark, base), read_source(spark, base, "branch_directory"))


def customer_activity_job(spark, base):
    return customer_activity(read_source(spark, base, "branch_directory"),
                             read_source(spark, base, "customer_transactions"), _lines(spark, base))


def staff_productivity_job(spark, base):
    return staff_productivity(read_source(spark, base, "branch_directory"),
                              read_source(spark, base, "customer_transactions"), _lines(spark, base))


def profit_gaps_job(spark, base):
    return profit_gaps(read_source(spark, base, TABLE))


def performance_review_job(spark: SparkSession, base: str) -> DataFrame:
    """Grade every branch; first reports NULLs per input column (one pass) to the log."""
    lines = _lines(spark, base)
    report = null_counts(lines, TABLE).collect()
    LOG.info("branch_performance null counts: %s",
             {r["column_name"]: r["null_count"] for r in report})
    return performance_review(lines)


# --- DuckDB statements of the same results --------------------------------------------------

def _kpi_sql(key: str) -> str:
    return f"""
SELECT {key}, {dsum('Revenue')} AS Total_Revenue, {dsum('Profit')} AS Total_Profit,
       {dmean('Customer_Satisfaction')} AS Avg_Satisfaction
FROM branch_performance GROUP BY {key}"""


_MARGIN = "round(Profit::DECIMAL(18,2) * 100 / NULLIF(Revenue::DECIMAL(18,2), 0), 2)::DOUBLE"

BRANCH_KPIS_SQL = _kpi_sql("Branch_Name") + " ORDER BY Total_Profit DESC NULLS LAST"
REGION_KPIS_SQL = _kpi_sql("Region") + " ORDER BY Total_Profit DESC NULLS LAST"
PROFIT_MARGIN_SQL = f"SELECT Branch_Name, Revenue, Profit, {_MARGIN} AS Profit_Margin_Percent FROM branch_performance"
AVG_MARGIN_SQL = f"""
SELECT Branch_Name, {dmean('m')} AS Avg_Profit_Margin
FROM (SELECT Branch_Name, {_MARGIN} AS m FROM branch_performance) GROUP BY Branch_Name
ORDER BY Avg_Profit_Margin DESC NULLS LAST
"""
PRODUCT_KPIS_SQL = f"""
SELECT Product_Type, {dmean('Revenue')} AS Avg_Revenue, {dmean('Profit')} AS Avg_Profit,
       {dmean('Customer_Satisfaction')} AS Avg_Satisfaction
FROM branch_performance GROUP BY Product_Type ORDER BY Avg_Profit DESC NULLS LAST
"""
TOP_PROFIT_SQL = (f"SELECT * FROM ({_kpi_sql('Branch_Name')}) "
                  "ORDER BY Total_Profit DESC NULLS LAST, Branch_Name ASC NULLS FIRST LIMIT 5")
LOW_SATISFACTION_SQL = (f"SELECT * FROM ({_kpi_sql('Branch_Name')}) "
                        "ORDER BY Avg_Satisfaction ASC NULLS FIRST, Branch_Name ASC NULLS FIRST LIMIT 5")
MONTHLY_TREND_SQL = f"""
SELECT Month, {dsum('Revenue')} AS Total_Revenue, {dsum('Profit')} AS Total_Profit
FROM branch_performance GROUP BY Month ORDER BY Month NULLS FIRST
"""
_Z = f"""
WITH k AS ({_kpi_sql('Branch_Name')}),
m AS (SELECT avg(Total_Profit) AS mp, stddev_samp(Total_Profit) AS sp,
             avg(Avg_Satisfaction) AS ms, stddev_samp(Avg_Satisfaction) AS ss FROM k),
z AS (SELECT k.*, (Total_Profit - mp) / NULLIF(sp, 0) AS Profit_ZScore,
             (Avg_Satisfaction - ms) / NULLIF(ss, 0) AS Satisfaction_ZScore FROM k, m)"""
BRANCH_ZSCORES_SQL = _Z + " SELECT * FROM z"
UNDERPERFORMERS_SQL = _Z + """
SELECT *, 'Underperforming' AS Performance_Status FROM z
WHERE Profit_ZScore < -1.5 OR Satisfaction_ZScore < -1.0"""
PERFORMANCE_REVIEW_SQL = _Z + """
SELECT *, CASE WHEN Profit_ZScore < -1.5 OR Satisfaction_ZScore < -1.0 THEN 'Underperforming'
               WHEN Profit_ZScore > 1.5 AND Satisfaction_ZScore > 1.0 THEN 'Top Performer'
               ELSE 'Average' END AS Performance_Status FROM z"""
REGION_ZSCORES_SQL = f"""
WITH k AS (SELECT Region, Branch_Name, {dsum('Profit')} AS Total_Profit,
                  {dmean('Customer_Satisfaction')} AS Avg_Satisfaction
           FROM branch_performance GROUP BY Region, Branch_Name)
SELECT Region, Branch_Name, Total_Profit, Avg_Satisfaction,
  (Total_Profit - avg(Total_Profit) OVER w) / NULLIF(stddev_samp(Total_Profit) OVER w, 0) AS Profit_ZScore,
  (Avg_Satisfaction - avg(Avg_Satisfaction) OVER w) / NULLIF(stddev_samp(Avg_Satisfaction) OVER w, 0) AS Satisfaction_ZScore
FROM k WINDOW w AS (PARTITION BY Region)
"""
MONTH_OVER_MONTH_SQL = """
WITH m AS (SELECT Branch_Name, Month, sum(Revenue::DECIMAL(18,2)) AS rev,
                  strptime(Month || '-01', '%Y-%m-%d')::DATE AS d
           FROM branch_performance
           WHERE regexp_full_match(Month, '[0-9]{4}-(0[1-9]|1[0-2])') AND Branch_Name IS NOT NULL
           GROUP BY Branch_Name, Month)
SELECT a.Branch_Name, a.Month, round(a.rev, 2)::DOUBLE AS revenue, round(b.rev, 2)::DOUBLE AS prev_revenue,
       round((a.rev - b.rev) * 100 / NULLIF(b.rev, 0), 2)::DOUBLE AS growth_pct
FROM m a LEFT JOIN m b ON a.Branch_Name = b.Branch_Name AND b.d = (a.d - INTERVAL 1 MONTH)::DATE
"""
DIRECTORY_RECONCILIATION_SQL = """
WITH p AS (SELECT Branch_Name, count(*) AS n FROM branch_performance WHERE Branch_Name IS NOT NULL GROUP BY 1),
d AS (SELECT Branch_Name, min(branch_id) AS branch_id FROM branch_directory GROUP BY 1)
SELECT coalesce(p.Branch_Name, d.Branch_Name) AS Branch_Name, d.branch_id,
       coalesce(p.n, 0) AS performance_lines,
       CASE WHEN p.n IS NOT NULL AND d.branch_id IS NOT NULL THEN 'matched'
            WHEN p.n IS NOT NULL THEN 'only_in_performance' ELSE 'only_in_directory' END AS status
FROM p FULL OUTER JOIN d ON p.Branch_Name = d.Branch_Name
"""
CUSTOMER_ACTIVITY_SQL = """
WITH u AS (SELECT * FROM customer_transactions QUALIFY row_number() OVER (PARTITION BY transaction_id) = 1),
a AS (SELECT branch_id, count(DISTINCT customer_id) AS c, sum(amount::DECIMAL(18,2)) AS s FROM u GROUP BY 1),
r AS (SELECT Branch_Name, sum(Revenue::DECIMAL(18,2)) AS rev, sum(Profit::DECIMAL(18,2)) AS pr
      FROM branch_performance GROUP BY 1)
SELECT d.branch_id, d.Branch_Name, d.Region, coalesce(a.c, 0) AS customers,
       round(a.s, 2)::DOUBLE AS txn_spend, round(r.rev, 2)::DOUBLE AS total_revenue,
       round(r.pr, 2)::DOUBLE AS total_profit,
       NULLIF(r.rev, 0)::DOUBLE / NULLIF(coalesce(a.c, 0), 0) AS revenue_per_customer
FROM branch_directory d LEFT JOIN a ON d.branch_id = a.branch_id LEFT JOIN r ON d.Branch_Name = r.Branch_Name
"""
STAFF_PRODUCTIVITY_SQL = f"""
WITH u AS (SELECT * FROM customer_transactions QUALIFY row_number() OVER (PARTITION BY transaction_id) = 1),
a AS (SELECT branch_id, count(DISTINCT customer_id) AS c FROM u GROUP BY 1),
r AS (SELECT trim(Branch_Name) AS name, sum(Revenue::DECIMAL(18,2)) AS rev,
             sum(Profit::DECIMAL(18,2)) AS pr
      FROM branch_performance GROUP BY 1),
j AS (SELECT d.*, coalesce(a.c, 0) AS active, r.rev, r.pr,
             CASE WHEN d.Staff_Count > 0 THEN d.Staff_Count END AS staff
      FROM branch_directory d LEFT JOIN a ON d.branch_id = a.branch_id
      LEFT JOIN r ON trim(d.Branch_Name) = r.name)
SELECT branch_id, Branch_Name, Region, Branch_Status, Staff_Count, active AS active_customers,
       round(rev, 2)::DOUBLE AS total_revenue, round(pr, 2)::DOUBLE AS total_profit,
       {dquot('rev', 'staff')} AS revenue_per_staff, {dquot('pr', 'staff')} AS profit_per_staff,
       {dquot('active', 'staff')} AS customers_per_staff
FROM j
"""
PROFIT_GAPS_SQL = """
WITH b AS (SELECT trim(Branch_Name) AS Branch_Name, Product_Type, sum(Revenue::DECIMAL(18,2)) AS r, sum(Profit::DECIMAL(18,2)) AS p
           FROM branch_performance WHERE Branch_Name IS NOT NULL AND Product_Type IS NOT NULL
           AND Revenue IS NOT NULL AND Profit IS NOT NULL GROUP BY 1, 2),
o AS (SELECT a.*, (SELECT sum(c.p)::DOUBLE / nullif(sum(c.r), 0)::DOUBLE FROM b c
                   WHERE c.Product_Type = a.Product_Type AND c.Branch_Name <> a.Branch_Name) AS m FROM b a)
SELECT Branch_Name, Product_Type, r::DOUBLE AS revenue, p::DOUBLE AS profit, m AS peer_margin,
       round(p::DOUBLE - m * r::DOUBLE, 2) AS profit_gap
FROM o
"""
