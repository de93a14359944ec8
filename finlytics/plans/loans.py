"""Loan portfolio analysis over ``loan_applications`` (one row per closed loan).

``loan_status`` is the outcome: 1 = defaulted, 0 = repaid. Nothing in these reports is
rounded. Category text is grouped exactly as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finlytics.functions.rules import band, safe_ratio
from finlytics.operators.metrics import binary_metrics, confusion_counts, exact_auc_frame
from finlytics.operators.stats import correlation_matrix, exact_quantiles
from finlytics.sources.tables import LOAN_APPLICATIONS, read_source

TABLE = "loan_applications"
LABEL = "loan_status"
NUMERIC_FEATURES = ["loan_amount", "term", "interest_rate", "annual_income", "credit_score",
                    "employment_length", "dti", "delinq_2yrs", "revol_util", "total_acc"]
CATEGORY_FEATURES = ["home_ownership", "purpose"]

# Amount bands (upper edges exclusive) and income bands; a NULL falls to the last band.
AMOUNT_EDGES, AMOUNT_LABELS = (10000, 30000), ("Low", "Medium", "High")
INCOME_EDGES, INCOME_LABELS = (40000, 80000), ("Low Income", "Mid Income", "High Income")
# Income-to-loan ratio bands: below 2 Low, below 5 Medium, else High; NULL ratio stays NULL.
RATIO_EDGES, RATIO_LABELS = (2, 5), ("Low", "Medium", "High")
# Stand-in default score used to check the ranking and class metrics exactly.
STAND_IN_CUTOFF = 550


def status_counts(loans: DataFrame) -> DataFrame:
    return loans.groupBy(LABEL).agg(F.count(F.lit(1)).alias("Total Loans"))


def status_averages(loans: DataFrame) -> DataFrame:
    return loans.groupBy(LABEL).agg(
        F.avg("loan_amount").alias("Avg_Loan_Amount"), F.avg("annual_income").alias("Avg_Income"),
        F.avg("credit_score").alias("Avg_Credit_Score"))


def cross_count(loans: DataFrame, key: str) -> DataFrame:
    """Long-form count of ``key`` against the outcome; absent pairs give no row."""
    return (loans.groupBy(key, LABEL).agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.asc_nulls_first(key), LABEL))


def ownership_by_status(loans: DataFrame) -> DataFrame:
    return cross_count(loans, "home_ownership")


def purpose_by_status(loans: DataFrame) -> DataFrame:
    return cross_count(loans, "purpose")


def amount_brackets(loans: DataFrame) -> DataFrame:
    return (loans.groupBy(band(F.col("loan_amount"), AMOUNT_EDGES, AMOUNT_LABELS).alias("loan_bracket"),
                          LABEL)
            .agg(F.count(F.lit(1)).alias("count")).orderBy("loan_bracket", LABEL))


def income_brackets(loans: DataFrame) -> DataFrame:
    return (loans.groupBy(band(F.col("annual_income"), INCOME_EDGES, INCOME_LABELS)
                          .alias("income_bracket"), LABEL)
            .agg(F.count(F.lit(1)).alias("count")).orderBy("income_bracket", LABEL))


def risk_factors(loans: DataFrame) -> DataFrame:
    return loans.groupBy(LABEL).agg(
        F.avg("interest_rate").alias("Avg_Interest_Rate"),
        F.avg("credit_score").alias("Avg_Credit_Score"),
        F.avg("dti").alias("Avg_DTI"),
        F.avg("revol_util").alias("Avg_Revolving_Utilization"))


def corr_matrix(loans: DataFrame) -> DataFrame:
    return correlation_matrix(loans, NUMERIC_FEATURES + [LABEL])


def income_ratio(loans: DataFrame) -> DataFrame:
    ratio = safe_ratio(F.col("annual_income"), F.col("loan_amount"))
    ratio_band = F.when(ratio.isNotNull(), band(ratio, RATIO_EDGES, RATIO_LABELS))
    return loans.groupBy(ratio_band.alias("ratio_band")).agg(
        F.count(F.lit(1)).alias("loans"), F.count(F.when(F.col(LABEL) == 1, 1)).alias("defaults")
    ).withColumn("default_rate", F.col("defaults") / F.col("loans"))


def clean_applications(loans: DataFrame) -> DataFrame:
    """Fill numeric gaps with the column median and category gaps with 'Unknown'.

    Medians of all numeric columns come from one exact-quantile job over the columns stacked
    in long form (column name as the group), so no column's values meet in one task.
    """
    kept = loans.filter(F.col("loan_id").isNotNull() & F.col(LABEL).isNotNull())
    fill_cols = [c for c in NUMERIC_FEATURES]
    stacked = loans.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value"))
        for c in fill_cols])))
    medians = exact_quantiles(stacked, "value", [0.5], by=["column_name"], names=["median"])
    wide = medians.agg(*[F.max(F.when(F.col("column_name") == c, F.col("median"))).alias(f"_med_{c}")
                         for c in fill_cols]).withColumn("_k", F.lit(0))
    joined = kept.withColumn("_k", F.lit(0)).join(F.broadcast(wide), "_k")
    types = {f.name: f.dataType for f in LOAN_APPLICATIONS.fields}
    out = []
    for f in LOAN_APPLICATIONS.fields:
        c = f.name
        if c in fill_cols:
            med = F.col(f"_med_{c}")
            if types[c].typeName() in ("integer", "long"):
                med = F.round(med, 0)
            out.append(F.coalesce(F.col(c), med.cast(types[c])).alias(c))
        elif c in CATEGORY_FEATURES:
            out.append(F.coalesce(F.col(c), F.lit("Unknown")).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def stand_in_scores(loans: DataFrame) -> DataFrame:
    """The fixed stand-in score 850 - credit_score + 5 * dti and its 0/1 prediction."""
    score = F.lit(850) - F.col("credit_score") + F.lit(5) * F.col("dti")
    return (loans.select(LABEL, score.cast("double").alias("score"))
            .filter(F.col("score").isNotNull())
            .withColumn("prediction", (F.col("score") > STAND_IN_CUTOFF).cast("double")))


def score_auc(loans: DataFrame) -> DataFrame:
    return exact_auc_frame(stand_in_scores(loans), "score", LABEL)


def score_class_metrics(loans: DataFrame) -> DataFrame:
    return binary_metrics(stand_in_scores(loans), LABEL, "prediction")


def score_confusion(loans: DataFrame) -> DataFrame:
    return confusion_counts(stand_in_scores(loans), LABEL, "prediction")


# --- jobs over a source folder --------------------------------------------------------------

def _loans(spark: SparkSession, base: str) -> DataFrame:
    return read_source(spark, base, TABLE)


def status_counts_job(spark, base):
    return status_counts(_loans(spark, base))


def status_averages_job(spark, base):
    return status_averages(_loans(spark, base))


def ownership_by_status_job(spark, base):
    return ownership_by_status(_loans(spark, base))


def purpose_by_status_job(spark, base):
    return purpose_by_status(_loans(spark, base))


def amount_brackets_job(spark, base):
    return amount_brackets(_loans(spark, base))


def income_brackets_job(spark, base):
    return income_brackets(_loans(spark, base))


def risk_factors_job(spark, base):
    return risk_factors(_loans(spark, base))


def corr_matrix_job(spark, base):
    return corr_matrix(_loans(spark, base))


def income_ratio_job(spark, base):
    return income_ratio(_loans(spark, base))


def clean_applications_job(spark, base):
    return clean_applications(_loans(spark, base))


def score_auc_job(spark, base):
    return score_auc(_loans(spark, base))


def score_class_metrics_job(spark, base):
    return score_class_metrics(_loans(spark, base))


def score_confusion_job(spark, base):
    return score_confusion(_loans(spark, base))


# --- DuckDB statements of the same results --------------------------------------------------

STATUS_COUNTS_SQL = 'SELECT loan_status, count(*) AS "Total Loans" FROM loan_applications GROUP BY 1'
STATUS_AVERAGES_SQL = """
SELECT loan_status, avg(loan_amount) AS Avg_Loan_Amount, avg(annual_income) AS Avg_Income,
       avg(credit_score) AS Avg_Credit_Score FROM loan_applications GROUP BY 1
"""
OWNERSHIP_BY_STATUS_SQL = """
SELECT home_ownership, loan_status, count(*) AS count FROM loan_applications GROUP BY 1, 2
ORDER BY 1 NULLS FIRST, 2
"""
PURPOSE_BY_STATUS_SQL = """
SELECT purpose, loan_status, count(*) AS count FROM loan_applications GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2
"""
AMOUNT_BRACKETS_SQL = """
SELECT CASE WHEN loan_amount < 10000 THEN 'Low' WHEN loan_amount < 30000 THEN 'Medium' ELSE 'High' END AS loan_bracket,
       loan_status, count(*) AS count FROM loan_applications GROUP BY 1, 2 ORDER BY 1, 2
"""
INCOME_BRACKETS_SQL = """
SELECT CASE WHEN annual_income < 40000 THEN 'Low Income' WHEN annual_income < 80000 THEN 'Mid Income'
            ELSE 'High Income' END AS income_bracket,
       loan_status, count(*) AS count FROM loan_applications GROUP BY 1, 2 ORDER BY 1, 2
"""
RISK_FACTORS_SQL = """
SELECT loan_status, avg(interest_rate) AS Avg_Interest_Rate, avg(credit_score) AS Avg_Credit_Score,
       avg(dti) AS Avg_DTI, avg(revol_util) AS Avg_Revolving_Utilization FROM loan_applications GROUP BY 1
"""
_FEATURES = NUMERIC_FEATURES + [LABEL]
_COMPLETE = ("(SELECT * FROM loan_applications WHERE "
             + " AND ".join(f"{c} IS NOT NULL" for c in _FEATURES) + ")")
CORR_MATRIX_SQL = "\nUNION ALL\n".join(
    f"SELECT '{a}' AS row_feature, '{b}' AS col_feature, "
    + (f"CASE WHEN var_samp({a}) > 0 THEN 1.0 END::DOUBLE AS correlation FROM {_COMPLETE}" if a == b else
       f"regr_sxy({b}, {a}) / NULLIF(sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a})), 0) AS correlation "
       f"FROM {_COMPLETE}")
    for a in _FEATURES for b in _FEATURES)
INCOME_RATIO_SQL = """
SELECT CASE WHEN r IS NULL THEN NULL WHEN r < 2 THEN 'Low' WHEN r < 5 THEN 'Medium' ELSE 'High' END AS ratio_band,
       count(*) AS loans, count(*) FILTER (WHERE loan_status = 1) AS defaults,
       (count(*) FILTER (WHERE loan_status = 1))::DOUBLE / count(*) AS default_rate
FROM (SELECT *, annual_income / NULLIF(loan_amount, 0) AS r FROM loan_applications) GROUP BY 1
"""
CLEAN_APPLICATIONS_SQL = "SELECT loan_id, " + ", ".join(
    (f"coalesce({c}, (SELECT round(median({c})) FROM loan_applications))::INTEGER AS {c}"
     if dict((f.name, f.dataType.typeName()) for f in LOAN_APPLICATIONS.fields)[c] == "integer"
     else f"coalesce({c}, (SELECT median({c}) FROM loan_applications)) AS {c}")
    for c in NUMERIC_FEATURES
) + """, coalesce(home_ownership, 'Unknown') AS home_ownership, coalesce(purpose, 'Unknown') AS purpose,
       loan_status FROM loan_applications WHERE loan_id IS NOT NULL AND loan_status IS NOT NULL"""
_STAND_IN = """(SELECT loan_status, (850 - credit_score + 5 * dti)::DOUBLE AS score,
                       CASE WHEN 850 - credit_score + 5 * dti > 550 THEN 1.0 ELSE 0.0 END AS prediction
                FROM loan_applications WHERE 850 - credit_score + 5 * dti IS NOT NULL)"""
SCORE_AUC_SQL = f"""
WITH s AS {_STAND_IN},
r AS (SELECT loan_status, rank() OVER (ORDER BY score) + (count(*) OVER (PARTITION BY score) - 1) / 2.0 AS mid_rank
      FROM s),
t AS (SELECT sum(mid_rank) FILTER (WHERE loan_status = 1) AS rank_sum,
             count(*) FILTER (WHERE loan_status = 1) AS p, count(*) FILTER (WHERE loan_status = 0) AS n FROM r)
SELECT CASE WHEN p > 0 AND n > 0 THEN (rank_sum - p * (p + 1) / 2.0) / (p * n) END::DOUBLE AS auc FROM t
"""
SCORE_CLASS_METRICS_SQL = f"""
WITH s AS {_STAND_IN},
c AS (SELECT count(*) AS n,
             count(*) FILTER (WHERE loan_status = 1 AND prediction = 1) AS tp,
             count(*) FILTER (WHERE loan_status = 0 AND prediction = 1) AS fp,
             count(*) FILTER (WHERE loan_status = 0 AND prediction = 0) AS tn,
             count(*) FILTER (WHERE loan_status = 1 AND prediction = 0) AS fn FROM s)
SELECT (tp + tn)::DOUBLE / n AS accuracy,
       ((tp + fn) * coalesce(tp::DOUBLE / NULLIF(tp + fp, 0), 0) + (tn + fp) * coalesce(tn::DOUBLE / NULLIF(tn + fn, 0), 0)) / n AS weighted_precision,
       ((tp + fn) * coalesce(tp::DOUBLE / NULLIF(tp + fn, 0), 0) + (tn + fp) * coalesce(tn::DOUBLE / NULLIF(tn + fp, 0), 0)) / n AS weighted_recall,
       coalesce(tp::DOUBLE / NULLIF(tp + fp, 0), 0) AS precision_default,
       tp::DOUBLE / NULLIF(tp + fn, 0) AS recall_default
FROM c
"""
SCORE_CONFUSION_SQL = f"""
SELECT loan_status, prediction, count(*) AS count FROM {_STAND_IN} GROUP BY 1, 2 ORDER BY 1, 2
"""
