"""Predictive models: loan default (logistic regression and random forest), card fraud
classification, unsupervised payment anomaly scores and customer behaviour clusters.

Fitted models are saved below the shared folder named by ``spark.checkpoint.dir`` and keyed by
the source location, so a scoring job loads exactly the model fitted on its own data.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml import Pipeline
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from finlytics.functions.geo import haversine_km
from finlytics.functions.money import exact_sum
from finlytics.functions.timecols import utc_hour
from finlytics.operators.metrics import binary_metrics, confusion_counts, exact_auc
from finlytics.operators.ml import (
    feature_stages,
    fit_forest,
    fit_logistic,
    hash_split,
    feature_slots,
    positive_probability,
)
from finlytics.operators.ranking import dedupe_on_key
from finlytics.operators.sequence import with_prefix_totals, with_previous, with_trailing_counts
from finlytics.operators.stats import top_share_threshold
from finlytics.plans.loans import CATEGORY_FEATURES, LABEL, NUMERIC_FEATURES
from finlytics.sources.tables import read_source, source_path
from finlytics.workspace import area, checkpointed, path_exists, source_tag

LOAN_TABLE = "loan_applications"
MODEL_NAMES = {"logistic_regression": "loan_lr", "random_forest": "loan_rf"}


# --- loan default ---------------------------------------------------------------------------

def usable_loans(loans: DataFrame) -> DataFrame:
    """Rows with every feature and the label present, tagged with the reproducible split."""
    cols = NUMERIC_FEATURES + CATEGORY_FEATURES + [LABEL]
    complete = loans.dropna(subset=cols)
    return complete.withColumn("split", F.when(hash_split("loan_id"), "train").otherwise("test"))


def train_test_split(loans: DataFrame) -> DataFrame:
    """Every loan with 'train' or 'test'; about 80/20, fixed by a hash of loan_id."""
    return loans.select("loan_id", F.when(hash_split("loan_id"), "train").otherwise("test")
                        .alias("split"))


class LoanModels:
    """The default models, fitted on demand on the same training rows, with test predictions.

    Encoders are fitted on training rows only. Training rows are persisted while models fit
    (MLlib passes over them many times) and released afterwards. A query that needs one model
    fits only that one.
    """

    def __init__(self, loans: DataFrame):
        usable = usable_loans(loans)
        self.train = usable.filter(F.col("split") == "train").persist(StorageLevel.MEMORY_AND_DISK)
        self.test = usable.filter(F.col("split") == "test")
        self.stages = feature_stages(self.train, NUMERIC_FEATURES, CATEGORY_FEATURES)
        self._lr: PipelineModel | None = None
        self._rf: PipelineModel | None = None

    @property
    def lr(self) -> PipelineModel:
        if self._lr is None:
            self._lr = fit_logistic(self.train, self.stages, LABEL)
        return self._lr

    @property
    def rf(self) -> PipelineModel:
        if self._rf is None:
            self._rf = fit_forest(self.train, self.stages, LABEL)
        return self._rf

    def predictions(self, model: PipelineModel) -> DataFrame:
        return model.transform(self.test).select(
            "loan_id", LABEL, F.col("prediction").cast("double").alias("prediction"),
            positive_probability().alias("probability"))

    def release(self) -> None:
        self.train.unpersist()


def loan_model_dir(spark: SparkSession, base: str, name: str) -> str:
    return area(spark, "models", source_tag(spark, source_path(base, LOAN_TABLE)), name)


def default_modeling(spark: SparkSession, base: str) -> DataFrame:
    """Fit both models, save them, score the test rows once and report hold-out quality."""
    models = LoanModels(read_source(spark, base, LOAN_TABLE))
    rows = []
    try:
        for name, model in (("logistic_regression", models.lr), ("random_forest", models.rf)):
            model.write().overwrite().save(loan_model_dir(spark, base, MODEL_NAMES[name]))
            scored = models.predictions(model).persist(StorageLevel.MEMORY_AND_DISK)
            metrics = binary_metrics(scored, LABEL, "prediction").first()
            n_test = scored.count()
            rows.append((name, exact_auc(scored, "probability", LABEL), metrics["accuracy"],
                         metrics["weighted_precision"], metrics["weighted_recall"], n_test))
            scored.unpersist()
    finally:
        models.release()
    schema = ("model string, auc double, accuracy double, weighted_precision double, "
              "weighted_recall double, test_rows bigint")
    return spark.createDataFrame(rows, schema)


def lr_predictions(spark: SparkSession, base: str) -> DataFrame:
    models = LoanModels(read_source(spark, base, LOAN_TABLE))
    model = models.lr
    models.release()
    return models.predictions(model)


def rf_predictions(spark: SparkSession, base: str) -> DataFrame:
    models = LoanModels(read_source(spark, base, LOAN_TABLE))
    model = models.rf
    models.release()
    return models.predictions(model)


def rf_confusion(spark: SparkSession, base: str) -> DataFrame:
    return confusion_counts(rf_predictions(spark, base), LABEL, "prediction")


def feature_importance(spark: SparkSession, base: str) -> DataFrame:
    """Forest importances summed per source column over its encoded slots, largest first."""
    models = LoanModels(read_source(spark, base, LOAN_TABLE))
    forest = models.rf.stages[-1]
    totals: dict[str, float] = {c: 0.0 for c in NUMERIC_FEATURES + CATEGORY_FEATURES}
    for (source, _), value in zip(feature_slots(models.rf, NUMERIC_FEATURES), forest.featureImportances.toArray()):
        totals[source] += float(value)
    models.release()
    rows = sorted(totals.items(), key=lambda kv: (-kv[1], kv[0]))
    return spark.createDataFrame(rows, "Feature string, Importance double")


def lr_drivers(spark: SparkSession, base: str) -> DataFrame:
    """Logistic coefficients times the slot's training standard deviation, ranked by size."""
    models = LoanModels(read_source(spark, base, LOAN_TABLE))
    lr = models.lr.stages[-1]
    assembled = models.lr.transform(models.train)
    slots = feature_slots(models.lr, NUMERIC_FEATURES)
    arr = vector_to_array(F.col("features"))
    stds = assembled.agg(*[F.stddev_samp(arr[i]).alias(f"s{i}") for i in range(len(slots))]).first()
    models.release()
    rows = []
    for i, ((source, value), coef) in enumerate(zip(slots, lr.coefficients.toArray())):
        label = source if value is None else f"{source}={value}"
        sd = stds[f"s{i}"]
        rows.append((label, float(coef), None if sd is None else float(coef) * float(sd)))
    df = spark.createDataFrame(rows, "feature string, coefficient double, std_effect double")
    w = Window.orderBy(F.desc_nulls_last(F.abs("std_effect")), F.asc("feature"))
    return df.withColumn("rank", F.row_number().over(w).cast("int"))


def scored_loans(spark: SparkSession, base: str) -> DataFrame:
    """Every loan with its ``default_probability`` from the saved logistic model.

    Loans with a NULL feature or a category the model never saw get NULL. The model is loaded, not
    refitted; if none was saved for this source yet, the modeling job runs first.
    """
    path = loan_model_dir(spark, base, MODEL_NAMES["logistic_regression"])
    if not path_exists(spark, path):
        default_modeling(spark, base)
    model = PipelineModel.load(path)
    indexer = model.stages[0]
    loans = read_source(spark, base, LOAN_TABLE)
    known = F.lit(True)
    for column, labels in zip(indexer.getInputCols(), indexer.labelsArray):
        known = known & F.col(column).isin(*labels)
    complete = F.lit(True)
    for c in NUMERIC_FEATURES:
        complete = complete & F.col(c).isNotNull()
    scored = model.transform(loans.withColumn("_usable", known & complete))
    return scored.select(*loans.columns, F.when(F.col("_usable"), positive_probability()).alias("default_probability"))


def model_scoring(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Score every loan with the saved logistic model and write the scores (overwrite)."""
    result = scored_loans(spark, base).select(
        "loan_id", "default_probability", (F.col("default_probability") > 0.5).cast("int").alias("prediction"))
    out = out or area(spark, "tables", "loan_default_scores", source_tag(spark, source_path(base, LOAN_TABLE)))
    result.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


# --- card fraud -----------------------------------------------------------------------------

FRAUD_FEATURES = ["log_amount", "hour", "log_gap_min", "dist_prev_km", "log_speed",
                  "dist_home_km", "recent_10min", "recent_60min", "prior_payments"]


def payment_features(payments: DataFrame, bucket_seconds: int = 86400) -> DataFrame:
    """Per payment, features from its own columns and its card's earlier payments only.

    Earlier payments are ordered by event time, then payment id, within each card. Distance
    to the card's usual place uses the mean position of its earlier payments. Card history is
    computed per (card, day) with exact boundary repair (``finlytics.operators.sequence``), so
    a card holding a large share of all payments is still spread over many tasks.
    """
    # Each history operator reads its input twice (rows and per-bucket summaries). The input of
    # each step is saved once, so the payments are scanned and deduplicated once, not once per
    # reference in the expanded plan.
    uniq = checkpointed(
        dedupe_on_key(payments, "payment_id").filter(F.col("transaction_time").isNotNull())
        .withColumn("_secs", F.unix_seconds("transaction_time")))
    order = ["transaction_time", "payment_id"]
    secs = F.col("_secs")
    hist = checkpointed(with_previous(uniq, ["card_id"], order, ["latitude", "longitude", "_secs"],
                                      secs, bucket_seconds))
    hist = checkpointed(with_prefix_totals(
        hist, ["card_id"], order,
        {"_sum_lat": F.col("latitude"), "_sum_lon": F.col("longitude"),
         "_n_pos": F.when(F.col("latitude").isNotNull(), F.lit(1))},
        secs, bucket_seconds, count_name="_prior"))
    hist = with_trailing_counts(hist, ["card_id"], "_secs", order,
                                {"recent_10min": 600, "recent_60min": 3600}, bucket_seconds)
    return fraud_features(hist, secs, F.col("prev__secs"), F.col("_sum_lat") / F.col("_n_pos"),
                          F.col("_sum_lon") / F.col("_n_pos"), F.col("_prior"))


def fraud_features(payments: DataFrame, seconds: Column, previous_seconds: Column, home_latitude: Column,
                   home_longitude: Column, prior_payments: Column) -> DataFrame:
    """Features of payments with their card's past, as the classifier takes them.

    ``payments`` also has the previous payment's position (``prev_latitude``, ``prev_longitude``)
    and the counts ``recent_10min`` and ``recent_60min``. Missing values get neutral ones.
    """
    gap_min = (seconds - previous_seconds) / 60.0
    dist_prev = haversine_km(F.col("prev_latitude"), F.col("prev_longitude"),
                             F.col("latitude"), F.col("longitude"))
    home = haversine_km(home_latitude, home_longitude, F.col("latitude"), F.col("longitude"))
    return payments.select(
        "payment_id", "card_id", *[c for c in ("is_fraud",) if c in payments.columns], "merchant_type",
        F.log1p(F.greatest(F.coalesce("transaction_amount", F.lit(0.0)), F.lit(0.0))).alias("log_amount"),
        utc_hour(F.timestamp_seconds(seconds)).cast("double").alias("hour"),
        F.log1p(F.coalesce(gap_min, F.lit(1e6))).alias("log_gap_min"),
        F.coalesce(dist_prev, F.lit(0.0)).alias("dist_prev_km"),
        F.log1p(F.coalesce(dist_prev / F.greatest(gap_min / 60.0, F.lit(1.0 / 60)), F.lit(0.0)))
        .alias("log_speed"),
        F.coalesce(home, F.lit(0.0)).alias("dist_home_km"),
        F.col("recent_10min").cast("double").alias("recent_10min"),
        F.col("recent_60min").cast("double").alias("recent_60min"),
        prior_payments.cast("double").alias("prior_payments"),
    )


def fraud_model_dir(spark: SparkSession, base: str) -> str:
    """Folder of the fraud model that was fitted on this source."""
    return area(spark, "models", source_tag(spark, source_path(base, "card_payments")), "card_fraud_gbt")


def fraud_classifier(spark: SparkSession, base: str) -> DataFrame:
    """Gradient-boosted trees on payment features; probabilities for the test payments."""
    feats = payment_features(read_source(spark, base, "card_payments")).filter(
        F.col("is_fraud").isNotNull())
    feats = feats.withColumn("_train", hash_split("payment_id")).withColumn(
        "label", F.col("is_fraud").cast("double"))
    feats = feats.persist(StorageLevel.MEMORY_AND_DISK)
    train = feats.filter("_train")
    indexer = StringIndexer(inputCol="merchant_type", outputCol="merchant_index", handleInvalid="keep")
    encoder = OneHotEncoder(inputCol="merchant_index", outputCol="merchant_vec", handleInvalid="keep")
    assembler = VectorAssembler(inputCols=FRAUD_FEATURES + ["merchant_vec"], outputCol="features")
    gbt = GBTClassifier(featuresCol="features", labelCol="label", maxIter=30, maxDepth=5, seed=42)
    model = Pipeline(stages=[indexer, encoder, assembler, gbt]).fit(train)
    model.write().overwrite().save(fraud_model_dir(spark, base))
    scored = model.transform(feats.filter(~F.col("_train")))
    prob = positive_probability()
    result = scored.select("payment_id", "is_fraud", prob.alias("fraud_probability"),
                           (prob > 0.5).cast("int").alias("prediction"))
    out = area(spark, "tables", "card_fraud_scores", source_tag(spark, source_path(base, "card_payments")))
    result.write.mode("overwrite").parquet(out)
    feats.unpersist()
    return spark.read.parquet(out)


def anomaly_scores(spark: SparkSession, base: str, k: int = 8, top_share: float = 0.01) -> DataFrame:
    """Distance of standardised payment features from the nearest of k cluster centres; the
    top ``top_share`` of scores is flagged. Labels are not used."""
    pay = dedupe_on_key(read_source(spark, base, "card_payments"), "payment_id").dropna(
        subset=["transaction_amount", "latitude", "longitude", "transaction_time"])
    feats = pay.select(
        "payment_id",
        F.log1p(F.greatest(F.col("transaction_amount"), F.lit(0.0))).alias("f_amount"),
        utc_hour(F.col("transaction_time")).cast("double").alias("f_hour"),
        F.col("latitude").alias("f_lat"), F.col("longitude").alias("f_lon"))
    assembler = VectorAssembler(inputCols=["f_amount", "f_hour", "f_lat", "f_lon"], outputCol="raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    kmeans = KMeans(featuresCol="features", k=k, seed=42, maxIter=50)
    model = Pipeline(stages=[assembler, scaler, kmeans]).fit(feats)
    centres = model.stages[-1].clusterCenters()
    x = vector_to_array(F.col("features"))
    dists = [F.sqrt(sum((x[j] - F.lit(float(c[j]))) ** 2 for j in range(len(c)))) for c in centres]
    scored = model.transform(feats).select("payment_id", F.least(*dists).alias("anomaly_score"))
    # Saved once: the threshold and the flags read the same scores.
    scored = checkpointed(scored)
    cut = top_share_threshold(scored, "anomaly_score", top_share).select("threshold")
    return scored.crossJoin(F.broadcast(cut)).select("payment_id", "anomaly_score",
                         (F.col("anomaly_score") >= F.col("threshold")).cast("int").alias("is_anomaly"))


# --- customer clusters ----------------------------------------------------------------------

def customer_features(txns: DataFrame) -> DataFrame:
    uniq = dedupe_on_key(txns, "transaction_id")
    agg = uniq.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_n"), exact_sum("amount").cast("double").alias("_spend"),
        F.sum(F.when(F.col("is_international") == 1, 1).otherwise(0)).alias("_intl"))
    return agg.select(
        "customer_id", F.log1p(F.col("_n").cast("double")).alias("f_frequency"),
        F.log1p(F.greatest(F.coalesce("_spend", F.lit(0.0)), F.lit(0.0))).alias("f_spend"),
        (F.col("_intl") / F.col("_n")).alias("f_intl"))


def customer_clusters(spark: SparkSession, base: str, k: int = 4) -> DataFrame:
    """k-means on unscaled (frequency, spend, international share), refined to a fixed point.

    MLlib k-means supplies the start; Lloyd rounds (assign to the nearest centre, recompute
    centres as cluster means) then run until no customer changes cluster, so every customer
    ends nearest to its own cluster's mean. A round is one pass with an aggregate of k rows:
    old and new centres are numbers in the expressions, and the pass counts who would move.
    """
    cols = ["f_frequency", "f_spend", "f_intl"]
    feats = checkpointed(customer_features(read_source(spark, base, "customer_transactions")))
    assembled = VectorAssembler(inputCols=cols, outputCol="features").transform(feats)
    model = KMeans(featuresCol="features", k=k, seed=42, maxIter=100, tol=0.0).fit(assembled)
    centres, before = [list(map(float, c)) for c in model.clusterCenters()], None
    while True:
        moved = F.lit(1) if before is None else (_nearest(centres, cols) != _nearest(before, cols)).cast("int")
        means = (feats.groupBy(_nearest(centres, cols).alias("cluster"))
                 .agg(F.sum(moved).alias("moved"), *[F.avg(c).alias(c) for c in cols]).collect())
        if not sum(r["moved"] for r in means):
            return feats.select("customer_id", *cols, _nearest(centres, cols).cast("int").alias("cluster"))
        by_id = {r["cluster"]: [r[c] for c in cols] for r in means}
        before, centres = centres, [by_id.get(i, c) for i, c in enumerate(centres)]


def _nearest(centres: list[list[float]], cols: list[str]) -> Column:
    """Number of the nearest centre, the first of equals."""
    distances = [sum((F.col(c) - F.lit(x)) ** 2 for c, x in zip(cols, centre)) for centre in centres]
    return F.array_position(F.array(*distances), F.least(*distances)) - 1


# --- jobs over a source folder --------------------------------------------------------------

def train_test_split_job(spark, base):
    return train_test_split(read_source(spark, base, LOAN_TABLE))


def feature_encoding_job(spark: SparkSession, base: str) -> DataFrame:
    """Category indexes learnt from the whole table and each loan's feature list."""
    return feature_encoding(read_source(spark, base, LOAN_TABLE))


def category_ranks(df: DataFrame, cols: list[str]) -> DataFrame:
    """``(feature, value, index, levels)`` for every non-NULL value of each of ``cols``.

    Values are ranked per column by row count descending, ties by value; the first gets index
    0.0. All columns are counted in one scan (each row contributes one (column, value) pair per
    column, combined map-side); the ranking windows run over the counts, one row per distinct
    value.
    """
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("value")) for c in cols
    ])).alias("_p")).select("_p.*").filter(F.col("value").isNotNull())
    counts = pairs.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("_cnt"))
    ranked = Window.partitionBy("feature").orderBy(F.desc("_cnt"), F.asc("value"))
    return counts.select(
        "feature", "value", (F.row_number().over(ranked) - 1).cast("double").alias("index"),
        F.count(F.lit(1)).over(Window.partitionBy("feature")).alias("levels"))


def feature_encoding(loans: DataFrame) -> DataFrame:
    """Index ownership and purpose (most frequent first, ties by value; NULL stays NULL) and
    build the feature list: ten numerics, then k-1 one-hot slots per category.

    The rankings come from one scan and are broadcast: they have a row for each category value,
    and so has every single row of the result, which lists a slot for each.
    """
    ranks = category_ranks(loans, CATEGORY_FEATURES)
    out = loans
    slot_lists = []
    for c in CATEGORY_FEATURES:
        table = ranks.filter(F.col("feature") == c).select(
            F.col("value").alias(c), F.col("index").alias(f"{c}_index"),
            F.col("levels").alias(f"_levels_{c}"))
        out = out.join(F.broadcast(table), c, "left")
        n_levels = F.col(f"_levels_{c}")
        slots = F.transform(F.sequence(F.lit(0), n_levels - 2),
                            lambda i: F.when(i.cast("double") == F.col(f"{c}_index"), 1.0).otherwise(0.0))
        slot_lists.append(F.when(n_levels >= 2, slots).otherwise(F.array().cast("array<double>")))
    numerics = F.array(*[F.col(c).cast("double") for c in NUMERIC_FEATURES])
    complete = F.lit(True)
    for c in NUMERIC_FEATURES + CATEGORY_FEATURES:
        complete = complete & F.col(c).isNotNull()
    features = F.when(complete, F.concat(numerics, *slot_lists))
    return out.select("loan_id", "home_ownership_index", "purpose_index", features.alias("features"))


def default_modeling_job(spark, base):
    return default_modeling(spark, base)


def lr_predictions_job(spark, base):
    return lr_predictions(spark, base)


def rf_predictions_job(spark, base):
    return rf_predictions(spark, base)


def rf_confusion_job(spark, base):
    return rf_confusion(spark, base)


def feature_importance_job(spark, base):
    return feature_importance(spark, base)


def lr_drivers_job(spark, base):
    return lr_drivers(spark, base)


def model_scoring_job(spark, base):
    return model_scoring(spark, base)


def fraud_classifier_job(spark, base):
    return fraud_classifier(spark, base)


def anomaly_scores_job(spark, base):
    return anomaly_scores(spark, base)


def customer_clusters_job(spark, base):
    return customer_clusters(spark, base)

