"""Choice of the loan default model by cross-validation on the training loans."""

from __future__ import annotations

from multiprocessing.pool import ThreadPool

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel
from pyspark.util import inheritable_thread_target

from finlytics.operators.metrics import exact_auc
from finlytics.operators.ml import feature_stages, fit_forest, fit_logistic, positive_probability
from finlytics.plans.loans import CATEGORY_FEATURES, LABEL, NUMERIC_FEATURES
from finlytics.plans.models import LOAN_TABLE, loan_model_dir, usable_loans
from finlytics.sources.tables import read_source

FOLDS, FOLD_SEED = 3, 7
#: Candidates by name: the function that fits them and its settings.
CANDIDATES = {
    "logistic_0": (fit_logistic, {"penalty": 0.0}),
    "logistic_0.01": (fit_logistic, {"penalty": 0.01}),
    "logistic_0.1": (fit_logistic, {"penalty": 0.1}),
    "forest_4": (fit_forest, {"depth": 4}),
    "forest_8": (fit_forest, {"depth": 8}),
}


def _stages(train: DataFrame) -> list:
    return feature_stages(train, NUMERIC_FEATURES, CATEGORY_FEATURES)


def _fitted(name: str, train: DataFrame, stages: list) -> PipelineModel:
    fit, settings = CANDIDATES[name]
    return fit(train, stages, LABEL, **settings)


def _auc(model: PipelineModel, rows: DataFrame) -> float | None:
    scored = model.transform(rows).select(LABEL, positive_probability().alias("score"))
    scored.persist(StorageLevel.MEMORY_AND_DISK)  # the area takes several passes
    try:
        return exact_auc(scored, "score", LABEL)
    finally:
        scored.unpersist()


def _fold_areas(spark: SparkSession, train: DataFrame, number: int) -> dict[str, float | None]:
    """Each candidate's area on one fold, fitted on the others. All share the encoded rows."""
    others = train.where(F.col("fold") != number)
    encoded = (Pipeline(stages=_stages(others)).fit(others).transform(train).select("fold", LABEL, "features")
               .persist(StorageLevel.MEMORY_AND_DISK))

    def area(name: str) -> float | None:
        model = _fitted(name, encoded.where(F.col("fold") != number), [])
        return _auc(model, encoded.where(F.col("fold") == number))

    try:
        with ThreadPool(len(CANDIDATES)) as pool:  # fits on few rows leave most of a cluster idle
            return dict(zip(CANDIDATES, pool.map(inheritable_thread_target(spark)(area), CANDIDATES)))
    finally:
        encoded.unpersist()


def select_model(spark: SparkSession, base: str) -> DataFrame:
    """Each candidate's mean area under the ROC curve over the folds, and the winner's on test rows.

    Folds follow from a hash of the loan, so they are the same in every run and for every
    candidate. Encodings are fitted anew on the other folds, once for all candidates. The test rows are read only
    after the choice. The winner is saved, fitted on all training rows.
    """
    usable = usable_loans(read_source(spark, base, LOAN_TABLE))
    fold = F.pmod(F.xxhash64(F.lit(FOLD_SEED), "loan_id"), F.lit(FOLDS))
    train = usable.where("split = 'train'").withColumn("fold", fold).persist(StorageLevel.MEMORY_AND_DISK)

    found = [_fold_areas(spark, train, number) for number in range(FOLDS)]
    means = {name: sum(areas[name] or 0.0 for areas in found) / FOLDS for name in CANDIDATES}
    chosen = min(means, key=lambda name: (-means[name], name))
    model = _fitted(chosen, train, _stages(train))
    train.unpersist()
    model.write().overwrite().save(loan_model_dir(spark, base, "loan_selected"))
    test_auc = _auc(model, usable.where("split = 'test'"))
    return spark.createDataFrame(
        [(name, mean, int(name == chosen), test_auc if name == chosen else None) for name, mean in means.items()],
        "candidate string, cv_auc double, is_chosen int, test_auc double")


def select_model_job(spark: SparkSession, base: str) -> DataFrame:
    return select_model(spark, base)
