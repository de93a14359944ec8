"""Model building blocks on MLlib: reproducible splits, encoders, fits and explanations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAIN_SHARE = 0.8
SPLIT_SEED = 42


def hash_split(key: str | Column, train_share: float = TRAIN_SHARE, seed: int = SPLIT_SEED) -> Column:
    """True for training rows: a seeded hash of the key, independent of partitioning and order."""
    key_col = F.col(key) if isinstance(key, str) else key
    return F.pmod(F.xxhash64(F.lit(seed), key_col), F.lit(10000)) < F.lit(int(train_share * 10000))


def feature_stages(train: DataFrame, numeric: Sequence[str], categories: Sequence[str],
                   output: str = "features") -> list:
    """Index categories (most frequent first, ties by value), one-hot them with the least
    frequent one as the base, and assemble numerics then one-hot slots into ``output``.

    A category of k values in ``train`` gets k - 1 slots. Values not seen there and NULL are
    encoded like the base, so scoring never fails; callers decide whether such rows are scored.
    """
    indexer = StringIndexer(inputCols=list(categories), outputCols=[f"{c}_index" for c in categories],
                            handleInvalid="keep", stringOrderType="frequencyDesc").fit(train)
    levels = ", ".join(f"least({c}_index, {len(labels) - 1}.0D) AS {c}_level"
                       for c, labels in zip(categories, indexer.labelsArray))
    encoder = OneHotEncoder(inputCols=[f"{c}_level" for c in categories],
                            outputCols=[f"{c}_vec" for c in categories], dropLast=True)
    assembler = VectorAssembler(inputCols=[*numeric, *encoder.getOutputCols()], outputCol=output,
                                handleInvalid="keep")
    return [indexer, SQLTransformer(statement=f"SELECT *, {levels} FROM __THIS__"), encoder, assembler]


def feature_slots(model: PipelineModel, numeric: Sequence[str]) -> list[tuple[str, str | None]]:
    """Source column and category value (None for numerics) of each slot of the features."""
    indexer = model.stages[0]
    return [(c, None) for c in numeric] + [
        (c, value) for c, labels in zip(indexer.getInputCols(), indexer.labelsArray) for value in labels[:-1]]


def fit_logistic(train: DataFrame, stages: list, label: str, max_iter: int = 20,
                 penalty: float = 0.0) -> PipelineModel:
    """Logistic regression with intercept and an L2 penalty on the feature stages."""
    lr = LogisticRegression(featuresCol="features", labelCol=label, maxIter=max_iter, regParam=penalty)
    return Pipeline(stages=stages + [lr]).fit(train)


def fit_forest(train: DataFrame, stages: list, label: str, trees: int = 50, depth: int = 8,
               seed: int = 42) -> PipelineModel:
    """Random forest (Gini impurity) on the feature stages.

    Each split looks at a third of the features, and leaves hold 20 rows at least, so that trees
    fit less to chance.
    Each row keeps its place in every tree between levels, which saves going down the trees again.
    """
    rf = RandomForestClassifier(featuresCol="features", labelCol=label, numTrees=trees, maxDepth=depth,
                                seed=seed, impurity="gini", featureSubsetStrategy="onethird",
                                minInstancesPerNode=20, cacheNodeIds=True)
    return Pipeline(stages=stages + [rf]).fit(train)


def positive_probability(col: str = "probability") -> Column:
    """Probability of class 1 from an MLlib probability vector."""
    return vector_to_array(F.col(col))[1]
