"""Class-weighted fraud classifiers. Each model is a ``PipelineModel`` of the fitted encoder and the classifier."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    LogisticRegressionModel,
)
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from tillwatch.models import newton
from tillwatch.models.features import (
    INPUTS,
    MAX_VOCABULARY,
    FeatureEncoder,
    fit_feature_encoder,
    fit_scaling,
)
from tillwatch.models.forest import MAX_DEPTH, TASK_CELLS, fit_forest
from tillwatch.models.sampling import SEED, class_counts, class_weight
from tillwatch.operators.ordered import top_rows
from tillwatch.runtime import checkpoint, create_small_dataframe, written

# Logistic regression stops at the iteration limit, or when the relative change in loss is below the tolerance.
MAX_ITERATIONS = 1000
TOLERANCE = 1e-6

FOREST_TREES = 200
FOREST_DEPTH = MAX_DEPTH
# A task draws bootstrap samples for one group of at most this many trees.
TREES_PER_GROUP = 25

# Maximum number of quantile bins per feature for tree splits.
TREE_BINS = 64

# Approximate row limit per MLlib task, since MLlib uses about 0.5 KB of memory per row.
TASK_ROWS = 2**18


@dataclass(frozen=True)
class TrainingSet:
    """Training rows with a class ``weight`` column, and the feature encoder fitted on them."""

    encoder: FeatureEncoder
    rows: DataFrame
    row_count: int

    @classmethod
    def of(
        cls, train: DataFrame | TrainingSet, max_values: int = MAX_VOCABULARY
    ) -> TrainingSet:
        """Materialize rows from :func:`~tillwatch.models.features.select_model_input` once. Requires both classes."""
        if isinstance(train, TrainingSet):
            return train
        return cls.over(
            written(train.select("transaction_id", *INPUTS, "label")), max_values
        )

    @classmethod
    def over(
        cls, materialized_df: DataFrame, max_values: int = MAX_VOCABULARY
    ) -> TrainingSet:
        """Build a training set from already materialized rows, skipping the copy made by :meth:`of`."""
        df = materialized_df.select("transaction_id", *INPUTS, "label")
        counts = class_counts(df)
        if not all(counts.values()):
            raise ValueError(
                f"training needs both classes, but has {counts[1]} frauds and {counts[0]} other rows"
            )
        weighted_df = df.withColumn("weight", class_weight(counts))
        return cls(
            fit_feature_encoder(df, max_values), weighted_df, sum(counts.values())
        )

    def fit(self, classifier: Estimator) -> PipelineModel:
        """Fit an MLlib classifier on one example per row and return a pipeline of the encoder and the classifier.

        MLlib seeds its sampling per partition. To make the model independent of input order, rows are
        repartitioned by ID (at least one partition per core) and sorted before the scaling is fitted.
        """
        num_partitions = max(
            self.rows.sparkSession.sparkContext.defaultParallelism,
            math.ceil(self.row_count / TASK_ROWS),
        )
        partitioned_df = self.rows.repartition(
            num_partitions, "transaction_id"
        ).sortWithinPartitions("transaction_id")
        df = checkpoint(partitioned_df.drop("transaction_id"))
        encoder = FeatureEncoder(self.encoder.vocabularies(), fit_scaling(df))
        examples_df = encoder.transform(df).select("features", "label", "weight")
        return PipelineModel(
            [encoder, classifier.setWeightCol("weight").fit(examples_df)]
        )


def logistic_regression(
    train: DataFrame | TrainingSet,
    c: float = 1.0,
    tolerance: float = TOLERANCE,
    near: PipelineModel | None = None,
) -> PipelineModel:
    """Fit an L2-regularized logistic regression with an unpenalized intercept.

    Minimizes ``c`` times the weighted log loss plus half the sum of squared coefficients. To warm-start, pass a
    nearly optimal model with the same features as ``near``. Falls back to MLlib's L-BFGS when there are too many
    features for Newton's method.
    """
    if c <= 0:
        raise ValueError("c must be positive")
    training_set = TrainingSet.of(train)
    # MLlib averages the loss over the total weight, which for balanced weights is the number of rows.
    reg_param = 1 / (c * training_set.row_count)
    estimator = LogisticRegression(
        regParam=reg_param, standardization=False, maxIter=MAX_ITERATIONS, tol=tolerance
    )
    if len(training_set.encoder.feature_names()) > newton.MAX_FEATURES:
        return training_set.fit(estimator)
    initial_params = (
        np.append(near.stages[-1].coefficients, near.stages[-1].intercept)
        if near
        else None
    )
    *coefs, intercept = newton.minimise_log_loss(
        training_set.rows,
        training_set.encoder,
        c,
        initial_params,
        tolerance,
        MAX_ITERATIONS,
    )
    # Only the JVM model class can be constructed from coefficients.
    java_class = "org.apache.spark.ml.classification.LogisticRegressionModel"
    java_model = estimator._new_java_obj(
        java_class, estimator.uid, Vectors.dense(coefs), float(intercept)
    )
    return PipelineModel(
        [
            training_set.encoder,
            estimator._copyValues(LogisticRegressionModel(java_model)),
        ]
    )


def random_forest(
    train: DataFrame | TrainingSet,
    trees: int = FOREST_TREES,
    depth: int = FOREST_DEPTH,
    bins: int = TREE_BINS,
    seed: int = SEED,
    task_cells: int = TASK_CELLS,
) -> PipelineModel:
    """Fit a random forest, bootstrapping each tree from all rows. ``task_cells`` does not affect the result."""
    if trees < 1:
        raise ValueError("a forest needs at least one tree")
    training_set = TrainingSet.of(train)
    forest = fit_forest(
        training_set.rows,
        training_set.encoder,
        trees,
        depth,
        bins,
        seed,
        TREES_PER_GROUP,
        task_cells,
    )
    return PipelineModel([training_set.encoder, forest])


def gradient_boosting(
    train: DataFrame | TrainingSet,
    trees: int = 20,
    depth: int = 4,
    learning_rate: float = 0.3,
    bins: int = TREE_BINS,
    seed: int = SEED,
) -> PipelineModel:
    """Fit gradient-boosted trees."""
    estimator = GBTClassifier(
        maxIter=trees, maxDepth=depth, stepSize=learning_rate, maxBins=bins, seed=seed
    )
    return TrainingSet.of(train).fit(estimator)


def coefficients(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Return a logistic regression's coefficient for each feature, plus an ``intercept`` row."""
    encoder, lr_model = model.stages
    feature_coefs = zip(
        encoder.feature_names(), lr_model.coefficients.toArray().tolist()
    )
    return create_small_dataframe(
        spark,
        [*feature_coefs, ("intercept", lr_model.intercept)],
        "feature string, coefficient double",
    )


def top_feature_importances(
    spark: SparkSession, model: PipelineModel, n: int = 15
) -> DataFrame:
    """Return the top ``n`` features by mean decrease in impurity. Importances sum to 1 across all features."""
    encoder, ensemble = model.stages
    importances = list(
        zip(encoder.feature_names(), ensemble.featureImportances.toArray().tolist())
    )
    importances_df = create_small_dataframe(
        spark, importances, "feature string, importance double"
    )
    return top_rows(importances_df, [desc("importance"), "feature"], n)
