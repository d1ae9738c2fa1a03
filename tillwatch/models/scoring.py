"""Fraud probabilities from a fitted model."""

from __future__ import annotations

from itertools import islice

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import exp, lit, map_from_arrays, try_element_at

from tillwatch.functions.money import zero_if_null
from tillwatch.operators.metrics import is_flagged


def log_odds_terms(model: PipelineModel) -> dict[str, Column]:
    """Return each input's log-odds term in a logistic regression. A column's one-hot features form a single term."""
    encoder, regression = model.stages
    weights = iter(regression.coefficients.toArray().tolist())
    terms = {}
    for name, values in encoder.vocabularies().items():
        weight_by_category = map_from_arrays(
            lit(list(values)), lit(list(islice(weights, len(values))))
        )
        terms[name] = zero_if_null(try_element_at(weight_by_category, name))
    return terms | {
        name: z * weight
        for (name, z), weight in zip(encoder.z_scores().items(), weights)
    }


def logistic_score(model: PipelineModel) -> Column:
    """Return a logistic regression's fraud probability as a column expression, without assembling feature vectors."""
    return 1 / (
        1 + exp(-sum(log_odds_terms(model).values(), model.stages[-1].intercept))
    )


def score_transactions(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add the fraud probability as ``score`` and the 0/1 ``prediction`` to rows containing the model inputs."""
    if isinstance(model.stages[-1], LogisticRegressionModel):
        scored = rows.withColumn("score", logistic_score(model))
    else:
        scored = model.transform(rows).select(
            *rows.columns, vector_to_array("probability")[1].alias("score")
        )
    return scored.withColumn("prediction", is_flagged().cast("int"))
