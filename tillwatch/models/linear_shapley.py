"""Shapley values for logistic regression scores."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, lit

from tillwatch.functions.money import zero_if_null
from tillwatch.models.scoring import log_odds_terms, logistic_score


def explain_logistic(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Decompose the log-odds of each row's ``score`` into a ``base_value`` and one ``shap_<input>`` per input.

    For a linear model, the Shapley value of an input is its term minus the mean of that term over ``rows``.
    The base value is the mean log-odds.
    """
    terms = log_odds_terms(model)
    means = rows.agg(
        *[zero_if_null(avg(term)).alias(name) for name, term in terms.items()]
    ).first()
    return rows.select(
        "transaction_id",
        logistic_score(model).alias("score"),
        lit(model.stages[-1].intercept + sum(means)).alias("base_value"),
        *[(term - means[name]).alias(f"shap_{name}") for name, term in terms.items()],
    )
