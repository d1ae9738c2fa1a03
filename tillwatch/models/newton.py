"""Logistic regression fitted with Newton's method, which needs few passes over the data.

Each pass is one aggregation by country and category. The one-hot features are constant within a group, so a few
sums over the numeric features give the gradient and Hessian of the loss without assembling feature vectors.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, expr, lit, rint

from tillwatch.models.features import CATEGORICAL, NUMERIC, FeatureEncoder, required
from tillwatch.runtime import create_small_dataframe, written

# The Hessian grows quadratically with the number of features, so the solver is only suitable up to this limit.
MAX_FEATURES = 1000

# With at least this many rows, warm-start the solver on an aggregated summary.
SUMMARY_FROM_ROWS = 1_000_000
_SUMMARY_TOLERANCE = 1e-4

# Smaller relative changes are below the rounding error of the summed loss.
_MIN_TOLERANCE = 1e-12
# The coefficient of a rare category barely affects the loss, so convergence also requires a step this small.
_FINAL_STEP_THRESHOLD = 0.001

_NUMERIC_COLUMNS = (*NUMERIC, "constant")
_PAIRS = np.triu_indices(len(_NUMERIC_COLUMNS))
_MARGIN_TERMS = [
    *(f"by_{name}[{name}]" for name in CATEGORICAL),
    *(f"by_{name} * {name}" for name in _NUMERIC_COLUMNS),
]
_COEFFICIENT_FIELDS = [
    *(f"by_{name} array<double>" for name in CATEGORICAL),
    *(f"by_{name} double" for name in _NUMERIC_COLUMNS),
]
_DERIVATIVES = [
    "weight * (greatest(margin, 0) - label * margin + log1p(odds)) AS loss",
    "weight * (if(margin > 0, 1, odds) / (1 + odds) - label) AS slope",
    "weight * odds / (1 + odds) / (1 + odds) AS curvature",
]
_SUMS = [
    "sum(loss)",
    *(f"sum(slope * {name})" for name in _NUMERIC_COLUMNS),
    *(
        f"sum(curvature * {_NUMERIC_COLUMNS[i]} * {_NUMERIC_COLUMNS[j]})"
        for i, j in zip(*_PAIRS)
    ),
]


def _log_loss(
    examples: DataFrame, starts: np.ndarray, point: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the weighted log loss, gradient and Hessian at ``point``. ``starts`` holds each feature group's offset."""
    *categorical_coefs, numeric_coefs = (
        part.tolist() for part in np.split(point, starts[1:])
    )
    # Join the coefficients as a row instead of using literals, so the generated code is the same in every pass.
    coefs = [[0.0, *values] for values in categorical_coefs] + numeric_coefs
    joined = examples.crossJoin(
        broadcast(
            create_small_dataframe(
                examples.sparkSession, [coefs], ", ".join(_COEFFICIENT_FIELDS)
            )
        )
    )
    margins = joined.selectExpr(
        "*", f"{' + '.join(_MARGIN_TERMS)} AS margin"
    ).selectExpr("*", "exp(-abs(margin)) AS odds")
    group_sums = (
        margins.selectExpr("*", *_DERIVATIVES)
        .groupBy(*CATEGORICAL)
        .agg(*map(expr, _SUMS))
    )
    categories, losses, gradient_sums, hessian_sums = np.hsplit(
        np.array(group_sums.collect()),
        np.cumsum([len(CATEGORICAL), 1, len(_NUMERIC_COLUMNS)]),
    )

    # Categories without a one-hot feature go to an extra slot that is dropped. An active one-hot feature
    # equals 1, so it reuses the sums of the constant column.
    one_hot_indices = np.where(categories > 0, starts[:-1] + categories - 1, len(point))
    features = np.hstack(
        [
            one_hot_indices,
            np.tile(np.arange(starts[-1], len(point)), (len(categories), 1)),
        ]
    ).astype(int)
    sum_cols = [-1] * len(CATEGORICAL) + list(range(len(_NUMERIC_COLUMNS)))
    pair_index = np.zeros((len(_NUMERIC_COLUMNS),) * 2, int)
    pair_index[_PAIRS] = pair_index.T[_PAIRS] = range(hessian_sums.shape[1])
    gradient = np.zeros(len(point) + 1)
    hessian = np.zeros((len(point) + 1,) * 2)
    np.add.at(gradient, features, gradient_sums[:, sum_cols])
    np.add.at(
        hessian,
        (features[:, :, None], features[:, None]),
        hessian_sums[:, pair_index[np.ix_(sum_cols, sum_cols)]],
    )
    return losses.sum(), gradient[:-1], hessian[:-1, :-1]


def _summarize_examples(examples: DataFrame) -> DataFrame:
    """Aggregate examples to their mean and total weight, by categories, label and bins of half a standard deviation."""
    grouped = examples.groupBy(
        *CATEGORICAL, "label", *[rint(2 * col(name)) for name in NUMERIC]
    )
    means = grouped.agg(
        F.sum("weight").alias("weight"),
        *[avg(name).alias(name) for name in _NUMERIC_COLUMNS],
    )
    return written(means.select(*examples.columns))


def _run_newton_descent(
    examples: DataFrame,
    starts: np.ndarray,
    c: float,
    start: np.ndarray,
    tolerance: float,
    max_passes: int,
) -> np.ndarray:
    penalty = np.append(np.full(len(start) - 1, 1 / c), 0)
    best_loss = np.inf
    best_point = start
    step = np.zeros(len(start))
    for _ in range(max_passes):
        point = best_point + step
        loss, gradient, hessian = _log_loss(examples, starts, point)
        loss += penalty @ point**2 / 2
        if loss > best_loss:
            step = step / 2
            continue
        best_loss = loss
        best_point = point
        gradient = gradient + penalty * point
        step = -np.linalg.lstsq(hessian + np.diag(penalty), gradient, rcond=None)[0]
        if (
            -gradient @ step / 2 <= max(tolerance, _MIN_TOLERANCE) * loss
            and abs(step).max() <= _FINAL_STEP_THRESHOLD
        ):
            return best_point + step
    return best_point


def minimise_log_loss(
    rows: DataFrame,
    encoder: FeatureEncoder,
    c: float,
    start: np.ndarray | None,
    tolerance: float,
    max_passes: int,
) -> np.ndarray:
    """Fit materialised ``rows`` with a ``weight`` column from ``start``; return the coefficients, intercept last.

    The solver converges once the step is small and the predicted relative decrease in the total loss is within
    ``tolerance``. A step that increases the loss is halved.
    """
    numeric = {
        name: required(value, name) for name, value in encoder.z_scores().items()
    } | {"constant": lit(1.0)}
    feature_cols = [
        value.alias(name) for name, value in (encoder.places() | numeric).items()
    ]
    examples = rows.select(*feature_cols, "label", "weight")
    starts = np.cumsum([0, *map(len, encoder.vocabularies().values())])
    if start is None:
        start = np.zeros(starts[-1] + len(_NUMERIC_COLUMNS))
        if rows.count() >= SUMMARY_FROM_ROWS:
            start = _run_newton_descent(
                _summarize_examples(examples),
                starts,
                c,
                start,
                _SUMMARY_TOLERANCE,
                max_passes,
            )
    return _run_newton_descent(examples, starts, c, start, tolerance, max_passes)
