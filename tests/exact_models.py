"""Slow but exact single-machine reference implementations of the model computations."""

from __future__ import annotations

from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd


def build_design_matrix(
    train_df: pd.DataFrame, payments_df: pd.DataFrame
) -> pd.DataFrame:
    """Build the features of ``payments_df`` plus an intercept, with encoding and scaling fitted on ``train_df``."""

    def extract_numeric_features(df: pd.DataFrame) -> pd.DataFrame:
        amount = df.amount.astype(float)
        time = df.tx_timestamp.dt
        columns = {
            "amount": amount,
            "log_amount": np.log1p(amount),
            "hour": time.hour,
            "day_of_week": time.weekday,
        }
        return pd.DataFrame(
            columns | {"is_night": time.hour.between(1, 5)}, dtype=float
        )

    one_hot = {
        f"{column}_{value}": payments_df[column] == value
        for column in ("country", "category")
        for value in sorted(set(train_df[column]))
    }
    train_features = extract_numeric_features(train_df)
    scaled = (
        extract_numeric_features(payments_df) - train_features.mean()
    ) / train_features.std(ddof=0).where(train_features.nunique() > 1, 1)
    return pd.concat([pd.DataFrame(one_hot, dtype=float), scaled], axis=1).assign(
        intercept=1.0
    )


class ReferenceLogisticRegression:
    """Class-weighted, L2-regularised logistic regression, fitted with Newton's method."""

    def __init__(self, train_df: pd.DataFrame, c: float = 1.0):
        self.train = train_df
        features = build_design_matrix(train_df, train_df)
        self.names = list(features.columns)
        self.x = features.to_numpy()
        self.y = train_df.is_fraud.to_numpy(int)
        self.weight = c * len(self.y) / (2 * np.bincount(self.y)[self.y])
        self.penalised = np.array(
            [name != "intercept" for name in self.names], dtype=float
        )
        self.optimum = np.zeros(len(self.names))
        for _ in range(40):
            probs = 1 / (1 + np.exp(-self.x @ self.optimum))
            gradient = (
                self.x.T @ (self.weight * (probs - self.y))
                + self.penalised * self.optimum
            )
            hessian = (
                self.x.T * (self.weight * probs * (1 - probs))
            ) @ self.x + np.diag(self.penalised)
            self.optimum -= np.linalg.solve(hessian, gradient)

    def objective(self, coefficients: np.ndarray) -> float:
        margin = self.x @ coefficients
        return (
            self.weight @ (np.logaddexp(0, margin) - self.y * margin)
            + self.penalised @ coefficients**2 / 2
        )

    def scores(self, payments_df: pd.DataFrame) -> np.ndarray:
        return np.exp(
            -np.logaddexp(
                0,
                -build_design_matrix(self.train, payments_df).to_numpy() @ self.optimum,
            )
        )


def exact_shapley_values(
    trees: list[dict], features: list[float], feature_groups: list[str]
) -> dict[str, float]:
    """Compute each feature group's mean marginal contribution over all permutations.

    Each tree maps node ids to nodes in MLlib's saved format.
    """

    def compute_expected_value(tree: dict, node_id: int, coalition: frozenset) -> float:
        node = tree[node_id]
        if node.leftChild < 0:
            return node.impurityStats[1] / sum(node.impurityStats[:2])
        children = (node.leftChild, node.rightChild)
        feature_index = node.split.featureIndex
        if feature_groups[feature_index] in coalition:
            return compute_expected_value(
                tree,
                children[
                    features[feature_index] > node.split.leftCategoriesOrThreshold[0]
                ],
                coalition,
            )
        weights = [sum(tree[child].impurityStats[:2]) for child in children]
        return np.average(
            [compute_expected_value(tree, child, coalition) for child in children],
            weights=weights,
        )

    groups = set(feature_groups)
    coalitions = {
        frozenset(order[:size])
        for order in permutations(groups)
        for size in range(len(groups) + 1)
    }
    coalition_values = {
        coalition: np.mean(
            [compute_expected_value(tree, 0, coalition) for tree in trees]
        )
        for coalition in coalitions
    }
    contributions = dict.fromkeys(groups, 0.0)
    for order in permutations(groups):
        for size, group in enumerate(order):
            contributions[group] += (
                coalition_values[frozenset(order[: size + 1])]
                - coalition_values[frozenset(order[:size])]
            )
    return {
        group: total / factorial(len(groups)) for group, total in contributions.items()
    }
