"""Champion/challenger retraining: retrain on feature drift and promote the challenger only if it performs better.

The payments received each day, including late arrivals and corrections, are compared with the champion's
training data. If drift is detected, a challenger is trained on a point-in-time snapshot of recent transactions
as of the end of that day. It is evaluated on the next day with enough fraud cases and promoted if its ROC AUC is higher.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, to_date

from tillwatch.models.classifiers import logistic_regression
from tillwatch.models.features import select_model_input
from tillwatch.models.sampling import class_counts
from tillwatch.models.scoring import score_transactions
from tillwatch.operators.drift import population_stability, value_counts
from tillwatch.operators.metrics import roc_auc
from tillwatch.operators.versions import (
    get_latest_versions,
    newest,
    upsert,
    get_valid_messages,
)
from tillwatch.runtime import checkpoint, create_small_dataframe
from tillwatch.schemas import TRANSACTIONS, TableSpec, fields
from tillwatch.sources.tables import Table

# Weekday is not monitored for drift: a single day always differs from a baseline of whole weeks.
DAILY_FEATURES = ("country", "category", "hour", "amount")

MODEL_DECISIONS = TableSpec(
    "model_decisions",
    fields(
        day="date",
        tx_count="bigint",
        fraud_count="bigint",
        champion_version="int",
        champion_auc="double",
        most_drifted_feature="string",
        psi="double",
        drifted="boolean",
        challenger_version="int",
        challenger_auc="double",
        action="string",
    ),
    key=("day",),
)


@dataclass(frozen=True)
class RetrainingPolicy:
    """Thresholds and training window for drift-triggered retraining.

    A feature has drifted if its population stability index (PSI) exceeds ``psi_limit`` plus the PSI expected from
    sampling noise alone. ``pause`` is the cooldown after training a challenger before another can be trained.
    """

    psi_limit: float = 0.1
    training_window: timedelta = timedelta(days=28)
    pause: timedelta = timedelta(days=7)
    min_trial_frauds: int = 5


@dataclass(frozen=True)
class _ModelMetrics:
    """A saved model's evaluation metrics and most drifted feature for each day."""

    version: int
    path: str
    quality: dict[date, Row]
    drift: dict[date, Row]


def _get_daily_latest_payments(feed: DataFrame) -> DataFrame:
    """Return the latest valid message per transaction and received date (``day``)."""
    return newest(
        get_valid_messages(feed).withColumn("day", to_date("received_at")),
        ["day", "transaction_id"],
    )


def _get_recent_transactions(
    history: DataFrame, feed: DataFrame, as_of: date, lookback: timedelta
) -> DataFrame:
    versions = get_latest_versions(
        feed.filter(to_date("received_at") <= lit(as_of))
    ).select(*TRANSACTIONS.columns)
    snapshot = upsert(history, checkpoint(versions), TRANSACTIONS.key)
    return checkpoint(
        snapshot.filter(
            to_date("tx_timestamp").between(as_of - lookback + timedelta(days=1), as_of)
        )
    )


def _train_and_evaluate(
    version: int,
    transactions: DataFrame,
    payments: DataFrame,
    daily_counts: DataFrame,
    root: str,
) -> _ModelMetrics:
    """Train and save a model, then evaluate it on all days at once. ``daily_counts`` holds the payments' value counts."""
    model = logistic_regression(select_model_input(transactions))
    path = f"{root}/models/v{version}-{uuid.uuid4().hex[:8]}"
    model.save(path)
    metrics = roc_auc(
        score_transactions(model, select_model_input(payments, "day")), ["day"]
    )

    baseline = value_counts(transactions, lit("training"), DAILY_FEATURES)
    feature_psi = population_stability(baseline, daily_counts)
    sampling_noise = (col("bin_count") - 1) * (
        1 / col("period_rows") + 1 / col("baseline_rows")
    )
    max_drift = F.max(
        struct((col("psi") - sampling_noise).alias("excess"), "feature", "psi")
    )
    drift = feature_psi.groupBy("period").agg(max_drift)
    return _ModelMetrics(
        version,
        path,
        {row.day: row for row in metrics.collect()},
        dict(drift.collect()),
    )


def get_champion_path(spark: SparkSession, root: str) -> str:
    """Return the path of the champion model after the latest decision."""
    return Table(spark, root, MODEL_DECISIONS).progress()["champion"]


def retrain_on_drift(
    history: DataFrame,
    feed: DataFrame,
    root: str,
    policy: RetrainingPolicy = RetrainingPolicy(),
) -> DataFrame:
    """Replay the feed day by day, then write and return one retraining decision per day.

    ``action`` is ``keep``, ``retrain``, ``wait`` (for a day with enough fraud cases), ``promote`` or ``reject``.
    Each row's champion is the model that served that day. Use :func:`get_champion_path` to locate the final one.
    """
    payments = checkpoint(_get_daily_latest_payments(feed))
    daily_counts = checkpoint(value_counts(payments, col("day"), DAILY_FEATURES))
    champion = _train_and_evaluate(1, history, payments, daily_counts, root)
    challenger = None
    latest_version, cooldown_end = 1, date.min
    decisions = []
    for day in sorted(champion.quality):
        metrics = champion.quality[day]
        drift = champion.drift[day]
        has_drifted = drift.excess > policy.psi_limit
        action, challenger_auc = "keep", None
        if challenger and (
            metrics.fraud_count < policy.min_trial_frauds or metrics.roc_auc is None
        ):
            action = "wait"
        elif challenger:
            challenger_auc = challenger.quality[day].roc_auc
            action = "promote" if challenger_auc > metrics.roc_auc else "reject"
        elif has_drifted and day >= cooldown_end:
            training_data = _get_recent_transactions(
                history, feed, day, policy.training_window
            )
            if all(class_counts(select_model_input(training_data)).values()):
                latest_version = latest_version + 1
                cooldown_end = day + policy.pause
                action = "retrain"
                challenger = _train_and_evaluate(
                    latest_version, training_data, payments, daily_counts, root
                )

        champion_values = (
            day,
            metrics.scored_count,
            metrics.fraud_count,
            champion.version,
            metrics.roc_auc,
        )
        challenger_values = (challenger.version if challenger else None, challenger_auc)
        decisions.append(
            (
                *champion_values,
                drift.feature,
                drift.psi,
                has_drifted,
                *challenger_values,
                action,
            )
        )
        if action == "promote":
            champion, challenger = challenger, None
        elif action == "reject":
            challenger = None

    table = Table(history.sparkSession, root, MODEL_DECISIONS)
    table.replace(
        create_small_dataframe(table.spark, decisions, MODEL_DECISIONS.ddl),
        progress={"champion": champion.path},
    )
    return table.read()
