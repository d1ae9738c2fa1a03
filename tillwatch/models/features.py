"""Feature engineering and preprocessing that turn transactions into feature vectors."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import starmap
from typing import NamedTuple

from pyspark.ml import Transformer
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.param import Param
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_repeat,
    avg,
    coalesce,
    col,
    concat,
    hour,
    lit,
    log1p,
    pmod,
    raise_error,
    stddev_pop,
    weekday,
    when,
)

from tillwatch.functions.clock import is_night
from tillwatch.functions.money import zero_if_null

CATEGORICAL = ("country", "category")
NUMERIC = ("amount", "log_amount", "hour", "day_of_week", "is_night")
INPUTS = CATEGORICAL + NUMERIC

# Each distinct value adds a dimension to the feature vector. Higher cardinality indicates an ID, not a category.
MAX_VOCABULARY = 20_000


class ColumnStats(NamedTuple):
    """Training statistics for a column. ``scale`` is the population standard deviation, or 1 if constant."""

    mean: float | None
    scale: float


Vocabularies = Mapping[str, Sequence[str]]
Scaling = Mapping[str, ColumnStats]


def engineer_features(transactions: DataFrame) -> DataFrame:
    """Add the numeric inputs and the binary ``label``. ``day_of_week`` starts at 0 for Monday."""
    return transactions.withColumns(
        {
            "amount": col("amount").cast("double"),
            "log_amount": log1p("amount"),
            "hour": hour("tx_timestamp"),
            "day_of_week": weekday("tx_timestamp"),
            "is_night": is_night("tx_timestamp").cast("int"),
            "label": col("is_fraud").cast("int"),
        }
    )


def select_model_input(transactions: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Engineer features and select ``transaction_id``, the inputs, ``label`` and any ``passthrough_cols``."""
    return engineer_features(transactions).select(
        "transaction_id", *INPUTS, "label", *passthrough_cols
    )


def fit_vocabularies(
    train: DataFrame,
    columns: Sequence[str] = CATEGORICAL,
    max_values: int = MAX_VOCABULARY,
) -> Vocabularies:
    """Return each column's distinct training values in code point order. Raise if the total exceeds ``max_values``."""
    distinct_df = (
        train.unpivot([], list(columns), "column", "value").dropna().distinct()
    )
    rows = distinct_df.orderBy("value").limit(max_values + 1).collect()
    if len(rows) > max_values:
        raise ValueError(
            f"{', '.join(columns)} have more than {max_values} values to encode"
        )
    return {
        column: [row.value for row in rows if row.column == column]
        for column in columns
    }


def fit_scaling(train: DataFrame, columns: Sequence[str] = NUMERIC) -> Scaling:
    """Compute the mean and scale of each column in the training data."""

    def build_stats_expr(column: str) -> Column:
        mean_and_stddev = array(avg(column), stddev_pop(column))
        return when(F.min(column) < F.max(column), mean_and_stddev).otherwise(
            array(F.min(column), lit(1.0))
        )

    return {
        column: ColumnStats(*stats)
        for column, stats in zip(
            columns, train.agg(*map(build_stats_expr, columns)).first()
        )
    }


def _vocabulary_index(column: str, vocabulary: Sequence[str]) -> Column:
    """Return the 1-based vocabulary index of a value, or 0 if it is unseen."""
    return zero_if_null(
        array_position(lit(list(vocabulary)).cast("array<string>"), col(column))
    ).cast("int")


def _index(column: str, vocabulary: Sequence[str]) -> Column:
    """Return a value's MLlib category index. Unseen values get the last index, which one-hot encoding drops."""
    num_categories = len(vocabulary) + 1
    index = pmod(_vocabulary_index(column, vocabulary) - 1, lit(num_categories))
    return index.alias(
        f"_{column}_index",
        metadata={"ml_attr": {"type": "nominal", "num_vals": num_categories}},
    )


def _indicators(column: str, vocabulary: Sequence[str], sql_type: str) -> Column:
    size = len(vocabulary)
    # Every one-hot vector, and the all-zero vector, is a slice of one constant array with a single 1 in the middle.
    zeros = array_repeat(lit(0), size)
    template = concat(zeros, array(lit(1)), zeros).cast(f"array<{sql_type}>")
    return F.slice(template, size + 2 - _vocabulary_index(column, vocabulary), size)


def z_score(value: Column, stats: ColumnStats) -> Column:
    """Standardize a value using the training mean and scale."""
    return (value - lit(stats.mean).cast("double")) / stats.scale


def required(value: Column, name: str) -> Column:
    """Return the value of a required model input, failing the job if it is null."""
    return coalesce(value, raise_error(lit(f"the model input {name} is null")))


def one_hot(
    train: DataFrame, df: DataFrame, columns: Sequence[str] = CATEGORICAL
) -> DataFrame:
    """Add ``<column>_vector``, one-hot encoded over the training values. Unseen values encode as all zeros."""
    vocabularies = fit_vocabularies(train, columns).items()
    return df.withColumns(
        {
            f"{name}_vector": _indicators(name, values, "int")
            for name, values in vocabularies
        }
    )


def standardize(
    train: DataFrame, df: DataFrame, columns: Sequence[str] = NUMERIC
) -> DataFrame:
    """Add ``z_<column>``, standardized with the statistics of ``train``, or null if ``train`` is empty."""
    scaling = fit_scaling(train, columns).items()
    return df.withColumns(
        {f"z_{name}": z_score(col(name), stats) for name, stats in scaling}
    )


class FeatureEncoder(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Fitted preprocessing stage that adds ``features``: one-hot indicators followed by z-scores.

    Replaces MLlib's indexer and scaler, which behave slightly differently: they scale by the sample standard
    deviation, zero out constant columns, and cannot encode empty strings.
    """

    def __init__(
        self, vocabularies: Vocabularies | None = None, scaling: Scaling | None = None
    ):
        super().__init__()
        self.fitted = Param(self, "fitted", "what was learned from the training rows")
        self._set(fitted={"vocabularies": vocabularies, "scaling": scaling})

    def vocabularies(self) -> Vocabularies:
        """Return the vocabulary of each categorical input."""
        return self.getOrDefault(self.fitted)["vocabularies"]

    def scaling(self) -> Scaling:
        """Return the mean and scale of each numeric input."""
        return {
            name: ColumnStats(*stats)
            for name, stats in self.getOrDefault(self.fitted)["scaling"].items()
        }

    def places(self) -> dict[str, Column]:
        """Return the 1-based vocabulary index of each categorical input, or 0 for unseen values."""
        return {
            name: _vocabulary_index(name, values)
            for name, values in self.vocabularies().items()
        }

    def feature_names(self) -> list[str]:
        """Return the feature names in vector order, such as ``country_FR`` and ``log_amount``."""
        indicators = [
            f"{name}_{value}"
            for name, values in self.vocabularies().items()
            for value in values
        ]
        return indicators + list(self.scaling())

    def feature_array(self) -> Column:
        """Return the feature vector as a plain array of doubles, for use outside MLlib."""
        indicators = [
            _indicators(name, values, "double")
            for name, values in self.vocabularies().items()
        ]
        return concat(*indicators, array(*self.z_scores().values()))

    def z_scores(self) -> dict[str, Column]:
        """Return the z-score of each numeric input, as used in the feature vector."""
        return {
            name: z_score(col(name), stats) for name, stats in self.scaling().items()
        }

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scaled_cols = {
            f"_{name}_scaled": value for name, value in self.z_scores().items()
        }
        indexed_df = dataset.withColumns(scaled_cols).select(
            "*", *starmap(_index, self.vocabularies().items())
        )
        index_cols, indicator_cols = (
            [f"_{name}_{suffix}" for name in self.vocabularies()]
            for suffix in ("index", "indicators")
        )
        # The index columns carry their category count in metadata, so this fit does not scan the data.
        encoded_df = (
            OneHotEncoder(inputCols=index_cols, outputCols=indicator_cols)
            .fit(indexed_df)
            .transform(indexed_df)
        )
        assembled_df = VectorAssembler(
            inputCols=[*indicator_cols, *scaled_cols], outputCol="features"
        ).transform(encoded_df)
        # Clear the assembler's metadata so that trees treat every feature as continuous.
        return assembled_df.select(*dataset.columns, "features").withMetadata(
            "features", {}
        )


def fit_feature_encoder(
    train: DataFrame, max_values: int = MAX_VOCABULARY
) -> FeatureEncoder:
    """Fit the vocabularies and scaling statistics on the training data only."""
    return FeatureEncoder(
        fit_vocabularies(train, max_values=max_values), fit_scaling(train)
    )
