"""Class balancing with synthetic frauds (SMOTE; Chawla et al., 2002), using exact nearest neighbours.

Frauds with the same country, category, hour and weekday differ only in amount, so they form a *line* on which
the nearest neighbours are adjacent in sort order. Each fraud also belongs to three lines that wildcard its country,
its category or both. Its own lines provide the initial neighbours and a search radius. Lines in other time slots
are then probed only if they could contain a closer neighbour, so more frauds mean fewer probes per fraud.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    inline,
    lit,
    sequence,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
    zip_with,
)

from tillwatch.models.features import (
    CATEGORICAL,
    INPUTS,
    NUMERIC,
    Scaling,
    engineer_features,
    fit_feature_encoder,
)
from tillwatch.models.sampling import SEED, class_counts
from tillwatch.operators.joins import lookup_join
from tillwatch.operators.ordered import (
    number_rows,
    over_large_groups,
    running_max,
    top_rows_per_group,
)
from tillwatch.reporting import log
from tillwatch.runtime import create_small_dataframe, written

NEIGHBOURS = 5

_TIME_FEATURES = ("hour", "day_of_week", "is_night")
_LINE_SORT_COLUMNS = ["line", *_TIME_FEATURES, "amount"]
# The one-hot encodings of two different categories differ in two positions.
_CATEGORY_MISMATCH_DISTANCE = 2


def _squared_distance(columns: tuple[str, ...], scaling: Scaling) -> Column:
    """Return the scaled squared distance between a row's numeric ``columns`` and those in its ``other`` struct.

    The scales are rounded so that floating-point summation order cannot affect tie-breaking.
    """
    deltas = [
        (col(name) - col("other")[name]) / float(f"{scaling[name].scale:.9g}")
        for name in columns
    ]
    return sum(delta * delta for delta in deltas)


def _explode_search_lines() -> Column:
    lines = []
    for mask in product((False, True), repeat=len(CATEGORICAL)):
        line = struct(
            *[
                when(lit(fixed), col(name)).alias(name)
                for name, fixed in zip(CATEGORICAL, mask)
            ]
        )
        lines.append(
            struct(
                line.alias("line"),
                lit(_CATEGORY_MISMATCH_DISTANCE * mask.count(False)).alias("mismatch"),
            )
        )
    return inline(array(*lines))


def find_nearest_frauds(
    frauds: DataFrame, scaling: Scaling, k: int = NEIGHBOURS
) -> DataFrame:
    """Return each fraud's ``k`` nearest neighbours as ``neighbour_id``, squared ``distance`` and ``rank_no``."""
    exploded = frauds.select("transaction_id", *INPUTS, _explode_search_lines())
    indexed = written(
        number_rows(exploded, [*_LINE_SORT_COLUMNS, "transaction_id"], "place")
    )
    neighbour_lookup = indexed.select(
        "place", struct("transaction_id", *INPUTS).alias("other")
    )
    mismatches = sum(
        (col(name) != col("other")[name]).cast("int") for name in CATEGORICAL
    )
    distance = _CATEGORY_MISMATCH_DISTANCE * mismatches + _squared_distance(
        NUMERIC, scaling
    )

    def find_candidates(probes: DataFrame) -> DataFrame:
        positions = explode(sequence(col("place") - k, col("place") + k)).alias("place")
        joined = lookup_join(
            probes.select("transaction_id", *INPUTS, positions),
            neighbour_lookup,
            ["place"],
        )
        pairs = joined.select(
            "transaction_id",
            joined.other.transaction_id.alias("neighbour_id"),
            distance.alias("distance"),
        )
        return pairs.filter(col("transaction_id") != col("neighbour_id"))

    def select_nearest(pairs: DataFrame) -> DataFrame:
        return written(
            top_rows_per_group(
                pairs.distinct(), ["transaction_id"], ["distance", "neighbour_id"], k
            )
        )

    initial_knn = select_nearest(find_candidates(indexed))
    week_rows = [
        (datetime(2024, 1, 1) + timedelta(hours=hour), 0.0, False)
        for hour in range(7 * 24)
    ]
    schema = "tx_timestamp timestamp_ntz, amount double, is_fraud boolean"
    time_slots = engineer_features(
        create_small_dataframe(frauds.sparkSession, week_rows, schema)
    )
    time_distance = _squared_distance(_TIME_FEATURES, scaling)
    probes = (
        lookup_join(
            indexed,
            initial_knn.groupBy("transaction_id").agg(
                F.max("distance").alias("radius")
            ),
            ["transaction_id"],
        )
        .filter(col("mismatch") < col("radius"))
        .withColumn(
            "times", time_slots.agg(collect_list(struct(*_TIME_FEATURES))).scalar()
        )
        .withColumn("other", explode("times"))
        .filter((time_distance > 0) & (col("mismatch") + time_distance < col("radius")))
        .select(
            "line", "other.*", "amount", "transaction_id", struct(*INPUTS).alias("own")
        )
    )
    index_entries = indexed.select(*_LINE_SORT_COLUMNS, "transaction_id", "place")
    combined = written(probes).unionByName(index_entries, allowMissingColumns=True)
    filled = over_large_groups(
        combined,
        [],
        [*_LINE_SORT_COLUMNS, "transaction_id"],
        reached=running_max(col("place")),
    )
    located_probes = filled.filter(col("own").isNotNull())
    position = coalesce("reached", lit(0)).alias("place")
    return select_nearest(
        find_candidates(
            located_probes.select("transaction_id", "own.*", position)
        ).unionByName(initial_knn.drop("rank_no"))
    )


def smote(train: DataFrame, k: int = NEIGHBOURS, seed: int = SEED) -> DataFrame:
    """Generate enough synthetic frauds to balance the classes, or none if there are fewer than two real frauds.

    Real frauds are assigned as ``source_id`` round-robin. ``features`` is interpolated a random fraction ``gap`` of
    the way to one of the source's ``k`` nearest frauds. All random values are hashes of ``sample_no``, so they are
    independent of partitioning and row order.
    """
    counts = class_counts(train)
    encoder = fit_feature_encoder(train)
    n_samples = max(counts[0] - counts[1], 0) if counts[1] > 1 else 0
    log.info(
        "Frauds: %d before and %d after oversampling. Other rows: %d",
        counts[1],
        counts[1] + n_samples,
        counts[0],
    )

    frauds = written(train.filter(col("label") == 1))
    vectors = frauds.select("transaction_id", encoder.feature_array().alias("source"))
    neighbours = find_nearest_frauds(frauds, encoder.scaling(), k).drop("distance")

    def draw_uniform(salt: str) -> Column:
        return shiftrightunsigned(xxhash64(lit(seed), lit(salt), "id"), 11) / 2**53

    samples = train.sparkSession.range(n_samples).select(
        (col("id") + 1).alias("sample_no"),
        (col("id") % max(counts[1], 1) + 1).alias("row_no"),
        (floor(draw_uniform("neighbour") * min(k, counts[1] - 1)) + 1)
        .cast("int")
        .alias("rank_no"),
        draw_uniform("gap").alias("gap"),
    )
    sources = number_rows(
        frauds.select("transaction_id"),
        [xxhash64(lit(seed), "transaction_id"), "transaction_id"],
    )
    pairs = sources.join(neighbours, "transaction_id").join(vectors, "transaction_id")
    pairs = pairs.join(vectors.toDF("neighbour_id", "neighbour"), "neighbour_id")
    features = zip_with(
        "source", "neighbour", lambda start, end: start + col("gap") * (end - start)
    )
    return lookup_join(samples, pairs, ["row_no", "rank_no"]).select(
        "sample_no",
        col("transaction_id").alias("source_id"),
        "neighbour_id",
        "gap",
        features.alias("features"),
    )
