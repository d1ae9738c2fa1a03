from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql.functions import avg, col, lit

from tests.llm.texts import (
    CONFLICTING_COLUMN_NAMES,
    collect_row_counts,
    edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tillwatch.llm.importance import gumbel_top_k, resample, select_documents
from tillwatch.llm.queries import read_table, wanted_labels
from tillwatch.runtime import create_small_dataframe


def _make_labels_df(spark, rows):
    return create_small_dataframe(spark, rows, "doc_id long, wanted boolean")


def test_selection_agrees_with_held_out_labels(spark, medium_dir):
    is_held_out = col("doc_id") % 3 == 0
    resampled_df = resample(
        read_table(spark, medium_dir, "documents"),
        wanted_labels(spark, medium_dir).filter(~is_held_out),
    )
    eval_df = resampled_df.join(
        read_table(spark, medium_dir, "labels").filter(
            is_held_out & (col("toxic") == 0)
        ),
        "doc_id",
    )
    selection_rates = dict(
        eval_df.groupBy("quality").agg(avg(col("selected").cast("int"))).collect()
    )
    assert selection_rates[1] > 0.97 and selection_rates[0] < 0.1


def test_drops_low_quality_and_off_target_documents_and_keeps_edge_cases(
    spark, documents
):
    # Synthetic low-quality text, plus a placeholder word for toxic language.
    def make_text(doc_id):
        words = generate_text(doc_id, 60).split()
        bad_variants = {
            0: [f"{word}!!" for word in words],
            1: [words[0]] * 60,
            2: [*words[:30], "grumph", *words[30:]],
        }
        return " ".join(bad_variants.get(doc_id % 10, words))

    rows = [(doc_id, make_text(doc_id)) for doc_id in range(600)]
    edge_cases = edge_case_documents()
    labels = [(doc_id, doc_id % 10 > 2) for doc_id in range(300)]
    labels += [(None, True), (5, None), (0, True), (7, True), (-1, True)]
    docs_df = with_conflicting_columns(documents(rows + edge_cases))
    selected_df = select_documents(docs_df, _make_labels_df(spark, labels))
    assert selected_df.columns == docs_df.columns
    assert collect_row_counts(selected_df) == Counter(
        (*row, *CONFLICTING_COLUMN_NAMES)
        for row in edge_cases + [row for row in rows if row[0] % 10 > 2]
    )


def test_filters_unlabelled_variants_of_rejected_word_by_stem(spark, documents):
    # A placeholder word for toxic language, with a different suffix in each document.
    rows = [
        (
            doc_id,
            generate_text(doc_id, 60)
            + (f" grumph{doc_id}" if doc_id % 10 == 0 else ""),
        )
        for doc_id in range(600)
    ]
    selected_df = select_documents(
        documents(rows),
        _make_labels_df(spark, [(doc_id, doc_id % 10 > 0) for doc_id in range(300)]),
    )
    assert collect_row_counts(selected_df) == Counter(
        row for row in rows if row[0] % 10
    )


def test_gumbel_top_k_samples_k_rows_by_weight_regardless_of_partitioning(spark):
    keys_df = spark.range(40_000).select(
        col("id").alias("key_id"), lit(0).alias("key_hash")
    )
    weights_df = keys_df.withColumn("log_weight", col("key_id") % 2 * math.log(3))
    sample, repartitioned_sample, reseeded_sample = (
        {
            row.key_id
            for row in gumbel_top_k(df, 1000, seed).filter("selected").collect()
        }
        for df, seed in [
            (weights_df, 0),
            (weights_df.repartition(5), 0),
            (weights_df, 1),
        ]
    )
    assert len(sample) == 1000 and sample == repartitioned_sample != reseeded_sample
    assert sum(key % 2 for key in sample) == pytest.approx(750, abs=50)


def test_empty_labels_keep_all_rows_and_empty_input_returns_no_rows(spark, documents):
    assert (
        select_documents(
            documents([(1, "a a a"), (2, None)]), _make_labels_df(spark, [])
        ).count()
        == 2
    )
    assert select_documents(
        documents([]), _make_labels_df(spark, [(1, True)])
    ).isEmpty()
