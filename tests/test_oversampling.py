"""Tests that SMOTE interpolates between a real fraud sample and one of its exact nearest neighbours."""

from __future__ import annotations

import numpy as np
import pytest

from tests.building import transaction
from tests.comparing import assert_same_rows, local
from tests.exact_models import build_design_matrix
from tillwatch.models.features import select_model_input
from tillwatch.models.oversampling import smote
from tillwatch.plans.features.queries import smote_oversampling
from tillwatch.sources.inputs import card_transactions


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
def test_smote_balances_classes_by_interpolating_exact_neighbours(
    spark, request, tables
):
    payments_pdf = local(card_transactions(spark, request.getfixturevalue(tables)))
    fraud_pdf = payments_pdf[payments_pdf.is_fraud]
    vectors = (
        build_design_matrix(payments_pdf, fraud_pdf)
        .drop(columns="intercept")
        .to_numpy()
    )
    distances = np.linalg.norm(vectors[:, None] - vectors, axis=2)
    samples_pdf = local(smote_oversampling(spark, request.getfixturevalue(tables)))
    index_by_id = {
        transaction_id: idx
        for idx, transaction_id in enumerate(fraud_pdf.transaction_id)
    }
    source_idx = samples_pdf.source_id.map(index_by_id)
    neighbour_idx = samples_pdf.neighbour_id.map(index_by_id)

    assert sorted(samples_pdf.sample_no) == list(
        range(1, len(payments_pdf) - 2 * len(fraud_pdf) + 1)
    )
    assert (
        np.ptp(np.bincount(source_idx, minlength=len(fraud_pdf))) <= 1
        and (source_idx != neighbour_idx).all()
    )
    assert (
        distances[source_idx, neighbour_idx] <= np.sort(distances)[source_idx, 5] + 1e-7
    ).all()
    assert samples_pdf.gap.between(
        0, 1
    ).all() and samples_pdf.gap.mean() == pytest.approx(0.5, abs=0.06)
    expected = vectors[source_idx] + samples_pdf.gap.to_numpy()[:, None] * (
        vectors[neighbour_idx] - vectors[source_idx]
    )
    np.testing.assert_allclose(np.stack(samples_pdf.features), expected, atol=1e-9)


def test_two_frauds_are_mutual_neighbours_regardless_of_partitioning(frame):
    df = select_model_input(
        frame([transaction(n, amount=str(n), is_fraud=n < 2) for n in range(9)])
    )
    samples = smote(df).collect()
    assert len(samples) == 5 and all(
        {row.source_id, row.neighbour_id} == {"TX-00000", "TX-00001"} for row in samples
    )
    assert_same_rows(smote(df.repartition(4)).collect(), samples)


@pytest.mark.parametrize(("frauds", "others"), [(0, 0), (1, 5), (4, 3)])
def test_smote_returns_empty_for_fewer_than_two_frauds_or_fraud_majority(
    frame, frauds, others
):
    assert smote(
        select_model_input(
            frame([transaction(n, is_fraud=n < frauds) for n in range(frauds + others)])
        )
    ).isEmpty()
