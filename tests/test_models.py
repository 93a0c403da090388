"""Tests for feature encodings and classifiers, using brute-force references and performance on held-out data."""

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.ml import PipelineModel

from kerbside.models import chronic_disease, encoding, turned_away
from kerbside.models.classifier import report_area_under_roc
from kerbside.operators import joins
from kerbside.sources.layouts import CHRONIC_DISEASE, COMPARED_DIAGNOSIS_COLUMNS
from kerbside.sources.tables import read_table, create_small_dataframe, table_path
from tests.support import assert_same_rows, collect_sorted_rows, write_tables


def records(data_dir, table):
    return pq.read_table(table_path(data_dir, table)).to_pylist()


def compute_pairwise_auc(labels, scores):
    labels = np.array(labels, dtype=bool)
    scores = np.array(scores)
    margins = scores[labels, None] - scores[None, ~labels]
    return (np.sign(margins).mean() + 1) / 2 if margins.size else None


def fit_newton_reference(patients):
    """Fit ridge logistic regression by Newton's method; return complete rows, features, labels and probabilities."""
    required_columns = (CHRONIC_DISEASE, *COMPARED_DIAGNOSIS_COLUMNS)
    complete_rows = [
        row
        for row in patients
        if all(row[name] is not None for name in required_columns)
    ]
    features = np.array(
        [
            [row[name] != 0 for name in COMPARED_DIAGNOSIS_COLUMNS]
            for row in complete_rows
        ],
        dtype=float,
    )
    labels = np.array([row[CHRONIC_DISEASE] != 0 for row in complete_rows])
    design_matrix = np.column_stack([np.ones(len(features)), features])
    penalty = np.diag([0, *[2 * chronic_disease.RIDGE_PENALTY] * 4]) * len(features)
    weights = np.zeros(5)
    for _ in range(30):
        probs = 1 / (1 + np.exp(-design_matrix @ weights))
        hessian = design_matrix.T * (probs * (1 - probs)) @ design_matrix + penalty
        weights -= np.linalg.solve(
            hessian, design_matrix.T @ (probs - labels) + penalty @ weights
        )
    return complete_rows, features, labels, probs


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_chronic_disease_fit_matches_newton_reference(spark, request, folder, tmp_path):
    data_dir = request.getfixturevalue(folder)
    complete_rows, features, labels, probs = fit_newton_reference(
        records(data_dir, "patients")
    )

    combinations = chronic_disease.chronic_disease_fit(
        spark, data_dir, str(tmp_path / "model")
    ).collect()
    assert sum(row.row_count for row in combinations) == len(complete_rows)
    for row in combinations:
        mask = (features == row[:4]).all(axis=1)
        assert row[4:] == pytest.approx(
            (mask.sum(), labels[mask].sum(), probs[mask][0]), abs=1e-5
        )
    assert len(PipelineModel.load(str(tmp_path / "model")).stages[-1].coefficients) == 4

    quarterly_metrics = chronic_disease.chronic_disease_fit_summary(
        spark, data_dir
    ).collect()
    assert sum(row.row_count for row in quarterly_metrics) == len(complete_rows)
    log_losses = -np.log(np.where(labels, probs, 1 - probs))
    for row in quarterly_metrics:
        mask = np.array(
            [record["quartername"] == row.quartername for record in complete_rows]
        )
        expected = (
            mask.sum(),
            labels[mask].sum(),
            log_losses[mask].mean(),
            compute_pairwise_auc(labels[mask], probs[mask].round(12)),
        )
        assert row[1:] == pytest.approx(expected, abs=1e-5)


def test_chronic_disease_fit_is_empty_for_single_class(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        patients=[dict.fromkeys((CHRONIC_DISEASE, *COMPARED_DIAGNOSIS_COLUMNS), 1), {}],
    )
    assert chronic_disease.chronic_disease_fit(spark, data_dir).isEmpty()
    assert chronic_disease.chronic_disease_fit_summary(spark, data_dir).isEmpty()


def test_classifier_meets_held_out_auc_threshold_without_label_leakage(
    spark, medium_dir, tmp_path
):
    scores_df = chronic_disease.chronic_disease_scores(spark, medium_dir)
    held_out_df = scores_df.filter("held_out AND label IS NOT NULL")
    auc = compute_pairwise_auc(
        *zip(*collect_sorted_rows(held_out_df, "label", "probability"))
    )
    assert auc >= 0.65
    assert report_area_under_roc(held_out_df, "held-out people") == pytest.approx(auc)

    patients = records(medium_dir, "patients")
    for row in patients:
        if row["patientlinkid"] is not None and row["patientlinkid"] % 5 == 0:
            row[CHRONIC_DISEASE] = 0 if row[CHRONIC_DISEASE] else 1
    flipped_scores_df = chronic_disease.chronic_disease_scores(
        spark, write_tables(tmp_path, patients=patients)
    )
    assert_same_rows(
        *(
            df.select("patientid", "probability").collect()
            for df in (flipped_scores_df, scores_df)
        )
    )


def test_classifier_scores_edge_case_records(spark, awkward_dir):
    probs = [
        row.probability
        for row in chronic_disease.chronic_disease_scores(spark, awkward_dir).collect()
    ]
    assert len(probs) == len(records(awkward_dir, "patients"))
    assert all(0 <= prob <= 1 for prob in probs)


def test_risk_model_meets_auc_threshold_and_scores_unseen_sites(
    spark, medium_dir, awkward_dir, tmp_path
):
    scores_df = turned_away.turned_away_risk(spark, medium_dir, str(tmp_path / "model"))
    assert (
        compute_pairwise_auc(
            *zip(*collect_sorted_rows(scores_df, "label", "probability"))
        )
        >= 0.72
    )

    unseen_df = turned_away.prepare_model_inputs(
        read_table(spark, awkward_dir, "shift_reports")
    )
    predictions = (
        turned_away.RiskModel.load(spark, str(tmp_path / "model"))
        .score(unseen_df)
        .collect()
    )
    assert len(predictions) == unseen_df.count()
    assert all(0 <= row.probability <= 1 for row in predictions)


def test_risk_defaults_to_one_half_without_training_data(spark, tmp_path):
    held_out_rows = [
        {"shift_report_date": "1/7/2024 12:00:00 AM", "site": "Hub", "turned_away": 3}
    ] * 5
    scores_df = turned_away.turned_away_risk(
        spark, write_tables(tmp_path, shift_reports=held_out_rows)
    )
    assert collect_sorted_rows(scores_df, "label", "probability") == [(1, 0.5)] * 5


@pytest.mark.parametrize(
    "broadcast_bytes",
    [joins.BROADCAST_BYTES, 0],
    ids=["small mapping", "large mapping"],
)
def test_null_and_unseen_categories_get_the_next_index(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    train_df = create_small_dataframe(
        spark,
        [("b", None), ("b", None), ("", None), ("a", None)],
        "gender string, atsi string",
    )
    test_df = create_small_dataframe(
        spark,
        [("a", "x"), ("b", None), ("new", None), (None, None)],
        "gender string, atsi string",
    )
    indexed_df = encoding.apply_category_index(
        test_df,
        encoding.fit_category_index(train_df, ["gender", "atsi"]),
        ["gender", "atsi"],
    )
    assert collect_sorted_rows(indexed_df) == [
        (None, None, 3, 0),
        ("a", "x", 2, 0),
        ("b", None, 0, 0),
        ("new", None, 3, 0),
    ]


def test_stored_indexes_match_category_mapping(spark, awkward_dir, target):
    mapping_df = encoding.index_patient_categories(spark, awkward_dir, target).filter(
        "attribute = 'gender'"
    )
    stored_counts_df = (
        target.read(encoding.INDEXED_PATIENTS).groupBy("gender_index").count()
    )
    assert collect_sorted_rows(stored_counts_df) == collect_sorted_rows(
        mapping_df, "category_index", "row_count"
    )


def test_hashed_vectors_match_reported_slot_counts(
    spark, awkward_dir, sample_dir, target
):
    tokens = encoding.hash_patient_features(spark, awkward_dir, target).collect()
    reported_counts = Counter()
    stored_counts = Counter()
    for token in tokens:
        reported_counts[token.slot] += token.row_count
    for row in target.read(encoding.HASHED_PATIENTS).collect():
        stored_counts.update(dict(zip(row.features.indices, row.features.values)))
    assert stored_counts == reported_counts
    assert len(reported_counts) >= len(tokens) - 2 and all(
        0 <= slot < encoding.NUM_HASH_FEATURES for slot in reported_counts
    )

    sample_slots = {
        token[:2]: token.slot
        for token in encoding.hash_patient_features(spark, sample_dir).collect()
    }
    shared_tokens = [token for token in tokens if token[:2] in sample_slots]
    assert shared_tokens and all(
        token.slot == sample_slots[token[:2]] for token in shared_tokens
    )
