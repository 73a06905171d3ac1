"""Test queries with no SQL equivalent: messages, recalibration and error-bounded estimates."""

import json

import numpy as np
import pytest

from auscult.plans import evaluation, ingestion, monitoring, scoring
from auscult.plans.evaluation_sql import MONTHLY_ROC_AUC
from auscult.plans.monitoring_sql import FLAGGED_PATIENTS
from auscult.schema import FEATURES, FIELDS, NUMERIC_FIELDS
from tests import brute_force
from tests.brute_force import ReferenceLogisticRegression, log_loss, usable_scores
from tests.comparing import assert_same_rows, query_duckdb


def test_published_messages_map_csv_headers_to_values(spark, any_dir):
    expected = brute_force.expected_messages(any_dir)
    rows = ingestion.publish_csv_messages(spark, any_dir).collect()

    assert sorted(row[:2] for row in rows) == sorted(expected)
    for row in rows:
        payload = expected[row[:2]]
        assert json.loads(row.value) == payload
        assert [row[name] for name in FIELDS] == [
            payload.get(name) or None for name in FIELDS
        ]


def test_replayed_records_arrive_exactly_once_and_unchanged(spark, any_dir):
    rows = ingestion.replay_records_stream(spark, any_dir).collect()
    expected = query_duckdb(
        any_dir, f"SELECT record_id, {', '.join(FIELDS)} FROM exam_records"
    ).fetchall()

    assert_same_rows((row[:-1] for row in rows), expected, tolerance=0)
    for row in rows:
        non_null_fields = [
            name for name, value in zip(FIELDS, row[1:]) if value is not None
        ]
        assert list(json.loads(row.value)) == non_null_fields


def test_isotonic_recalibration(spark, any_dir):
    expected = []
    for name, group in usable_scores(any_dir).groupby("model_name"):
        points = group.groupby("score").label.agg(["sum", "count"])
        fitted = brute_force.fit_isotonic(points["sum"], points["count"])
        expected += [
            (name, *point) for point in zip(points.index, points["count"], fitted)
        ]

    actual = evaluation.isotonic_recalibration(spark, any_dir).collect()
    assert sorted(map(tuple, actual)) == sorted(expected)


def test_logistic_recalibration(spark, any_dir):
    actual = {
        row.model_name: row
        for row in evaluation.logistic_recalibration(spark, any_dir).collect()
    }
    for name, group in usable_scores(any_dir).groupby("model_name"):
        probs = group.score.clip(0.000001, 0.999999).to_numpy()
        x = np.log(probs / (1 - probs))[:, None]
        positive = group.label.to_numpy() == 1
        if (x[positive] > x[~positive].T).any() and (
            x[positive] < x[~positive].T
        ).any():
            fit = ReferenceLogisticRegression(x, group.label, strength=0)
            slope = fit.coefficients[1] / fit.spreads[0]
            losses = log_loss(group.label, probs), log_loss(group.label, fit.chances(x))
            expected = (
                len(group),
                *losses,
                slope,
                fit.coefficients[0] - slope * fit.means[0],
            )
            assert actual.pop(name)[1:] == pytest.approx(expected, rel=1e-6, abs=1e-7)

    assert not actual


def test_approximate_auc_is_within_error_bound(spark, any_dir):
    estimates = sorted(evaluation.roc_auc_approx(spark, any_dir).collect())
    exact = sorted(query_duckdb(any_dir, MONTHLY_ROC_AUC).fetchall())

    assert [row[:-1] for row in estimates] == [row[:-1] for row in exact]
    assert [row.auc for row in estimates] == pytest.approx(
        [row[-1] for row in exact], abs=0.005
    )


def test_flagged_patient_counts_are_within_error_bound(spark, any_dir):
    estimates = {
        row[:3]: row.patients
        for row in monitoring.flagged_patients_approx(spark, any_dir).collect()
    }
    exact = {
        row[:3]: row[3] for row in query_duckdb(any_dir, FLAGGED_PATIENTS).fetchall()
    }

    assert estimates == pytest.approx(exact, rel=0.05, abs=2)


def test_percentiles_are_within_rank_error_bound(spark, any_dir):
    exams = query_duckdb(any_dir, "FROM exam_records WHERE output IN (0, 1)").df()
    rows = {
        row[:3]: row
        for row in monitoring.numeric_percentiles_approx(spark, any_dir).collect()
    }
    for name in NUMERIC_FIELDS:
        for label, column in exams.groupby("output")[name]:
            values = column.to_numpy(float, na_value=np.nan)
            values = values[np.isfinite(values)]
            for percentile in (1, 5, 25, 50, 75, 95, 99) if len(values) else ():
                _, _, _, n, estimate = rows.pop((name, label, percentile))
                assert n == len(values) and estimate in values
                assert sum(values < estimate) <= (percentile / 100 + 0.002) * n + 1
                assert sum(values <= estimate) >= (percentile / 100 - 0.002) * n - 1

    assert not rows


def test_bootstrap_intervals_match_normal_approximation(spark, any_dir):
    intervals = {
        row[:2]: row
        for row in evaluation.bootstrap_metric_intervals(spark, any_dir).collect()
    }
    for name, group in usable_scores(any_dir).groupby("model_name"):
        is_correct = group.label == group.prediction
        outcomes_by_metric = {
            "accuracy": is_correct,
            "sensitivity": is_correct[group.label == 1],
            "specificity": is_correct[group.label == 0],
            "precision": is_correct[group.prediction == 1],
        }
        for metric, outcomes in outcomes_by_metric.items():
            if outcomes.empty:
                continue
            row, proportion = intervals.pop((name, metric)), outcomes.mean()
            assert (row.n, row.estimate) == (len(outcomes), pytest.approx(proportion))
            assert 0 <= row.ci_low <= row.ci_high <= 1
            if row.n >= 200 and 0.1 <= proportion <= 0.9:
                std_error = np.sqrt(proportion * (1 - proportion) / row.n)
                normal_ci = proportion - 1.96 * std_error, proportion + 1.96 * std_error
                assert (row.ci_low, row.ci_high) == pytest.approx(
                    normal_ci, abs=0.75 * std_error
                )

    assert not intervals


def test_permutation_importance_is_close_to_mean_over_permutations(
    spark, any_dir, models
):
    exams = brute_force.trainable_exams(any_dir)
    scorer = models["perceptron"].scorer()
    columns = {name: exams[name].to_numpy(float) for name in FEATURES}
    permute = np.random.default_rng(1).permutation
    rows = scoring.permutation_importance(spark, any_dir).collect()

    def accuracy(**overrides):
        return np.mean((scorer(columns | overrides) > 0.5) == exams.label)

    assert sorted(row.feature for row in rows) == (
        sorted(FEATURES) if len(exams) else []
    )
    for name, n, baseline, permuted, importance in rows:
        expected = np.mean(
            [accuracy(**{name: permute(columns[name])}) for _ in range(10)]
        )
        assert (n, baseline, importance) == (
            len(exams),
            pytest.approx(accuracy()),
            baseline - permuted,
        )
        assert permuted == pytest.approx(expected, abs=2 / np.sqrt(n))
