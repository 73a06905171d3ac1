"""Check model quality against a converged fit, and converged fits against a brute-force reference."""

import numpy as np
import pandas as pd
import pytest

from auscult.plans import training
from auscult.schema import CATEGORY_MAX_CODES, FEATURES, FIELDS, NUMERIC_FIELDS
from tests import brute_force
from tests.brute_force import (
    ReferenceLogisticRegression,
    auc,
    log_loss,
    slots,
    trainable_exams,
)
from tests.comparing import assert_same_rows, query_duckdb


def has_both_labels(df):
    return df.label.nunique() == 2


def compute_reference_auc(train, test, include_categorical=True):
    model = ReferenceLogisticRegression(slots(train, include_categorical), train.label)
    return auc(test.label, model.chances(slots(test, include_categorical)))


def held_out(train, test, reg_param=0.01):
    probabilities = ReferenceLogisticRegression(
        slots(train), train.label, reg_param
    ).chances(slots(test))
    return log_loss(test.label, probabilities), auc(test.label, probabilities)


def assert_linear_log_odds(x, probability):
    design_matrix = np.column_stack([np.ones(len(x)), x])
    log_odds = np.log(probability / (1 - probability))
    assert np.allclose(
        design_matrix @ np.linalg.lstsq(design_matrix, log_odds)[0], log_odds, atol=1e-7
    )


@pytest.mark.parametrize(
    ("query", "with_codes", "linear", "slack"),
    [
        (training.train_numeric_logistic, False, True, 0.02),
        (training.train_full_logistic, True, True, 0.02),
        (training.train_random_forest, True, False, 0.06),
        (training.train_perceptron, True, False, 0.05),
    ],
)
def test_training_from_csv_scores_every_usable_line(
    spark, regular_dir, query, with_codes, linear, slack
):
    lines = brute_force.labelled_lines(regular_dir)
    usable_lines = lines[
        lines.is_valid if with_codes else np.isfinite(slots(lines, False)).all(axis=1)
    ]
    scores = query(spark, regular_dir).toPandas()
    joined_df = scores.merge(
        usable_lines, on=["file_id", "line_no", "label"], validate="1:1"
    )
    train = joined_df[joined_df.split == "train"]
    test = joined_df[joined_df.split == "test"]

    assert len(train) + len(test) == len(scores) == len(usable_lines)
    assert abs(len(train) - 0.75 * len(joined_df)) < 4 * np.sqrt(
        len(joined_df) * 0.75 * 0.25
    )
    assert (joined_df.prediction == (joined_df.probability > 0.5)).all()
    assert (joined_df.groupby(list(FEATURES)).probability.nunique() == 1).all()
    assert (
        auc(test.label, test.probability)
        > compute_reference_auc(train, test, with_codes) - slack
    )
    if linear:
        assert_linear_log_odds(slots(joined_df, with_codes), joined_df.probability)


def test_end_to_end_pipeline_scores_every_valid_holdout_line(spark, regular_dir):
    published_df = pd.DataFrame(
        {"file_id": file_id, "line_no": line_no}
        | {name: brute_force.number(name, raw_fields.get(name)) for name in FIELDS}
        for (file_id, line_no), raw_fields in brute_force.expected_messages(
            regular_dir
        ).items()
    )
    in_range = np.all(
        [
            published_df[name].between(0, max_code)
            for name, max_code in CATEGORY_MAX_CODES.items()
        ],
        axis=0,
    )
    valid_df = published_df[
        in_range & np.isfinite(slots(published_df, False)).all(axis=1)
    ]
    scores = training.train_publish_score(spark, regular_dir).toPandas()
    joined_df = scores.merge(valid_df, on=["file_id", "line_no"], validate="1:1")
    lines = brute_force.labelled_lines(regular_dir).query("is_valid")

    assert len(joined_df) == len(scores) == len(valid_df)
    assert joined_df.label.equals(joined_df.output)
    assert_linear_log_odds(slots(joined_df), joined_df.probability)
    reference_probs = ReferenceLogisticRegression(slots(lines), lines.label).chances(
        slots(joined_df)
    )
    assert np.abs(joined_df.probability - reference_probs).mean() < 0.04


def test_portable_models_score_every_test_record_within_auc_tolerance(
    spark, regular_dir
):
    exams = trainable_exams(regular_dir)
    train = exams[exams.bucket < 75]
    test = exams[exams.bucket >= 75]
    scores_by_model = (
        training.train_portable_models(spark, regular_dir)
        .toPandas()
        .groupby("model_name")
    )

    assert len(scores_by_model) == 4
    for name, scores in scores_by_model:
        reference_auc = compute_reference_auc(train, test, name != "logistic_numeric")
        assert sorted(scores.record_id) == sorted(test.record_id)
        assert (scores.prediction == (scores.probability > 0.5)).all()
        assert auc(scores.label, scores.probability) > reference_auc - 0.06


def test_intake_form_model_is_close_to_reference_fit(spark, regular_dir):
    bucket_expr = "('0x' || left(md5('split42:' || form_id), 8))::BIGINT % 100"
    split_expr = f"if(output IN (0, 1), if({bucket_expr} < 75, 'train', 'test'), 'unlabelled') AS split"
    forms = query_duckdb(
        regular_dir,
        f"SELECT DISTINCT *, {split_expr} FROM intake_forms ORDER BY form_id",
    ).df()
    train_mask = (forms.split == "train").to_numpy()
    columns = []
    for values in slots(forms, False).T:
        is_finite = np.isfinite(values)
        columns.append(
            np.where(is_finite, values, values[is_finite & train_mask].mean())
        )
    for name in CATEGORY_MAX_CODES:
        normalized = forms[name].fillna("").str.strip(" ").str.lower()
        train_categories = normalized[train_mask & (normalized != "")]
        imputed = normalized.where(
            normalized.isin(train_categories), min(train_categories.mode())
        )
        columns += [imputed == category for category in train_categories.unique()]
    x = np.column_stack(columns)
    reference_probs = ReferenceLogisticRegression(
        x[train_mask], forms.output[train_mask].astype(int)
    ).chances(x)

    scores = (
        training.train_score_intake_forms(spark, regular_dir)
        .orderBy("form_id")
        .toPandas()
    )

    assert scores[["form_id", "split"]].equals(forms[["form_id", "split"]])
    assert np.abs(scores.probability - reference_probs).mean() < 0.02
    assert_linear_log_odds(x, scores.probability)


def test_model_selection_evaluates_four_models_and_selects_highest_auc(
    spark, regular_dir
):
    exams = trainable_exams(regular_dir)
    train = exams[exams.bucket < 75]
    test = exams[exams.bucket >= 75]
    rows = training.model_selection(spark, regular_dir).collect()

    assert len(rows) == 4
    assert [row for row in rows if row.chosen] == [max(rows, key=lambda row: row.auc)]
    for row in rows:
        assert (row.n_train, row.n_test) == (len(train), len(test))
        assert (row.tp + row.fn, row.tn + row.fp) == (
            sum(test.label),
            sum(1 - test.label),
        )
        assert row.accuracy == (row.tp + row.tn) / row.n_test
        assert (
            row.auc
            > compute_reference_auc(train, test, row.model_name != "logistic_numeric")
            - 0.06
        )


def test_forest_tuning_reports_test_auc_only_for_best_hyperparameters(
    spark, regular_dir
):
    exams = trainable_exams(regular_dir)
    rows = training.forest_tuning(spark, regular_dir).collect()
    best = max(rows, key=lambda row: row.validation_auc)

    assert sorted(row[:2] for row in rows) == [(20, 4), (20, 8), (40, 4), (40, 8)]
    assert len({row.validation_auc for row in rows}) == 4
    assert best[2:4] == (sum(exams.bucket < 50), sum(exams.bucket.between(50, 74)))
    assert all(
        row.chosen == (row.test_auc is not None) == (row == best) for row in rows
    )
    assert (
        best.test_auc
        > compute_reference_auc(exams[exams.bucket < 75], exams[exams.bucket >= 75])
        - 0.06
    )


def test_forest_importance_ranks_all_features(spark, tiny_dir):
    rows = (
        training.forest_feature_importance(spark, tiny_dir)
        .orderBy("importance_rank")
        .collect()
    )
    importances = [row.importance for row in rows]

    assert sorted(row.feature for row in rows) == sorted(FEATURES)
    assert importances == sorted(importances, reverse=True)
    assert sum(importances) == pytest.approx(1)


@pytest.mark.parametrize(
    "query",
    [
        training.train_full_logistic,
        training.train_publish_score,
        training.train_portable_models,
        training.train_score_intake_forms,
        training.model_selection,
        training.forest_tuning,
        training.forest_feature_importance,
        training.migrate_mllib_model,
        training.challenge_serving_model,
    ],
)
def test_empty_training_data_returns_empty_result_with_same_schema(
    spark, empty_dir, hostile_dir, query
):
    empty_df = query(spark, empty_dir)
    populated_df = query(spark, hostile_dir)

    assert empty_df.dtypes == populated_df.dtypes
    assert empty_df.isEmpty() and not populated_df.isEmpty()


def test_odds_ratios(spark, any_dir):
    exams, expected = trainable_exams(any_dir), []
    if has_both_labels(exams):
        one_hot_names = [
            f"{name}={code}"
            for name, max_code in CATEGORY_MAX_CODES.items()
            for code in range(max_code)
        ]
        expected = zip(
            [*one_hot_names, *NUMERIC_FIELDS],
            ReferenceLogisticRegression(slots(exams), exams.label).odds_ratios(),
        )

    assert_same_rows(
        training.logistic_odds_ratios(spark, any_dir).collect(), expected, 1e-7
    )


def test_models_per_clinic(spark, any_dir):
    exams = query_duckdb(
        any_dir, "SELECT *, output AS label FROM exam_records WHERE output IN (0, 1)"
    ).df()
    expected = []
    for clinic_id, clinic_df in exams[
        np.isfinite(slots(exams, False)).all(axis=1)
    ].groupby("clinic_id"):
        if min(sum(clinic_df.label), sum(1 - clinic_df.label)) >= 10:
            model = ReferenceLogisticRegression(
                slots(clinic_df, False), clinic_df.label
            )
            loss = log_loss(clinic_df.label, model.chances(slots(clinic_df, False)))
            expected.append(
                (
                    clinic_id,
                    len(clinic_df),
                    sum(clinic_df.label),
                    loss,
                    *model.odds_ratios(),
                )
            )

    assert_same_rows(
        training.clinic_logistic_models(spark, any_dir).collect(), expected, 1e-7
    )


def test_cross_validation(spark, any_dir):
    exams, fold_metrics = trainable_exams(any_dir), {}
    for fold, test in exams.groupby(exams.bucket % 4):
        if has_both_labels(train := exams.drop(test.index)):
            for reg_param in (0.1, 0.01, 0.001):
                fold_metrics.setdefault(reg_param, []).append(
                    (fold, len(test), *held_out(train, test, reg_param))
                )
    best = min(
        fold_metrics,
        key=lambda reg_param: sum(row[2] for row in fold_metrics[reg_param]),
        default=None,
    )
    expected = [
        (reg_param, *row, reg_param == best)
        for reg_param in fold_metrics
        for row in fold_metrics[reg_param]
    ]

    assert_same_rows(
        training.logistic_cross_validation(spark, any_dir).collect(), expected, 1e-7
    )


def test_quarterly_backtest(spark, any_dir):
    exams = trainable_exams(any_dir).dropna(subset="examined_at")
    expected = []
    for start, test in exams.groupby(exams.examined_at.dt.to_period("Q").dt.start_time):
        if has_both_labels(
            train := exams[(exams.examined_at < start) & (exams.loaded_at < start)]
        ):
            expected.append(
                (start.date(), len(train), len(test), *held_out(train, test))
            )

    assert_same_rows(
        training.quarterly_backtest(spark, any_dir).collect(), expected, 1e-7
    )


def test_learning_curve(spark, any_dir):
    exams, expected = trainable_exams(any_dir), []
    for percent in (10, 25, 50, 75):
        if has_both_labels(train := exams[exams.bucket < percent]):
            test_metrics = held_out(train, exams[exams.bucket >= 75])
            expected.append(
                (percent, len(train), held_out(train, train)[0], *test_metrics)
            )

    assert_same_rows(training.learning_curve(spark, any_dir).collect(), expected, 1e-7)
