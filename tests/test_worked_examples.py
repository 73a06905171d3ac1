"""Small test cases with hand-calculated expected results. All messages are synthetic."""

import math
from datetime import datetime

import pytest

from auscult.jobs.scoring import evaluate_models
from auscult.models.classifiers import Logistic
from auscult.models.layout import FeatureLayout
from auscult.models.model import Model
from auscult.operators.confusion import net_benefit
from auscult.operators.explaining import compute_partial_dependence
from auscult.operators.histories import compute_visit_transitions
from auscult.operators.messages import count_field_errors
from auscult.operators.monitoring import compute_psi
from auscult.operators.outcomes import get_confirmed_exams, follow_up_rates
from auscult.operators.relational import create_small_df
from auscult.operators.scoring import score_with_imputation, score_valid_messages
from auscult.schema import FeatureSet
from auscult.sources.catalog import SCHEMAS
from tests.comparing import assert_same_rows
from tests.datasets import make_message

# The odds are 1 at age 50, triple with every ten years, and double for sex 0.
MODEL = Model(
    "by hand",
    FeatureLayout({"sex": 1}, {"age": (50.0, 60.0)}),
    Logistic([math.log(2), math.log(3)], 0.0),
)


def day(day_of_month):
    return datetime(2025, 1, day_of_month)


@pytest.fixture
def messages(spark):
    """Return messages in which exam 1's correction (age 60) arrives before the original."""
    readings = [(1, 2, 60), (1, 1, 40), (2, 1, 70), (3, 1, 40), (4, 1, 40), (5, 1, 60)]
    rows = [
        (message_id, exam_id, None, 7, day(sent_day), day(9), make_message(age=age))
        for message_id, (exam_id, sent_day, age) in enumerate(readings)
    ]
    return create_small_df(spark, rows, SCHEMAS["topic_messages"])


@pytest.fixture
def reports(spark):
    rows = [
        (1, 1, 0, day(10)),
        (2, 1, 1, day(11)),
        (3, 2, 0, day(10)),
        (4, 3, 0, day(10)),
    ]
    return create_small_df(
        spark, [(*row, day(20)) for row in rows], SCHEMAS["outcome_reports"]
    )


def test_evaluation_uses_corrected_readings_and_confirmed_diagnoses(messages, reports):
    metrics = evaluate_models(get_confirmed_exams(messages, reports), [MODEL]).first()

    assert (metrics.tp, metrics.fp, metrics.tn, metrics.fn, metrics.auc) == (
        1,
        1,
        1,
        0,
        0.5,
    )


def test_follow_up_counts_each_exam_with_its_corrected_prediction(messages, reports):
    rates = follow_up_rates(
        score_valid_messages(messages, MODEL), reports, ["clinic_id"]
    )

    assert sorted(rates.collect()) == [
        (7, 0.0, 2, 1, 1 / 2, 0.0),
        (7, 1.0, 3, 2, 2 / 3, 0.5),
    ]


def test_visit_transitions_report_unidentified_patients_separately(spark):
    visits = [
        (1, 1, day(1), 0.25),
        (2, 1, day(3), 0.75),
        (3, 0, day(1), 0.0),
        (4, 0, day(2), 1.0),
    ]
    schema = (
        "record_id INT, patient_id INT, examined_at TIMESTAMP_NTZ, probability DOUBLE"
    )

    transitions = compute_visit_transitions(
        create_small_df(spark, visits, schema), unidentified=[0]
    )

    assert sorted(transitions.collect()) == [
        (False, 0, 1, 1, 1.0, 1.0),
        (True, 0, 1, 1, 2.0, 0.5),
    ]


def test_double_overflow_is_out_of_range_with_or_without_quotes(spark):
    payloads = [b'{"oldpeak": 1e999}', b'{"oldpeak": "1e999"}']

    error_counts = count_field_errors(
        create_small_df(spark, zip(payloads), "value BINARY")
    )

    assert error_counts.where("field = 'oldpeak'").first() == ("oldpeak", 0, 0, 2, 0)


def test_net_benefit_weights_false_positives_by_threshold_odds(spark):
    rows = [(0.9, 1), (0.6, 0), (0.3, 1), (0.1, 0), (0.1, 0)]

    curve = net_benefit(create_small_df(spark, rows, "score DOUBLE, label BIGINT"))

    assert_same_rows(
        curve.where("threshold_pct IN (20, 50)").collect(),
        [(20, (2 - 1 / 4) / 5, (2 - 3 / 4) / 5), (50, 0.0, (2 - 3) / 5)],
    )


def test_partial_dependence_fixes_one_feature_and_averages_over_the_other(spark):
    records = create_small_df(spark, [(0, 50), (1, 60)], "sex BIGINT, age BIGINT")

    assert_same_rows(
        compute_partial_dependence(records, MODEL, steps=1).collect(),
        [
            ("sex", 0.0, (2 / 3 + 6 / 7) / 2),
            ("sex", 1.0, (1 / 2 + 3 / 4) / 2),
            ("age", 50.0, (2 / 3 + 1 / 2) / 2),
            ("age", 60.0, (6 / 7 + 3 / 4) / 2),
        ],
    )


def test_imputation_scores_only_messages_with_missing_features(spark):
    payloads = [
        make_message(),
        make_message(age="?"),
        make_message(age="", sex=5),
        b"not JSON",
    ]
    messages_df = create_small_df(
        spark, enumerate(payloads), "message_id INT, value BINARY"
    )

    scores = score_with_imputation(messages_df, MODEL, {"age": 60.0, "sex": 0})

    assert_same_rows(
        scores.select("message_id", "n_missing", "probability").collect(),
        [(1, 1, 3 / 4), (2, 2, 6 / 7)],
    )


def test_score_psi_compares_proportions_across_baseline_deciles(spark):
    deciles = [i / 10 for i in range(10)]
    baseline_df = create_small_df(spark, zip(deciles), "probability DOUBLE")
    rows = [(1, value) for value in deciles] + [
        (2, value) for value in deciles + [0.9] * 10
    ]
    live_df = create_small_df(spark, rows, "month INT, probability DOUBLE")

    drift = compute_psi(baseline_df, live_df, "month", FeatureSet(("probability",)))

    expected_psi = 9 * 0.05 * math.log(2) + 0.45 * math.log(5.5)
    assert_same_rows(
        drift.drop("feature").collect(), [(1, 10, 0.0), (2, 20, expected_psi)]
    )
