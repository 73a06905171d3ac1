"""Test the physical plan properties that jobs rely on to scale to large tables."""

import re

import pytest

from auscult.operators import ranking
from auscult.operators.ordering import slice_at
from auscult.plans import evaluation, monitoring, preparation, scoring, streams_sql
from auscult.plans.inputs import open_archived_topic, model_folder
from auscult.streaming import patients
from tests.comparing import assert_matches_sql


@pytest.fixture
def plan(spark, tiny_dir, capsys):
    def get_physical_plan(query):
        result_df = query(spark, tiny_dir)
        result_df.collect()
        capsys.readouterr()
        result_df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_physical_plan


def test_filter_on_decoded_fields_does_not_reparse_messages(plan):
    plan_text = plan(monitoring.flagged_patients_approx)

    assert plan_text.count("from_json(") == plan_text.count("split(") == 1
    assert not re.search(r"Filter .*RLIKE", plan_text)
    assert "Python" not in plan_text


def test_auc_uses_column_pruning_and_predicate_pushdown(plan, settings, monkeypatch):
    settings("spark.sql.maxMetadataStringLength", "1000")
    # Skip materializing the intermediate counts so one plan covers everything from scan to result.
    monkeypatch.setattr(ranking, "materialize", lambda df: df)
    plan_text = plan(evaluation.roc_auc)

    assert (
        "ReadSchema: struct<model_name:string,label:bigint,score:double>" in plan_text
    )
    assert re.search(r"PushedFilters: .*In\(label.*LessThanOrEqual\(score", plan_text)
    assert "Join" not in plan_text


@pytest.mark.parametrize("query", [evaluation.roc_auc, evaluation.roc_curve])
def test_scores_are_not_shuffled_to_single_partition(plan, large_data_paths, query):
    assert "SinglePartition" not in plan(query)


@pytest.mark.parametrize("metric", [ranking.area_under_roc, ranking.roc_points])
def test_scores_are_scanned_once_across_all_jobs(spark, large_data_paths, metric):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    scores_df = spark.range(500).selectExpr(
        "id % 2 AS label", "double(id / 500) AS score"
    )
    metric(scores_df.mapInArrow(count_rows, scores_df.schema)).collect()

    assert rows_read.value == 500


def test_top_risk_per_clinic_applies_group_limit_before_shuffle(plan):
    assert re.search(
        r"Exchange.*\n.*WindowGroupLimit.*Partial", plan(scoring.top_risk_per_clinic)
    )


def test_ensemble_scoring_uses_single_arrow_eval_and_no_shuffle(plan):
    plan_text = plan(scoring.ensemble_score)

    assert plan_text.count("ArrowEvalPython") == 1
    assert "Exchange" not in plan_text


@pytest.mark.parametrize(
    "query", [preparation.min_max_scale, preparation.impute_missing_values]
)
def test_fitted_values_are_applied_without_a_join(plan, query):
    assert "Exchange" not in plan(query)


def test_alerts_slice_batch_without_recounting_rows(
    spark, hostile_dir, tmp_path, monkeypatch
):
    topic = open_archived_topic(spark, hostile_dir)
    model_dir = model_folder(spark, hostile_dir)
    slice_sizes = []

    def slice_and_record_sizes(*args):
        sliced_df = slice_at(*args)
        slice_sizes.extend(
            size for _, size in sliced_df.groupBy("slice").count().collect()
        )
        return sliced_df

    monkeypatch.setattr(patients, "slice_at", slice_and_record_sizes)
    monkeypatch.setattr(type(spark.range(0)), "count", None)
    alerts_df = patients.raise_risk_alerts(spark, topic, model_dir, str(tmp_path))

    assert max(slice_sizes) < sum(slice_sizes) / 20
    assert_matches_sql(alerts_df, hostile_dir, streams_sql.STREAM_RISK_ALERTS)
