"""Integration tests for the CLI commands, using plain CSV input."""

import pytest
from pyspark.ml import PipelineModel

from auscult.cli import QUERIES, main
from auscult.models.store import load_model, save_model
from auscult.operators.records import accepted
from auscult.plans.preparation_sql import PREPARE_INTAKE_FORMS
from auscult.plans.streams_sql import MERGE_OUTCOME_LABELS
from auscult.schema import FIELDS
from auscult.sources.catalog import table_path
from auscult.sources.stored import read_table
from tests.comparing import assert_matches_sql, assert_same_rows, query_duckdb


@pytest.fixture
def run(spark, tiny_dir, tmp_path):
    """Return a CLI runner that expands ``@`` to a temp directory containing ``csv/exams.csv``."""
    (tmp_path / "csv").mkdir()
    query_duckdb(tiny_dir, f"SELECT {', '.join(FIELDS)} FROM exam_records").write_csv(
        f"{tmp_path}/csv/exams.csv"
    )
    return lambda command: main(
        [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
    )


def test_all_scoring_modes_match_training_scores(spark, run, tmp_path, capsys):
    run(
        "train --csv @csv --model @model --output @training --kind forest --trees 3 --max-depth 2"
    )
    run("load --csv @csv --output @typed")
    run("score --records @typed --model @model --output @batch --keep line_no")
    run("publish --csv @csv --topic @topic")
    run("score-topic --topic @topic --model @model --output @stream")
    run("score-folder --csv @csv --model @model --output @folder")

    expected_df = read_table(spark, f"{tmp_path}/training/scores").select(
        "line_no", "probability"
    )
    for table in ("batch", "stream/predictions", "folder/predictions"):
        scores_df = accepted(read_table(spark, f"{tmp_path}/{table}")).join(
            expected_df, "line_no", "left_semi"
        )
        assert_same_rows(
            scores_df.select(*expected_df.columns).collect(),
            expected_df.collect(),
            tolerance=0,
        )
    assert len(load_model(spark, f"{tmp_path}/model").classifier.levels()[0]) == 3
    stdout = capsys.readouterr().out
    assert all(
        word in stdout for word in ("probability", "predicted_1", "sensitivity", "auc")
    )


def test_train_and_serve_runs_end_to_end(spark, run, tmp_path):
    run(
        "train-and-serve --csv @csv --held-back @csv --topic @topic --model @model --output @out"
    )

    assert read_table(spark, f"{tmp_path}/out/scoring/predictions").count() == 1000


def test_portable_model_trained_on_exported_files_loads_as_pipeline_model(
    spark, run, tiny_dir, tmp_path
):
    run(f"export --records {table_path(tiny_dir, 'exam_records')} --output @files")
    run("train --csv @files/train --model @model --output @training --portable")
    records_df = accepted(read_table(spark, f"{tmp_path}/training/records"))
    columns = "file_id", "line_no", "prediction"

    assert_same_rows(
        PipelineModel.load(f"{tmp_path}/model")
        .transform(records_df)
        .select(*columns)
        .collect(),
        read_table(spark, f"{tmp_path}/training/scores").select(*columns).collect(),
    )


def test_scoring_raw_forms_requires_only_the_saved_model(
    spark, run, tiny_dir, tmp_path
):
    common_args = f"--forms {table_path(tiny_dir, 'intake_forms')} --model @model"
    run(f"train-forms {common_args} --output @training")
    run(f"score-forms {common_args} --output @scores")

    assert_same_rows(
        read_table(spark, f"{tmp_path}/scores").distinct().collect(),
        read_table(spark, f"{tmp_path}/training/scores")
        .drop("split", "label")
        .collect(),
    )


def test_query_writes_result_to_output_table(spark, run, tiny_dir, tmp_path, capsys):
    run(f"query roc_auc --data {tiny_dir} --output @areas")

    assert "negatives" in capsys.readouterr().out
    assert read_table(spark, f"{tmp_path}/areas").count() == 4


def test_tracks_outcomes_for_selected_model(spark, run, tiny_dir, tmp_path):
    run(
        f"choose strength --records {tiny_dir}/exam_records.parquet --model @model --output @folds"
    )
    topic_path, reports_path = (
        f"{tiny_dir}/{name}.parquet" for name in ("topic_messages", "outcome_reports")
    )
    run(
        f"track outcomes --topic {topic_path} --reports {reports_path} --model @model --output @live"
    )
    matches_df = read_table(spark, f"{tmp_path}/live/matches")

    assert read_table(spark, f"{tmp_path}/folds").count() == 12
    assert matches_df.selectExpr("avg(int(correct))").first()[0] > 0.6


def test_rescore_upserts_predictions_and_report_evaluates_models(
    spark, run, tiny_dir, models, tmp_path
):
    records_arg = f"--records {tiny_dir}/exam_records.parquet"
    for name in ("logistic_numeric", "forest"):
        save_model(spark, models[name], f"{tmp_path}/{name}")
        run(f"rescore {records_arg} --model @{name} --output @predictions")
    run(f"report {records_arg} --models @logistic_numeric @forest --output @report")
    predictions_df = read_table(spark, f"{tmp_path}/predictions").select(
        "model_name", "action"
    )

    assert set(predictions_df.collect()) == {
        ("logistic_numeric", "inserted"),
        ("forest", "updated"),
    }
    assert read_table(spark, f"{tmp_path}/report").where("auc > 0.6").count() == 4


def test_forms_and_labels_are_prepared_for_training(spark, run, tiny_dir, tmp_path):
    topic_path = table_path(tiny_dir, "topic_messages")
    reports_path = table_path(tiny_dir, "outcome_reports")
    run(f"prepare-forms --forms {table_path(tiny_dir, 'intake_forms')} --output @forms")
    for _ in range(2):
        run(
            f"merge-labels --topic {topic_path} --reports {reports_path} --output @labels"
        )
    forms_df = read_table(spark, f"{tmp_path}/forms/prepared")
    labels_df = read_table(spark, f"{tmp_path}/labels").drop("reported_at")

    assert_matches_sql(forms_df, tiny_dir, PREPARE_INTAKE_FORMS)
    assert_matches_sql(labels_df, tiny_dir, MERGE_OUTCOME_LABELS)


def test_help_describes_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    help_text = capsys.readouterr().out

    for name, query in QUERIES.items():
        assert f"{name}\n    {query.__doc__}".replace("``", "'") in help_text


def test_invalid_usage_exits_with_error_message(run):
    with pytest.raises(SystemExit, match="no setting trees"):
        run("train --csv @csv --model @model --output @out --trees 3")
    with pytest.raises(SystemExit, match="needs --shadows"):
        run("track shadows --topic @topic --model @model --output @out")
    with pytest.raises(SystemExit, match="no model has been saved"):
        run("score-topic --topic @topic --model @model --output @out")
