"""Test feature preparation and scoring parity with MLlib, and model save/load round trips."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from auscult.jobs.migration import migrate_model
from auscult.jobs.scoring import evaluate_models
from auscult.jobs.selection import challenge_model, tune_forest
from auscult.models.layout import FeatureLayout
from auscult.models.mllib import model_from_stages
from auscult.models.store import (
    load_model,
    load_models_from_store,
    save_and_reload,
    save_pipeline,
)
from auscult.models.training import (
    MODEL_SPECS,
    ForestSettings,
    MissingLabel,
    Recipe,
    fit_mllib_model,
    fit_model,
    compute_impurity_importance,
    training_partitions,
)
from auscult.operators.features import (
    assemble_features,
    fit_layout,
    one_hot,
    scale_numerics,
)
from auscult.operators.records import trainable
from auscult.operators.relational import create_small_df
from auscult.operators.scoring import score, validate_and_score
from auscult.operators.splitting import with_bucket
from auscult.plans.inputs import exams
from auscult.schema import ALL_FEATURES, NUMERIC_FEATURES, NUMERIC_FIELDS, FeatureSet
from auscult.sources.catalog import load_table
from tests.comparing import assert_same_rows


@pytest.fixture(scope="module")
def records(spark, tiny_dir):
    return trainable(exams(spark, tiny_dir))


def scores(records, model):
    return (
        score(records, model).select("record_id", "probability", "prediction").collect()
    )


def score_with_mllib(records, pipeline):
    probability = vector_to_array("probability")[1]
    return (
        pipeline.transform(records)
        .select("record_id", probability, "prediction")
        .collect()
    )


@pytest.mark.parametrize("recipe", MODEL_SPECS.values(), ids=MODEL_SPECS)
def test_loaded_mllib_model_matches_mllib_scores(spark, records, tmp_path, recipe):
    layout = fit_layout(records, recipe.features, observed_widths=True)
    pipeline = fit_mllib_model(records, recipe)
    pipeline.save(str(tmp_path / "model"))
    model = load_model(spark, str(tmp_path / "model"))

    assert model.layout == layout
    assert_same_rows(scores(records, model), score_with_mllib(records, pipeline))
    raw_df = score(records, model, raw=True).select(
        "record_id", F.array("raw_0", "raw_1")
    )
    assert_same_rows(
        raw_df.collect(),
        pipeline.transform(records)
        .select("record_id", vector_to_array("rawPrediction"))
        .collect(),
    )
    assert_same_rows(
        assemble_features(records, layout).select("record_id", "features").collect(),
        pipeline.transform(records)
        .select("record_id", vector_to_array("features"))
        .collect(),
    )


def test_migration_fails_without_saving_if_predictions_change(records, tmp_path):
    pipeline = fit_mllib_model(records, MODEL_SPECS["logistic_numeric"])
    pipeline.stages[-1].setThreshold(0.2)
    pipeline.save(f"{tmp_path}/mllib")
    with pytest.raises(ValueError, match="changes"):
        migrate_model(
            records,
            "record_id",
            f"{tmp_path}/mllib",
            f"{tmp_path}/model",
            f"{tmp_path}/out",
        )

    assert not (tmp_path / "model").exists()


def test_load_model_rejects_custom_thresholds(spark, records, tmp_path):
    forest_spec = Recipe(
        "forest", NUMERIC_FEATURES, ForestSettings(trees=2, max_depth=2)
    )
    for spec in (MODEL_SPECS["logistic_numeric"], forest_spec):
        pipeline = fit_mllib_model(records, spec)
        pipeline.stages[-1].setThresholds([0.7, 0.3])
        pipeline.save(f"{tmp_path}/{spec.name}")
        with pytest.raises(ValueError, match="threshold"):
            load_model(spark, f"{tmp_path}/{spec.name}")


def test_save_invalidates_model_in_other_format(spark, records, models, tmp_path):
    (tmp_path / "notes.txt").write_text("not ours")
    save_and_reload(spark, models["forest"], str(tmp_path))
    save_pipeline(
        spark, fit_mllib_model(records, MODEL_SPECS["logistic_numeric"]), str(tmp_path)
    )

    assert load_model(spark, str(tmp_path)).classifier.kind == "logistic"
    assert not list(tmp_path.glob("model-*"))
    save_and_reload(spark, models["perceptron"], str(tmp_path))
    with pytest.raises(AnalysisException):
        PipelineModel.load(str(tmp_path))
    assert (tmp_path / "notes.txt").exists()


def test_mllib_model_accepts_categories_unseen_in_training(records):
    pipeline = fit_mllib_model(records.where("caa < 3"), MODEL_SPECS["logistic_full"])

    assert len(pipeline.transform(records.where("caa = 3")).first().features) == 22


def test_challenger_is_promoted_only_if_it_outperforms_incumbent(
    spark, records, models, tmp_path
):
    save_and_reload(spark, models["logistic_numeric"], str(tmp_path))
    for name, winner in (
        ("logistic_full", "challenger"),
        ("logistic_numeric", "incumbent"),
    ):
        results_df = challenge_model(
            records, "record_id", str(tmp_path), f"{tmp_path}/out", MODEL_SPECS[name]
        )
        assert results_df.where("serving").first().role == winner

    assert load_model(spark, str(tmp_path)).name == "logistic_full"


def test_forest_is_independent_of_partitioning_and_row_order(
    spark, regular_dir, settings
):
    spec = Recipe("forest", ALL_FEATURES, ForestSettings(trees=3, max_depth=3))
    records = trainable(exams(spark, regular_dir))
    model = fit_model(records, spec, ["record_id"])
    settings("spark.sql.shuffle.partitions", "3")
    repartitioned_df = records.repartition(5).sortWithinPartitions("chol")

    assert fit_model(repartitioned_df, spec, ["record_id"]) == model
    assert list(map(training_partitions, [1, 50_000, 10**9, 10**12])) == [
        1,
        5,
        708,
        500_000,
    ]


def test_unsupported_pipeline_stages_are_rejected(spark, records):
    stages = [
        VectorAssembler(inputCols=list(NUMERIC_FIELDS), outputCol="readings"),
        StandardScaler(inputCol="readings", outputCol="features"),
        LogisticRegression(maxIter=1),
    ]
    with pytest.raises(ValueError, match="StandardScalerModel"):
        model_from_stages(spark, Pipeline(stages=stages).fit(records).stages)


def test_each_save_replaces_current_model(spark, models, tmp_path):
    for model in models.values():
        assert save_and_reload(spark, model, str(tmp_path)) == model

    assert load_model(spark, str(tmp_path), edition=1) == models["logistic_numeric"]


def test_missing_model_raises_descriptive_error(spark, tiny_dir, tmp_path):
    with pytest.raises(FileNotFoundError, match="no model"):
        load_model(spark, str(tmp_path))
    with pytest.raises(LookupError, match="boosted"):
        load_models_from_store(
            load_table(spark, tiny_dir, "saved_models"), "forest", "boosted"
        )


def test_scaling_does_not_clip_and_maps_constants_to_midpoint(spark):
    train_df = create_small_df(spark, [(1, 4.0), (3, 4.0)], "x BIGINT, c DOUBLE")
    test_df = create_small_df(spark, [(5, 9.0), (0, 4.0)], train_df.schema)
    layout = fit_layout(train_df, FeatureSet(("x", "c")))

    assert scale_numerics(test_df, layout).collect() == [(2.0, 0.5), (-0.5, 0.5)]
    assert layout.encode(test_df.toPandas()).tolist() == [[2, -0.5], [0.5, 0.5]]


def test_one_hot_encodes_last_category_as_zeros_and_invalid_codes_as_null(spark):
    codes_df = create_small_df(spark, zip([0, 1, 2, 3, -1, None]), "k BIGINT")
    encoded = [
        row.k_ohe for row in one_hot(codes_df, FeatureLayout({"k": 2}, {})).collect()
    ]

    assert encoded == [[1, 0], [0, 1], [0, 0], None, None, None]
    assert one_hot(codes_df, FeatureLayout({"k": 0}, {})).first().k_ohe == []


@pytest.mark.parametrize("name", ["logistic_full", "forest", "perceptron"])
def test_invalid_records_get_reason_and_duplicates_score_identically(
    records, models, name
):
    duplicates_df = records.limit(1).selectExpr(
        "*", "explode(sequence(0, 1002)) AS copy"
    )
    corrupted_df = (
        duplicates_df.withColumn(
            "oldpeak", F.expr("IF(copy = 0, double('NaN'), oldpeak)")
        )
        .withColumn("caa", F.expr("IF(copy = 1, 5, caa)"))
        .withColumn("sex", F.expr("IF(copy = 2, NULL, sex)"))
    )
    rows = validate_and_score(corrupted_df, models[name]).orderBy("copy").collect()

    assert [(row.reason, row.probability, row.prediction) for row in rows[:3]] == [
        ("oldpeak is missing or not finite", None, None),
        ("caa is missing or outside 0-4", None, None),
        ("sex is missing or outside 0-1", None, None),
    ]
    assert len({row.probability for row in rows[3:]}) == 1


def test_tuned_forests_match_separate_fits_with_same_hyperparameters(records, tmp_path):
    results_df = tune_forest(
        records, "record_id", str(tmp_path), f"{tmp_path}/out", (2, 5), (2, 4)
    )
    df = with_bucket(records, "record_id")
    specs = [
        Recipe(str(r[:2]), ALL_FEATURES, ForestSettings(*r[:2]))
        for r in results_df.collect()
    ]
    reference_models = [
        fit_model(df.where("bucket < 50"), spec, ["record_id"]) for spec in specs
    ]
    expected_df = evaluate_models(
        df.where("bucket BETWEEN 50 AND 74"), reference_models
    )

    assert_same_rows(
        ((str(row[:2]), row.validation_auc) for row in results_df.collect()),
        expected_df.select("model_name", "auc").collect(),
    )


def test_feature_that_determines_label_has_highest_importance(records):
    ranked_df = compute_impurity_importance(
        records.withColumn("label", F.expr("IF(cp IN (0, 2), 1L, 0L)"))
    )

    assert ranked_df.where("importance_rank = 1").first().feature == "cp"


def test_training_requires_both_classes(records):
    with pytest.raises(MissingLabel):
        fit_model(records.where("label = 1"), MODEL_SPECS["logistic_full"])
