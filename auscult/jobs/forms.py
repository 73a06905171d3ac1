"""Train and apply a model on raw intake forms, which may have missing values and free text."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auscult.functions.validity import is_labelled
from auscult.jobs.preparation import FormPreparation
from auscult.models.mllib import score_with_mllib
from auscult.models.store import replacing_model
from auscult.models.training import LogisticSettings, validate_labels_and_count
from auscult.operators.ranking import evaluation_report
from auscult.operators.splitting import split_by_key
from auscult.schema import ALL_FEATURES, FeatureSet
from auscult.sources.stored import replace_table
from auscult.sources.workspace import materialize, scratch_scope


@scratch_scope()
def train_on_forms(
    forms: DataFrame,
    key: str,
    model_folder: str,
    output: str,
    features: FeatureSet = ALL_FEATURES,
    settings: LogisticSettings = LogisticSettings(),
) -> DataFrame:
    """Fit the preprocessor and classifier on the train split, save both and score all forms.

    Exact duplicates are dropped, and forms without a valid label are assigned to the
    'unlabelled' split. Features with no valid training values are ignored. Writes ``scores``
    and ``report`` (test metrics) under ``output``.
    """
    deduped_df = split_by_key(
        forms.select(key, *features.names, "label").distinct(), key
    )
    split_expr = F.when(is_labelled(), F.col("split")).otherwise("unlabelled")
    split_df = materialize(deduped_df.withColumn("split", split_expr))
    train_df = split_df.where("split = 'train'")
    validate_labels_and_count(train_df)
    with replacing_model(forms.sparkSession, model_folder) as staging_dir:
        preprocessor = FormPreparation.fit(
            train_df, features, f"{staging_dir}/form_model/preparation"
        )
        classifier = _build_pipeline(preprocessor, settings).fit(
            _prepare_inputs(train_df, preprocessor)
        )
        classifier.save(f"{staging_dir}/form_model/classifier")

    scores_df = score_forms(
        split_df, model_folder, f"{output}/scores", [key, "split", "label"]
    )
    report_df = evaluation_report(scores_df.where("split = 'test'"))
    replace_table(report_df, f"{output}/report").select("n", "accuracy", "auc").show()
    return scores_df


@scratch_scope()
def score_forms(
    forms: DataFrame, model_folder: str, output: str, keep: list[str]
) -> DataFrame:
    """Score raw forms with the saved model and write the scores along with the ``keep`` columns."""
    preprocessor = FormPreparation.load(
        forms.sparkSession, f"{model_folder}/form_model/preparation"
    )
    classifier = PipelineModel.load(f"{model_folder}/form_model/classifier")
    feature_cols = *preprocessor.readings, *preprocessor.modes
    input_df = _prepare_inputs(
        forms.select(F.struct(*keep).alias("kept"), *feature_cols), preprocessor
    )
    scores_df = score_with_mllib(input_df, classifier).select(
        "kept.*", "probability", "prediction"
    )
    return replace_table(scores_df, output)


def _prepare_inputs(forms: DataFrame, preprocessor: FormPreparation) -> DataFrame:
    # The constant gets zero weight and keeps the feature vector non-empty if no feature is usable.
    return preprocessor.apply(forms).withColumn("constant", F.lit(0.0))


def _build_pipeline(
    preprocessor: FormPreparation, settings: LogisticSettings
) -> Pipeline:
    numeric_cols = [name for name, stats in preprocessor.readings.items() if stats]
    categorical_cols = [
        name for name, mode in preprocessor.modes.items() if mode is not None
    ]
    one_hot_cols = [f"{name}_indicators" for name in categorical_cols]
    encoder = OneHotEncoder(
        inputCols=categorical_cols, outputCols=one_hot_cols, dropLast=False
    )
    assembler = VectorAssembler(
        inputCols=[*one_hot_cols, *numeric_cols, "constant"], outputCol="features"
    )
    return Pipeline(
        stages=[*([encoder] if one_hot_cols else []), assembler, settings.estimator()]
    )
