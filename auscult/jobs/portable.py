"""Train models that Spark MLlib can load and use for scoring without this library."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auscult.functions.metrics import is_correct
from auscult.models.mllib import score_with_mllib
from auscult.models.store import save_pipeline
from auscult.models.training import Recipe, fit_mllib_model
from auscult.operators.records import accepted, validate_records
from auscult.operators.splitting import split_by_key
from auscult.schema import FeatureSet
from auscult.sources.stored import replace_table
from auscult.sources.workspace import scratch_scope


@scratch_scope()
def train_portable(
    records: DataFrame,
    key: str,
    recipe: Recipe,
    model_folder: str,
    output: str,
    required: FeatureSet | None = None,
) -> DataFrame:
    """Fit ``recipe`` on the train split, save it as a ``PipelineModel`` and score the test split.

    Records must have a label and the ``required`` features (default: ``recipe.features``). Writes
    ``records`` (with rejection reasons), ``scores`` and ``report`` (test accuracy) under
    ``output``. Scores come from the reloaded model and are verified against the in-memory model.
    """
    features = required or recipe.features
    split_df = split_by_key(records.select(key, *features.names, "label"), key)
    validated_df = validate_records(split_df, features, labelled=True)
    valid_df = accepted(
        replace_table(validated_df, f"{output}/records", partition_by=["status"])
    )
    model = fit_mllib_model(valid_df.where("split = 'train'"), recipe, [key])
    save_pipeline(records.sparkSession, model, model_folder)

    pre_save_df = score_with_mllib(valid_df.where("split = 'test'"), model).drop(
        "prediction"
    )
    pre_save_df = pre_save_df.withColumnRenamed("probability", "before_saving")
    when_equal = F.when(
        F.col("probability") == F.col("before_saving"), F.col("probability")
    )
    probability = when_equal.otherwise(
        F.raise_error(f"the model in {model_folder} has changed")
    )
    scores_df = score_with_mllib(pre_save_df, PipelineModel.load(model_folder)).select(
        F.lit(recipe.name).alias("model_name"),
        key,
        "label",
        probability.alias("probability"),
        "prediction",
    )
    scores_df = replace_table(scores_df, f"{output}/scores")
    accuracy = F.avg(is_correct().cast("int")).alias("test_accuracy")
    replace_table(
        scores_df.groupBy("model_name").agg(accuracy), f"{output}/report"
    ).show()
    return scores_df
