"""Migrate a model that was trained and saved directly with MLlib."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auscult.models.mllib import model_from_stages, with_positive_score
from auscult.models.store import save_model
from auscult.operators.records import filter_valid
from auscult.operators.scoring import score
from auscult.sources.stored import replace_table

SCORE_TOLERANCE = 1e-9


def migrate_model(
    records: DataFrame, key: str, mllib_folder: str, model_folder: str, output: str
) -> DataFrame:
    """Convert a saved ``PipelineModel``, saving the result only if its scores match the original.

    Writes the original and converted scores for every valid record to ``output``.
    """
    spark = records.sparkSession
    mllib_model = PipelineModel.load(mllib_folder)
    model = model_from_stages(spark, mllib_model.stages)
    mllib_scores_df = with_positive_score(
        mllib_model.transform(filter_valid(records, model.layout.features))
    )
    rename_map = {"score": "mllib_probability", "prediction": "mllib_prediction"}
    comparison_df = score(mllib_scores_df.withColumnsRenamed(rename_map), model)
    output_cols = key, "label", "probability", "prediction", *rename_map.values()
    scores_df = replace_table(comparison_df.select(*output_cols), output)
    probability_differs = (
        F.abs(F.col("probability") - F.col("mllib_probability")) > SCORE_TOLERANCE
    )
    prediction_differs = F.col("prediction") != F.col("mllib_prediction")
    if mismatch_count := scores_df.where(
        probability_differs | prediction_differs
    ).count():
        raise ValueError(
            f"converting {mllib_folder} changes {mismatch_count} scores; see {output}"
        )
    save_model(spark, model, model_folder, converted_from=mllib_folder)
    return scores_df
