"""Train, evaluate and save a model from raw CSV files."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from auscult.jobs.loading import publish_csv
from auscult.models.model import Model
from auscult.models.store import load_model, save_and_reload, save_pipeline
from auscult.models.training import Recipe, fit_mllib_model, fit_model
from auscult.operators.csv_lines import parse_records_by_position
from auscult.operators.ranking import evaluation_report
from auscult.operators.records import (
    accepted,
    null_unless_rejected,
    preview,
    rejected,
    validate_records,
)
from auscult.operators.scoring import score
from auscult.operators.splitting import SEED, TRAIN_PERCENT, split_at_random
from auscult.sources.csv_files import read_csv_lines
from auscult.sources.stored import replace_table
from auscult.sources.topics import Topic
from auscult.sources.workspace import scratch_scope
from auscult.streaming.scoring import score_topic

_LINE_KEY_COLUMNS = ["file_id", "line_no"]


@dataclass(frozen=True)
class TrainingRun:
    """Training results: the saved model, scored valid rows, per-split metrics and rejected rows."""

    model: Model
    scored: DataFrame
    report: DataFrame
    rejected: DataFrame

    def test_crosstab(self) -> DataFrame:
        """Return the confusion matrix for the test split, derived from the report."""
        return self.report.where("split = 'test'").selectExpr(
            "stack(2, 0, tn, fp, 1, fn, tp) AS (label, predicted_0, predicted_1)"
        )

    def summary(self) -> str:
        """Format sample scores, the test confusion matrix, metrics and rejection counts as text."""
        test_df = self.scored.where("split = 'test'")
        sections = {
            "Scored test rows": preview(test_df, order_by=_LINE_KEY_COLUMNS),
            "Test labels by prediction": self.test_crosstab(),
            "Metrics": self.report,
            "Lines set aside": self.rejected.groupBy("reason").count(),
        }
        return "\n\n".join(
            f"{title}\n{df.toPandas().to_string(index=False)}"
            for title, df in sections.items()
        )


@scratch_scope()
def train_from_csv(
    spark: SparkSession,
    csv_folder: str,
    model_folder: str,
    output: str,
    recipe: Recipe,
    *,
    train_percent: float = TRAIN_PERCENT,
    seed: int = SEED,
    portable: bool = False,
) -> TrainingRun:
    """Fit ``recipe`` on a random split of the valid rows and save the model to ``model_folder``.

    Writes three tables under ``output``: ``records`` (parsed rows, with the raw line and reason
    for rejected ones), ``scores`` and ``report``. All scores come from the reloaded model.
    Raises ``MissingLabel`` without modifying the model folder if the training split lacks
    either label. A ``portable`` model is saved as a ``PipelineModel``, loadable by plain Spark.
    """
    with read_csv_lines(spark, csv_folder) as lines_df:
        split_df = split_at_random(
            parse_records_by_position(lines_df), _LINE_KEY_COLUMNS, train_percent, seed
        )
        validated_df = validate_records(split_df, recipe.features, labelled=True)
        validated_df = validated_df.withColumn("line", null_unless_rejected("line"))
        records = replace_table(
            validated_df, f"{output}/records", partition_by=["status"]
        )

    train_df = accepted(records).where("split = 'train'")
    if portable:
        save_pipeline(
            spark, fit_mllib_model(train_df, recipe, _LINE_KEY_COLUMNS), model_folder
        )
        model = load_model(spark, model_folder)
    else:
        model = save_and_reload(
            spark, fit_model(train_df, recipe, _LINE_KEY_COLUMNS), model_folder
        )

    columns = *_LINE_KEY_COLUMNS, "label", "split", "probability", "prediction"
    scored_df = replace_table(
        score(accepted(records), model).select(*columns), f"{output}/scores"
    )
    report_df = replace_table(
        evaluation_report(scored_df, ["split"]), f"{output}/report"
    )
    run = TrainingRun(
        model,
        scored_df,
        report_df,
        rejected(records).select(*_LINE_KEY_COLUMNS, "line", "reason"),
    )
    print(f"Saved {recipe.name} in {model_folder}\n\n{run.summary()}")
    return run


def train_and_serve(
    spark: SparkSession,
    training_folder: str,
    replay_folder: str,
    topic: Topic,
    model_folder: str,
    output: str,
    recipe: Recipe,
    **split_options: float,
) -> DataFrame:
    """Run the pipeline end to end: train, publish the holdout files and score the stream."""
    train_from_csv(
        spark,
        training_folder,
        model_folder,
        f"{output}/training",
        recipe,
        **split_options,
    )
    publish_csv(spark, replay_folder, topic)
    return score_topic(spark, topic, model_folder, f"{output}/scoring")
