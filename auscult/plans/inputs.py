"""Shared query inputs: tables, saved models, restored CSV files and replayed topics."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auscult.functions.metrics import prediction
from auscult.models.model import Model
from auscult.models.store import load_models_from_store, save_model
from auscult.operators.ordering import split_into_ranges
from auscult.operators.outcomes import get_confirmed_exams
from auscult.operators.records import with_label
from auscult.sources.catalog import SCHEMAS, load_for_parsing, load_table, table_path
from auscult.sources.csv_files import restore_csv_files
from auscult.sources.filesystem import StoragePath
from auscult.sources.topics import FolderTopic
from auscult.sources.workspace import create_scratch_folder
from auscult.streaming.runner import StreamOptions
from auscult.tuning import PARSE_TASKS, get_task_count

SERVING_MODEL = "logistic_full"
ALL_MODELS = ("logistic_numeric", "logistic_full", "forest", "perceptron")

IS_USABLE_SCORE = "label IN (0, 1) AND score >= 0 AND score <= 1"

_ARCHIVE_BYTES_PER_STATE_PARTITION = 64 << 20


def exams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all exam records with the target column as ``label``."""
    return with_label(load_table(spark, data_dir, "exam_records"))


def load_archived_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all archived topic messages without decoding them."""
    return load_for_parsing(spark, data_dir, "topic_messages")


def load_logged_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load score log rows with a valid label and score, and add a ``prediction`` column."""
    valid_df = load_table(spark, data_dir, "score_log").where(IS_USABLE_SCORE)
    return valid_df.withColumn("prediction", prediction("score"))


def load_diagnosed_exams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load exams with a reported diagnosis from the messages, using the diagnosis as the label."""
    reports_df = load_table(spark, data_dir, "outcome_reports")
    return get_confirmed_exams(load_archived_messages(spark, data_dir), reports_df)


def saved_models(spark: SparkSession, data_dir: str, *names: str) -> list[Model]:
    return load_models_from_store(load_table(spark, data_dir, "saved_models"), *names)


def load_serving_model(spark: SparkSession, data_dir: str) -> Model:
    return saved_models(spark, data_dir, SERVING_MODEL)[0]


def export_saved_models(spark: SparkSession, data_dir: str, *names: str) -> list[str]:
    """Export each named model to its own folder for jobs to load, and return the paths."""
    root = create_scratch_folder(spark)
    for model in saved_models(spark, data_dir, *names):
        save_model(spark, model, f"{root}/{model.name}")
    return [f"{root}/{name}" for name in names]


def model_folder(spark: SparkSession, data_dir: str, name: str = SERVING_MODEL) -> str:
    return export_saved_models(spark, data_dir, name)[0]


def restore_csv_folder(spark: SparkSession, data_dir: str, table: str) -> str:
    """Restore CSV files from a table of archived lines and return the output folder."""
    folder = f"{create_scratch_folder(spark)}/{table}"
    restore_csv_files(load_table(spark, data_dir, table), folder)
    return folder


def with_archive_ids(df: DataFrame) -> DataFrame:
    """Cast ``file_id`` to bigint so rows read from restored files match the archive's ids."""
    return df.withColumn("file_id", F.col("file_id").cast("bigint"))


def open_archived_topic(
    spark: SparkSession, data_dir: str, table: str = "topic_messages"
) -> FolderTopic:
    """Open a table as a streaming source, read in place with no ordering guarantee."""
    return FolderTopic(
        table_path(data_dir, table), SCHEMAS[table], tasks=PARSE_TASKS.of(spark)
    )


def replay_ordered_batches(
    spark: SparkSession, data_dir: str, num_batches: int
) -> Iterator[FolderTopic]:
    """Replay messages to a new topic in id order, yielding the topic after each batch."""
    topic = FolderTopic(
        f"{create_scratch_folder(spark)}/topic", order_by=("message_id",)
    )
    for batch_df in split_into_ranges(
        load_archived_messages(spark, data_dir), "message_id", num_batches
    ):
        topic.publish(batch_df)
        yield topic


def replay_options(spark: SparkSession, data_dir: str) -> StreamOptions:
    """Return stream options with the state partition count sized for the full message archive."""
    archive_bytes = StoragePath(spark, table_path(data_dir, "topic_messages")).size()
    num_partitions = get_task_count(
        spark, archive_bytes / _ARCHIVE_BYTES_PER_STATE_PARTITION
    )
    return StreamOptions(state_partitions=num_partitions)
