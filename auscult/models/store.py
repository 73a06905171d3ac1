"""Save and load models."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auscult.models.mllib import model_from_stages
from auscult.models.model import Model
from auscult.sources.filesystem import SUPERSEDED_MARKER, VersionedDocument, StoragePath


def save_model(spark: SparkSession, model: Model, folder: str, **notes: object) -> None:
    """Save ``model`` to ``folder``, atomically replacing any previous model.

    A concurrent job loads either the old model or the new one, never a partial write.
    """
    VersionedDocument(spark, folder, "model").write(
        {**model.to_record(), "notes": notes}
    )
    _archive_subfolders(spark, folder, _list_spark_model_folders(spark, folder))


def save_pipeline(spark: SparkSession, pipeline: PipelineModel, folder: str) -> None:
    """Save ``pipeline`` as the folder's only model, in the format ``PipelineModel.load`` reads."""
    with replacing_model(spark, folder) as staging_folder:
        pipeline.save(staging_folder)


@contextmanager
def replacing_model(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a staging folder whose contents replace every model in ``folder`` on success.

    Previous models are archived under ``_superseded``, and all other files are left in place.
    """
    staging_folder = f"{folder}/_new/{uuid.uuid4().hex}"
    yield staging_folder
    version_files = StoragePath(spark, folder).names(f"model-{'[0-9]' * 10}.json")
    _archive_subfolders(
        spark, folder, [*version_files, *_list_spark_model_folders(spark, folder)]
    )
    for name in StoragePath(spark, staging_folder).names("*"):
        StoragePath(spark, f"{staging_folder}/{name}").move_to(f"{folder}/{name}")
    StoragePath(spark, staging_folder).remove()


def load_model(spark: SparkSession, folder: str, edition: int | None = None) -> Model:
    """Load the folder's current model, or the 1-based version given by ``edition``.

    Also supports folders written by MLlib's ``PipelineModel.save``.
    """
    document = VersionedDocument(spark, folder, "model")
    if not document.edition() and StoragePath(spark, f"{folder}/stages").exists():
        return model_from_stages(spark, PipelineModel.load(folder).stages)
    return Model.from_record(document.read(edition))


def save_and_reload(spark: SparkSession, model: Model, folder: str) -> Model:
    """Save ``model`` and return the reloaded copy, verifying that it matches the original."""
    save_model(spark, model, folder)
    reloaded = load_model(spark, folder)
    if reloaded != model:
        raise RuntimeError(f"the model in {folder} differs from the one just saved")
    return reloaded


def load_model_notes(spark: SparkSession, folder: str) -> dict:
    """Load the notes saved with the folder's current model."""
    document = VersionedDocument(spark, folder, "model")
    return document.read()["notes"] if document.edition() else {}


def load_models_from_store(store_df: DataFrame, *names: str) -> list[Model]:
    """Load the named models from a table with one row per model."""
    rows = store_df.where(F.col("model_name").isin(*names)).toArrow().to_pylist()
    models = {row["model_name"]: Model.from_record(row) for row in rows}
    if missing := set(names) - set(models):
        raise LookupError(f"the model store lacks {', '.join(sorted(missing))}")
    return [models[name] for name in names]


def _list_spark_model_folders(spark: SparkSession, folder: str) -> list[str]:
    """List the subfolders that make up a saved pipeline or an intake form model."""
    subfolders = StoragePath(spark, folder).names("{form_model,metadata,stages}")
    return [
        name for name in subfolders if name == "form_model" or "stages" in subfolders
    ]


def _archive_subfolders(spark: SparkSession, folder: str, names: list[str]) -> None:
    archive_folder = f"{folder}/{SUPERSEDED_MARKER}/{uuid.uuid4().hex}"
    for name in names:
        StoragePath(spark, f"{folder}/{name}").move_to(f"{archive_folder}/{name}")
