"""Fit MLlib's binary multilayer perceptron by aggregating gradients over packed batches.

Training makes over a hundred passes over the data. MLlib stores 8 bytes per feature and applies
activations one value at a time. Here an indicator takes one byte and each layer is vectorized
over a whole batch, while the initial weights, loss and optimizer steps match MLlib's.
"""

import pickle
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.classification import (
    MultilayerPerceptronClassificationModel,
    MultilayerPerceptronClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auscult.models.classifiers import sigmoid
from auscult.models.descent import minimize
from auscult.tuning import get_task_count

# At about this batch size, the layer activations fit in a core's CPU cache.
_BATCH_ROWS = 2048
_ROWS_PER_TASK = 4_000_000
# Fixed-point sums are exact, so the model does not depend on how batches are assigned to tasks.
_COARSE_UNITS, _FINE_UNITS = 2.0**20, 2.0**30
# Batches are already bytes, and serialized storage would decompress them on every pass.
_DESERIALIZED_STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER


def fit_perceptron(
    estimator: MultilayerPerceptronClassifier, features_df: DataFrame, row_count: int
) -> MultilayerPerceptronClassificationModel:
    """Run the equivalent of ``estimator.fit`` on ``row_count`` rows of ``label`` and ``features``.

    Only the summation order differs. Like any floating-point rounding difference, this can reach
    the third decimal of a probability after a hundred iterations.
    """
    spark = features_df.sparkSession
    layer_sizes = estimator.getLayers()
    # With maxIter=0, fitting only initializes the weights or wraps the given ones in a model.
    dummy_df = spark.range(1, numPartitions=1).select(
        F.lit(0.0).alias("label"),
        array_to_vector(F.array_repeat(F.lit(0.0), layer_sizes[0])).alias("features"),
    )
    initial_weights = estimator.fit(dummy_df, {estimator.maxIter: 0}).weights.toArray()

    arrays_df = features_df.select(vector_to_array("features").alias("slots"), "label")
    packed_df = arrays_df.mapInArrow(
        partial(_pack_partition, block=estimator.getBlockSize()), "batch BINARY"
    )
    repartitioned_df = packed_df.repartition(
        get_task_count(spark, row_count / _ROWS_PER_TASK)
    )
    batches = repartitioned_df.rdd.map(lambda row: pickle.loads(row.batch)).persist(
        _DESERIALIZED_STORAGE_LEVEL
    )

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        partition_sums = batches.mapPartitions(
            partial(_compute_task_sums, _layers(weights, layer_sizes))
        )
        coarse, fine = partition_sums.reduce(np.add)
        sums = coarse + fine / _FINE_UNITS
        return sums[1] / sums[0], sums[2:] / sums[0]

    try:
        weights = minimize(
            objective, initial_weights, estimator.getMaxIter(), estimator.getTol()
        )
    finally:
        batches.unpersist()
    params = {estimator.maxIter: 0, estimator.initialWeights: Vectors.dense(weights)}
    mllib_model = estimator.fit(dummy_df, params)
    mllib_model.clear(mllib_model.initialWeights)
    return mllib_model.copy({mllib_model.maxIter: estimator.getMaxIter()})


def _pack_partition(
    arrivals: Iterable[pa.RecordBatch], block: int
) -> Iterator[pa.RecordBatch]:
    """Pack a partition's rows into batches, each with the loss weight of its records.

    MLlib averages the loss over blocks of ``block`` rows, including a partition's partial last one.
    """
    batch_size = block * max(_BATCH_ROWS // block, 1)
    remainder = None
    for batch in arrivals:
        features = batch["slots"].flatten().to_numpy().reshape(len(batch), -1)
        rows = np.column_stack([features, batch["label"].to_numpy()])
        if remainder is not None:
            rows = np.concatenate([remainder, rows])
        *full_batches, remainder = np.split(
            rows, range(batch_size, len(rows) + 1, batch_size)
        )
        yield _serialize_batches(full_batches, block)
    if remainder is not None:
        yield _serialize_batches(
            np.split(remainder, [len(remainder) // block * block]), block
        )


def _serialize_batches(chunks: Iterable[np.ndarray], block: int) -> pa.RecordBatch:
    batches = []
    for rows in filter(len, chunks):
        is_flag = ((rows == 0) | (rows == 1)).all(axis=0)
        flags = rows.T[is_flag].astype(np.uint8, order="C")
        numerics = rows.T[~is_flag].copy()
        batches.append(
            pickle.dumps((1 / min(len(rows), block), is_flag, flags, numerics))
        )
    return pa.record_batch({"batch": pa.array(batches, pa.binary())})


def _layers(weights: np.ndarray, layer_sizes: Sequence[int]) -> list[np.ndarray]:
    """Split flat weights into one matrix per layer, with a row per input and a final bias row."""
    offsets = np.cumsum(
        [(inputs + 1) * units for inputs, units in pairwise(layer_sizes)]
    )
    return [
        part.reshape(-1, units)
        for part, units in zip(np.split(weights, offsets), layer_sizes[1:])
    ]


def _compute_task_sums(
    layers: Sequence[np.ndarray], batches: Iterable[tuple]
) -> Iterator[np.ndarray]:
    """Accumulate weighted ``_compute_loss_sums`` results as coarse and fine fixed-point parts."""
    sums = np.zeros((2, 2 + sum(layer.size for layer in layers)))
    with np.errstate(over="ignore"):
        for weight, is_flag, flags, numerics in batches:
            columns = np.empty((len(is_flag), flags.shape[1]))
            columns[is_flag], columns[~is_flag] = flags, numerics
            scaled = (
                weight
                * _COARSE_UNITS
                * _compute_loss_sums(layers, columns[:-1], columns[-1])
            )
            coarse = np.rint(scaled)
            sums += coarse, np.rint((scaled - coarse) * _FINE_UNITS)
    yield sums


def _compute_loss_sums(
    layers: Sequence[np.ndarray], features: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Return a batch's row count, total log loss and gradient as a single vector."""
    layer_inputs = [features]
    for layer in layers[:-1]:
        activations = -layer[:-1].T @ layer_inputs[-1]
        activations -= layer[-1, :, None]
        np.exp(activations, out=activations)
        activations += 1
        layer_inputs.append(np.divide(1, activations, out=activations))
    weight_diff = layers[-1][:, 1] - layers[-1][:, 0]
    log_odds = weight_diff[:-1] @ layer_inputs[-1] + weight_diff[-1]
    loss = np.sum(
        np.log1p(np.exp(-np.abs(log_odds)))
        + np.maximum(log_odds, 0)
        - labels * log_odds
    )
    error = sigmoid(log_odds) - labels
    deltas, gradient = np.array([-error, error]), []
    for layer in reversed(layers):
        activations = layer_inputs.pop()
        gradient = [(activations @ deltas.T).ravel(), deltas.sum(axis=1), *gradient]
        if layer_inputs:
            deltas = layer[:-1] @ deltas
            deltas *= activations
            deltas *= np.subtract(1, activations, out=activations)
    return np.concatenate([[len(labels), loss], *gradient])
