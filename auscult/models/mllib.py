"""MLlib adapters: build feature stages and extract parameters from fitted models.

MLlib does the fitting. Its models score through opaque per-row functions and cannot be built
from stored parameters, so they are converted to the representation that all jobs score with.
"""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import (
    LogisticRegressionModel,
    MultilayerPerceptronClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.ml.feature import (
    MinMaxScaler,
    MinMaxScalerModel,
    OneHotEncoder,
    OneHotEncoderModel,
    VectorAssembler,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auscult.functions.sql import quote
from auscult.models.classifiers import (
    Classifier,
    Forest,
    Layer,
    Logistic,
    Node,
    Perceptron,
)
from auscult.models.layout import FeatureLayout
from auscult.models.model import Model
from auscult.operators.relational import create_small_df
from auscult.schema import FeatureSet
from auscult.sources.workspace import create_scratch_folder


def build_preparation_stages(features: FeatureSet) -> list[Estimator | Transformer]:
    """Build MLlib stages that produce the same feature vector as a fitted ``FeatureLayout``."""
    encoded_cols = [f"{name}_indicators" for name in features.codes]
    return [
        *(
            [OneHotEncoder(inputCols=list(features.codes), outputCols=encoded_cols)]
            if encoded_cols
            else []
        ),
        VectorAssembler(inputCols=list(features.numerics), outputCol="readings"),
        MinMaxScaler(inputCol="readings", outputCol="unit_readings"),
        VectorAssembler(
            inputCols=[*encoded_cols, "unit_readings"], outputCol="features"
        ),
    ]


def fit_preparation_pipeline(
    spark: SparkSession, layout: FeatureLayout
) -> PipelineModel:
    """Fit the stages for ``layout`` on each field's min and max, which is all that they learn."""
    bounds = {
        name: (0.0, float(width)) for name, width in layout.widths.items()
    } | dict(layout.ranges)
    schema = ", ".join(f"{quote(name)} DOUBLE" for name in bounds)
    bounds_df = create_small_df(spark, zip(*bounds.values()), schema)
    return Pipeline(stages=build_preparation_stages(layout.features)).fit(bounds_df)


def prepared_vector(layout: FeatureLayout) -> Column:
    """Build a vector bit-identical to ``fit_preparation_pipeline``'s, without per-stage UDFs."""
    slots = FeatureLayout(layout.widths, {}).slots()
    for name, (lo, hi) in layout.ranges.items():
        # MLlib multiplies by the reciprocal of the range, which rounds differently from division.
        value = F.col(quote(name)).cast("double")
        slots.append(
            layout.scaled(name) if lo == hi else (value - lo) * (1 / (hi - lo))
        )
    return array_to_vector(F.array(*slots))


def with_positive_score(predictions_df: DataFrame) -> DataFrame:
    """Add ``score``, the entry for label 1 in an MLlib model's probability vector."""
    return predictions_df.withColumn("score", vector_to_array("probability")[1])


def score_with_mllib(df: DataFrame, pipeline: Transformer) -> DataFrame:
    """Add the positive-class ``probability`` and the ``prediction`` as computed by MLlib."""
    scored_df = with_positive_score(pipeline.transform(df))
    return scored_df.select(
        *df.columns, F.col("score").alias("probability"), "prediction"
    )


def classifier_from_mllib(spark: SparkSession, mllib_model: Transformer) -> Classifier:
    """Convert a fitted binary logistic regression, random forest or perceptron."""
    if getattr(mllib_model, "numClasses", None) != 2:
        raise ValueError(f"{mllib_model} is not a classifier of two classes")
    if not _has_default_threshold(mllib_model):
        raise ValueError(
            f"{mllib_model} has its own threshold; deciding at 0.5 changes predictions"
        )
    if isinstance(mllib_model, LogisticRegressionModel):
        return Logistic(
            mllib_model.coefficients.toArray().tolist(), mllib_model.intercept
        )
    if isinstance(mllib_model, RandomForestClassificationModel):
        return _convert_forest(spark, mllib_model)
    if isinstance(mllib_model, MultilayerPerceptronClassificationModel):
        return _convert_perceptron(mllib_model)
    raise ValueError(f"{type(mllib_model).__name__} is not supported")


def model_from_stages(spark: SparkSession, stages: Sequence[Transformer]) -> Model:
    """Build a model from fitted assemblers, min-max scalers, one-hot encoders and a classifier."""
    *feature_stages, mllib_model = stages
    layouts: dict[str, FeatureLayout] = {}

    def get_layout(column: str) -> FeatureLayout:
        return layouts.get(column) or FeatureLayout.unscaled(FeatureSet((column,)))

    for stage in feature_stages:
        if isinstance(stage, VectorAssembler):
            layouts[stage.getOutputCol()] = _concat_layouts(
                [get_layout(name) for name in stage.getInputCols()]
            )
        elif isinstance(stage, MinMaxScalerModel):
            layouts[stage.getOutputCol()] = _layout_from_scaler(
                get_layout(stage.getInputCol()), stage
            )
        elif isinstance(stage, OneHotEncoderModel):
            layouts |= _layouts_from_encoder(stage)
        else:
            raise ValueError(f"{type(stage).__name__} is not supported")
    classifier = classifier_from_mllib(spark, mllib_model)
    return Model(classifier.kind, get_layout(mllib_model.getFeaturesCol()), classifier)


def _has_default_threshold(mllib_model: Transformer) -> bool:
    params = {
        param.name: value for param, value in mllib_model.extractParamMap().items()
    }
    return (
        params.get("threshold", 0.5) == 0.5
        and len(set(params.get("thresholds", ()))) < 2
    )


def _concat_layouts(blocks: Sequence[FeatureLayout]) -> FeatureLayout:
    layout = FeatureLayout(
        {name: width for block in blocks for name, width in block.widths.items()},
        {name: bounds for block in blocks for name, bounds in block.ranges.items()},
    )
    if layout.slot_names != [name for block in blocks for name in block.slot_names]:
        raise ValueError(
            "the vector must hold each field once, the codes before the readings"
        )
    return layout


def _layout_from_scaler(
    input_layout: FeatureLayout, scaler: MinMaxScalerModel
) -> FeatureLayout:
    unscaled_layout = FeatureLayout.unscaled(FeatureSet(tuple(input_layout.ranges)))
    if input_layout != unscaled_layout or (scaler.getMin(), scaler.getMax()) != (0, 1):
        raise ValueError("a scaler must map raw readings to the range from 0 to 1")
    bounds = zip(
        scaler.originalMin.toArray().tolist(), scaler.originalMax.toArray().tolist()
    )
    return FeatureLayout({}, dict(zip(input_layout.ranges, bounds, strict=True)))


def _layouts_from_encoder(encoder: OneHotEncoderModel) -> dict[str, FeatureLayout]:
    if not encoder.getDropLast() or encoder.getHandleInvalid() != "error":
        raise ValueError(
            "an encoder must drop the last code and have no slot for unknown codes"
        )
    if encoder.isSet("inputCols"):
        column_pairs = zip(encoder.getInputCols(), encoder.getOutputCols())
    else:
        column_pairs = [(encoder.getInputCol(), encoder.getOutputCol())]
    return {
        output_col: FeatureLayout({input_col: size - 1}, {})
        for (input_col, output_col), size in zip(column_pairs, encoder.categorySizes)
    }


def _convert_perceptron(
    mllib_model: MultilayerPerceptronClassificationModel,
) -> Perceptron:
    weights = mllib_model.weights.toArray()
    layers = []
    for inputs, units in pairwise(mllib_model.getLayers()):
        layer_weights = weights[: (inputs + 1) * units]
        weights = weights[(inputs + 1) * units :]
        weight_matrix = layer_weights.reshape(inputs + 1, units)
        layers.append(Layer(weight_matrix[:-1].T.tolist(), weight_matrix[-1].tolist()))
    return Perceptron(layers)


def _convert_forest(
    spark: SparkSession, mllib_model: RandomForestClassificationModel
) -> Forest:
    """Save the forest and read its nodes back, since the Python API does not expose them."""
    folder = f"{create_scratch_folder(spark)}/forest"
    mllib_model.save(folder)
    saved_df = spark.read.parquet(f"{folder}/data").select(
        "treeID", "nodeData.*", "nodeData.split.*"
    )
    # MLlib may treat a one-hot slot as categorical, in which case it stores the left category.
    is_categorical = F.col("numCategories") > 0
    split_value = F.get("leftCategoriesOrThreshold", 0)
    is_swapped = is_categorical & (split_value == 1)
    left = F.col("leftChild")
    right = F.col("rightChild")
    split_cols = {
        "slot": F.col("featureIndex"),
        "threshold": F.when(is_categorical, 0.5).otherwise(split_value),
        "left_node": F.when(is_swapped, right).otherwise(left),
        "right_node": F.when(is_swapped, left).otherwise(right),
    }
    negatives = F.get("impurityStats", 0)
    positives = F.get("impurityStats", 1)
    nodes_df = saved_df.select(
        F.col("treeID").alias("tree"),
        F.col("id").alias("node"),
        *(F.when(left >= 0, value).alias(name) for name, value in split_cols.items()),
        F.coalesce(F.try_divide(positives, negatives + positives), F.lit(0.5)).alias(
            "share"
        ),
    )
    return Forest(sorted(Node(**node) for node in nodes_df.toArrow().to_pylist()))
