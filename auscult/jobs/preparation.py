"""Build model input tables: train/test splits, feature vectors and preprocessed intake forms."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auscult.functions.validity import finite_or_null
from auscult.models.layout import FeatureLayout
from auscult.operators.categories import (
    encode_categories,
    build_category_dictionary,
    get_most_frequent_indexes,
)
from auscult.operators.features import assemble_features, fit_layout, scale_numerics
from auscult.operators.records import (
    accepted,
    validate_records,
    filter_valid,
    with_status,
)
from auscult.operators.relational import collect_aggregates
from auscult.operators.splitting import split_by_key
from auscult.schema import ALL_FEATURES, FeatureSet
from auscult.sources.filesystem import VersionedDocument
from auscult.sources.stored import read_table, replace_table
from auscult.sources.workspace import scratch_scope


def write_splits(records: DataFrame, key: str, output: str) -> DataFrame:
    """Write records to a table partitioned by train/test split."""
    return replace_table(split_by_key(records, key), output, partition_by=["split"])


def write_feature_vectors(
    records: DataFrame, key: str, output: str, features: FeatureSet = ALL_FEATURES
) -> DataFrame:
    """Fit the layout on the train split and write each record's vector or rejection reason."""
    split_df = split_by_key(records, key)
    train_df = filter_valid(split_df, features).where("split = 'train'")
    if layout := fit_layout(train_df, features, observed_widths=True):
        validated_df = validate_records(split_df, layout.features)
    else:
        layout = FeatureLayout({}, {})
        validated_df = with_status(split_df, F.lit("there is no valid train record"))
    vectors_df = (
        assemble_features(validated_df, layout)
        .withColumn("features", F.when(F.isnull("reason"), F.col("features")))
        .select(key, "split", "label", "features", "reason", "status")
    )
    return replace_table(vectors_df, output, partition_by=["status"])


@dataclass(frozen=True)
class FormPreparation:
    """Fitted preprocessor that applies the same imputation, scaling and encoding to new forms.

    ``readings`` maps each numeric feature to its [mean, min, max], or None if it had no values.
    ``modes`` maps each categorical feature to the ``dictionary`` index of its most frequent value.
    """

    readings: dict[str, list[float] | None]
    modes: dict[str, int | None]
    dictionary: DataFrame

    @classmethod
    def fit(
        cls, forms: DataFrame, features: FeatureSet, folder: str
    ) -> "FormPreparation":
        """Fit the preprocessor on deduplicated forms and save it to ``folder``."""
        agg_exprs = {}
        for name in features.numerics:
            x = finite_or_null(name)
            agg_exprs[name] = F.when(
                F.count(x) > 0, F.array(F.avg(x), F.min(x), F.max(x))
            )
        numeric_stats = collect_aggregates(forms, agg_exprs)
        categories_df = build_category_dictionary(forms, list(features.codes))
        dictionary_df = replace_table(categories_df, f"{folder}/categories")
        modes = dict.fromkeys(features.codes) | get_most_frequent_indexes(dictionary_df)
        VersionedDocument(forms.sparkSession, folder, "fills").write(
            {"readings": numeric_stats, "modes": modes}
        )
        return cls(numeric_stats, modes, dictionary_df)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "FormPreparation":
        stats = VersionedDocument(spark, folder, "fills").read()
        return cls(
            stats["readings"], stats["modes"], read_table(spark, f"{folder}/categories")
        )

    def apply(self, forms: DataFrame) -> DataFrame:
        """Impute and scale numeric features, and index-encode categorical features."""
        imputed_cols = dict.fromkeys(self.readings, F.lit(None).cast("double"))
        ranges = {}
        for name, stats in self.readings.items():
            if stats:
                mean, lo, hi = stats
                imputed_cols[name], ranges[name] = F.coalesce(
                    finite_or_null(name), F.lit(mean)
                ), (lo, hi)
        scaled_df = scale_numerics(
            forms.withColumns(imputed_cols), FeatureLayout({}, ranges)
        )
        return encode_categories(scaled_df, self.dictionary, self.modes)


@scratch_scope()
def prepare_forms(
    forms: DataFrame, key: str, output: str, features: FeatureSet = ALL_FEATURES
) -> DataFrame:
    """Drop exact duplicates from raw intake forms and preprocess them into a training table.

    Writes ``forms`` (deduplicated, with invalid labels marked as rejected), ``preparation``
    (for ``FormPreparation.load``) and ``prepared`` (the result) under ``output``.
    """
    deduped_df = forms.select(key, *features.names, "label").distinct()
    validated_df = validate_records(deduped_df, FeatureSet(), labelled=True)
    valid_df = accepted(
        replace_table(validated_df, f"{output}/forms", partition_by=["status"])
    )
    preprocessor = FormPreparation.fit(valid_df, features, f"{output}/preparation")
    return replace_table(preprocessor.apply(valid_df), f"{output}/prepared")
