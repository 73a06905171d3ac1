"""Score toxicity with gradient-boosted trees over dense features and isotonic calibration.

There is no built-in word list. The lexicon is learned from labelled examples by selecting stems
that are much more frequent in toxic texts, so it works for any space-delimited language with
labelled data.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auscult.llm.frames import (
    wrap_in_struct,
    make_text_udf,
    store,
    union_all,
    sanitize_text,
)
from auscult.llm.toxicity_features import (
    MIN_EVIDENCE,
    Lexicon,
    extract_dense_features,
    normalize_spellings,
    iter_stems,
)
from auscult.llm.words import Words, pieces
from auscult.operators.ordering import top_n_per_group
from auscult.operators.relational import create_small_df

NUM_FOLDS = 5
MAX_STEMS = 20_000

# Cap each stem's count per text so that a single text cannot mark the stem as toxic.
_MAX_TERM_FREQUENCY = 3
_MIN_TOXIC_TEXTS = 3
# Additive smoothing: a neutral pseudocount applied when computing a stem's odds.
_SMOOTHING_COUNT = 10
_MIN_ODDS = 4
# Isotonic regression produces many ties. Blend in a small share of the raw score to break them.
_RAW_SCORE_WEIGHT = 1e-3


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity classifier with its lexicon and calibration.

    If the training data lacks either class, ``trees`` is None and every text scores ``prior``.
    """

    prior: float
    lexicon: Lexicon | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    trees: int = 15,
    max_depth: int = 4,
) -> ToxicityModel:
    """Fit a model on a hash-based sample of at most ``max_examples`` labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` columns. Rows with a null id or a label other than 0 or
    1 are ignored. Examples are deduplicated by id and by text, and are toxic if any label is 1.

    Features are computed out-of-fold: each example uses a lexicon learned from the other folds, to
    match how unseen texts are scored. The first fold is held out for calibration, and the trees
    are fitted on the rest.
    """
    examples = store(_sample_examples(docs, labels, max_examples))
    class_counts = examples.groupBy(F.col("fold") > 0, "toxic").count().collect()
    prior = sum(toxic * n for _, toxic, n in class_counts) / max(
        sum(n for *_, n in class_counts), 1
    )
    if sum(is_train for is_train, *_ in class_counts) < 2:
        return ToxicityModel(prior)

    *out_of_fold_lexicons, lexicon = _build_lexicons(examples, prior)
    folds = (
        examples.where(F.col("fold") == fold).select(
            "key", "fold", "toxic", _feature_vector(fold_lexicon)
        )
        for fold, fold_lexicon in enumerate(out_of_fold_lexicons)
    )
    # Sort the bounded sample in a single partition so training is deterministic on any cluster.
    features_df = store(
        store(union_all(folds)).coalesce(1).sortWithinPartitions("key")
    ).coalesce(1)
    gbt = GBTClassifier(
        labelCol="toxic", maxIter=trees, maxDepth=max_depth, maxBins=64, seed=0
    )
    gbt_model = (
        gbt.setStepSize(0.25)
        .setMinInstancesPerNode(2)
        .fit(features_df.where("fold > 0"))
    )

    calibration_df = _with_raw_score(features_df.where("fold = 0"), gbt_model).select(
        "raw", "toxic"
    )
    endpoints = create_small_df(
        docs.sparkSession, [(0.0, 0), (1.0, 1)], "raw DOUBLE, toxic INT"
    )
    isotonic = IsotonicRegression(
        featuresCol="raw", labelCol="toxic", predictionCol="calibrated"
    )
    return ToxicityModel(
        prior, lexicon, gbt_model, isotonic.fit(calibration_df.union(endpoints))
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability (0 to 1) that a text is toxic, without a shuffle.

    The score depends only on the text. A null or empty text is scored as having no words.
    """
    if model.trees is None:
        return docs.withColumn("score", F.lit(model.prior))
    raw_scores = _with_raw_score(
        wrap_in_struct(docs, features=_feature_vector(model.lexicon)), model.trees
    )
    score = F.col("calibrated") + _RAW_SCORE_WEIGHT * (
        F.col("raw") - F.col("calibrated")
    )
    scored = model.calibration.transform(raw_scores)
    return scored.select(F.col("row").withField("score", score).alias("row")).select(
        "row.*"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving all columns."""
    scored = score_toxicity(wrap_in_struct(docs, text=F.col("text")), model)
    return scored.where(F.col("score") < threshold).select("row.*")


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    sampled_labels = store(
        labels.select("doc_id", F.col("toxic").cast("int"))
        .where("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    return (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.max(sanitize_text()).alias("text"))
        .groupBy(F.xxhash64("text").alias("key"), "text")
        .agg(F.max("toxic").alias("toxic"))
        .withColumn("fold", F.pmod("key", F.lit(NUM_FOLDS)).cast("int"))
    )


def _build_lexicons(examples: DataFrame, prior: float) -> list[Lexicon]:
    """Return the out-of-fold lexicon for each fold, followed by the lexicon for all folds."""
    stem_counts = examples.mapInArrow(
        _count_stems, "stem STRING, kind BIGINT, texts BIGINT, uses DOUBLE"
    )
    is_toxic = F.col("kind") % 2
    toxic_count = F.sum(F.col("uses") * is_toxic)
    clean_count = F.sum(F.col("uses") * (1 - is_toxic))
    toxic_rate = (toxic_count + 0.5 * prior) / (toxic_count + clean_count + 0.5)
    odds = (toxic_count / prior + _SMOOTHING_COUNT) / (
        clean_count / (1 - prior) + _SMOOTHING_COUNT
    )
    log_likelihood_ratio = toxic_count * F.log(
        toxic_rate / prior
    ) + clean_count * F.log((1 - toxic_rate) / (1 - prior))
    is_predictive = (
        (F.sum(F.col("texts") * is_toxic) >= _MIN_TOXIC_TEXTS)
        & (odds >= _MIN_ODDS)
        & (log_likelihood_ratio >= MIN_EVIDENCE)
    )
    candidates = (
        stem_counts.repartition("stem")
        .groupBy("stem", "kind")
        .agg(F.sum("texts").alias("texts"), F.sum("uses").alias("uses"))
        .withColumn("without", F.explode(F.lit(list(range(NUM_FOLDS + 1)))))
        .where("kind DIV 2 != without")
        .groupBy("stem", "without")
        .agg(
            log_likelihood_ratio.alias("evidence"),
            odds.alias("odds"),
            is_predictive.alias("telling"),
        )
        .where("telling")
    )
    lexicons = [{} for _ in range(NUM_FOLDS + 1)]
    top_stems = top_n_per_group(
        candidates, ["without"], [F.desc("evidence"), "stem"], MAX_STEMS
    )
    for row in top_stems.collect():
        lexicons[row.without][row.stem] = row.evidence, row.odds
    return lexicons


def _count_stems(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield document and capped term frequencies per stem and ``kind`` (2 * fold + label)."""
    for batch in batches:
        for row_slice in pieces(batch["text"]):
            kinds = (2 * batch["fold"].to_numpy() + batch["toxic"].to_numpy())[
                row_slice
            ]
            words = Words.of(batch["text"][row_slice])
            for stems in iter_stems(normalize_spellings(words.vocabulary)):
                stemmed = words.respelled(stems)
                doc_stem_pairs, term_freqs = np.unique(
                    stemmed.owners() << 32 | stemmed.codes, return_counts=True
                )
                bin_ids = (doc_stem_pairs & 0xFFFFFFFF) * 2 * NUM_FOLDS + kinds[
                    doc_stem_pairs >> 32
                ]
                doc_freqs = np.bincount(bin_ids)
                term_freqs = np.bincount(
                    bin_ids, np.minimum(term_freqs, _MAX_TERM_FREQUENCY)
                )
                nonzero_bins = np.flatnonzero(doc_freqs)
                stem_ids, kind_ids = np.divmod(nonzero_bins, 2 * NUM_FOLDS)
                columns = [
                    stemmed.vocabulary.take(stem_ids),
                    kind_ids,
                    doc_freqs[nonzero_bins],
                    1.0 * term_freqs[nonzero_bins],
                ]
                yield pa.record_batch(columns, ["stem", "kind", "texts", "uses"])


def _feature_vector(lexicon: Lexicon) -> Column:
    features_udf = make_text_udf(
        lambda texts: extract_dense_features(texts, lexicon), "ARRAY<DOUBLE>"
    )
    return array_to_vector(features_udf(sanitize_text())).alias("features")


def _with_raw_score(df: DataFrame, trees: GBTClassificationModel) -> DataFrame:
    return trees.transform(df).withColumn(
        "raw", vector_to_array(F.col("probability"))[1]
    )
