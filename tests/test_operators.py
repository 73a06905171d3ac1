"""Test ordered operators, lookup joins, splits, metrics and form preparation on synthetic data."""

import random
import time
from collections import Counter
from datetime import datetime
from itertools import accumulate

import pyarrow as pa
import pytest
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
)

from auscult.jobs.preparation import FormPreparation, prepare_forms
from auscult.operators.calibration import _pool_batches, fit_isotonic_regression
from auscult.operators.confusion import (
    classification_metrics,
    confusion_matrix,
    crosstab,
)
from auscult.operators.histories import (
    compute_visit_transitions,
    find_reversed_predictions,
)
from auscult.operators.joins import find_frequent_keys, join_lookup, join_salted
from auscult.operators.ordering import (
    split_into_ranges,
    compute_quantile_boundaries,
    with_running_totals,
    slice_at,
    with_previous_row,
)
from auscult.operators.profiling import percentiles
from auscult.operators.ranking import approximate_auc, area_under_roc, evaluation_report
from auscult.operators.records import preview, rejected
from auscult.operators.relational import deduplicate_within_batches, create_small_df
from auscult.operators.splitting import split_at_random
from auscult.plans.inputs import load_logged_scores
from auscult.schema import FeatureSet
from auscult.sources.stored import read_table
from auscult.tuning import BROADCAST_BYTES, TASKS_PER_SKETCH
from tests import brute_force
from tests.comparing import assert_same_rows

LABELLED_SCORES = list(
    zip((0.9, 0.8, 0.8, 0.6, 0.4, 0.3, 0.2, 0.1), (1, 0, 1, 1, 0, 1, 0, 0))
)


def scored(spark, rows):
    df = create_small_df(spark, rows, "probability DOUBLE, label BIGINT")
    return df.selectExpr("*", "double(probability > 0.5) AS prediction")


@pytest.fixture(scope="module")
def groups():
    rng = random.Random(3)
    sizes = {"hot": 300, None: 40, "lone": 1}
    return {key: sorted(rng.sample(range(1000), size)) for key, size in sizes.items()}


@pytest.fixture(
    params=[[], [500.0], [float(boundary) for boundary in range(0, 1000, 7)]], ids=len
)
def sliced(spark, groups, request):
    rows = [
        (key, pos, pos % 9) for key, positions in groups.items() for pos in positions
    ]
    return slice_at(
        create_small_df(spark, rows, "key STRING, at BIGINT, n BIGINT"),
        "at",
        request.param,
    )


@pytest.mark.parametrize("descending", [False, True])
def test_running_totals_are_independent_of_slice_boundaries(groups, sliced, descending):
    expected = []
    for key, positions in groups.items():
        ordered = sorted(positions, reverse=descending)
        sums = list(accumulate((pos % 9 for pos in ordered), initial=0))
        expected += [
            (key, pos, pos % 9, prev_sum, sums[-1])
            for pos, prev_sum in zip(ordered, sums)
        ]

    assert_same_rows(
        with_running_totals(
            sliced, ["key"], "at", ["n"], descending=descending
        ).collect(),
        expected,
    )


def test_previous_rows_are_independent_of_slice_boundaries(groups, sliced):
    expected = [
        (key, *pair)
        for key, ordered in groups.items()
        for pair in zip(ordered, [None, *ordered])
    ]
    actual_df = with_previous_row(sliced, ["key"], "at", ["at"]).select(
        "key", "at", "previous.at"
    )

    assert_same_rows(actual_df.collect(), expected)


def test_quantile_slices_are_balanced_for_tightly_clustered_values(spark):
    df = spark.range(20_000).selectExpr("0.5 + id * 1e-13D AS x")
    sizes = (
        slice_at(df, "x", compute_quantile_boundaries(df, "x", 20))
        .groupBy("slice")
        .count()
        .collect()
    )

    assert len(sizes) == 20 and max(size for _, size in sizes) < 1500


def test_split_into_ranges_covers_each_row_once_in_order(spark):
    ids = [None, *range(2**62, 2**62 + 30_000, 100)]
    range_dfs = split_into_ranges(
        create_small_df(spark, zip(ids), "id BIGINT"), "id", 3
    )

    assert len(range_dfs) == 3
    assert [row.id for df in range_dfs for row in df.orderBy("id").collect()] == ids


def test_lookup_join_salts_hot_key_above_broadcast_threshold(spark, settings):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    settings("spark.sql.shuffle.partitions", "40")
    skewed_df = spark.range(4000).selectExpr(
        "id", "IF(id < 3000, 7, nullif(id, 3999)) AS key"
    )
    lookup_df = spark.range(3500).selectExpr("id AS key", "-id AS found")
    broadcast_rows = join_lookup(skewed_df, lookup_df, ["key"]).collect()
    settings(BROADCAST_BYTES.setting, "100")
    joined_df = join_lookup(skewed_df, lookup_df, ["key"])
    salted_rows = joined_df.selectExpr("*", "spark_partition_id() AS task").collect()

    assert_same_rows((row[:-1] for row in salted_rows), broadcast_rows)
    assert max(Counter(row.task for row in salted_rows).values()) < 3000 / 8 + 1000 / 8


def test_lookup_join_distributes_duplicate_rows_across_partitions(spark, settings):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    settings(BROADCAST_BYTES.setting, "0")
    df = spark.range(4000, numPartitions=32).selectExpr("7L AS key")
    joined_df = join_lookup(
        df, spark.range(9).selectExpr("id AS key", "-id AS found"), ["key"]
    )
    rows = joined_df.selectExpr("found", "spark_partition_id() AS task").collect()

    assert Counter(row.found for row in rows) == {-7: 4000}
    assert max(Counter(row.task for row in rows).values()) < 4000 / 2


def test_salted_join_distributes_skewed_keys_on_both_sides(spark, settings):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    settings("spark.sql.shuffle.partitions", "40")
    left_df = spark.range(4000).selectExpr("IF(id < 1000, id, 7) AS key", "id AS a")
    right_df = spark.range(4000).selectExpr(
        "IF(id < 1000, nullif(id, 5), 9) AS key", "id AS b"
    )
    joined_df = join_salted(left_df, right_df, ["key"], salts=(24, 24))
    rows = joined_df.selectExpr("*", "spark_partition_id() AS task").collect()

    assert_same_rows(
        (row[:-1] for row in rows), left_df.join(right_df, "key").collect()
    )
    assert max(Counter(row.task for row in rows).values()) < 3000 / 4


@pytest.mark.parametrize("tasks_per_sketch", ["3", "1000"])
def test_finds_frequent_keys_in_high_cardinality_column(
    spark, settings, tasks_per_sketch
):
    settings(TASKS_PER_SKETCH.setting, tasks_per_sketch)
    key_expr = "IF(id % 5 = 0, -1, IF(id % 5 = 1, NULL, IF(id < 2000, -2, id)))"
    df = spark.range(100_000, numPartitions=4).selectExpr(f"{key_expr} AS key")

    assert find_frequent_keys(df, "key", one_in=100) == {-1, -2}
    assert find_frequent_keys(df.where("key IS NULL"), "key") == set()


def test_deduplicates_within_batches_without_losing_distinct_rows(spark, settings):
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", "500")
    df = spark.range(3000, numPartitions=2).selectExpr(
        "IF(id % 3 = 0, id, NULL) AS id", "1 AS n"
    )
    row_counts = Counter(deduplicate_within_batches(df).collect())

    assert row_counts == {
        (None, 1): 3000 / 500,
        **{(i, 1): 1 for i in range(0, 3000, 3)},
    }


def test_random_split_by_key_is_independent_of_partitioning(spark):
    def get_train_ids(num_partitions, key_cols=("id",), **options):
        df = split_at_random(
            spark.range(4000, numPartitions=num_partitions), key_cols, **options
        )
        return {row.id for row in df.where("split = 'train'").collect()}

    assert get_train_ids(1) == get_train_ids(7) != get_train_ids(7, seed=1)
    assert len(get_train_ids(7)) == pytest.approx(3000, abs=110)
    assert len(get_train_ids(7, key_cols=(), train_percent=50)) == pytest.approx(
        2000, abs=130
    )


def test_evaluation_report_with_tied_scores(spark):
    df = scored(spark, LABELLED_SCORES)

    assert evaluation_report(df).collect() == [(8, 3, 1, 3, 1, *[0.75] * 5, 0.78125)]
    assert sorted(crosstab(df).collect()) == [(0, 3, 1), (1, 1, 3)]
    assert sorted(confusion_matrix(df).collect()) == [
        (0, 0, 3),
        (0, 1, 1),
        (1, 0, 1),
        (1, 1, 3),
    ]
    assert [row.probability for row in preview(df, 2, ["probability"]).collect()] == [
        0.1,
        0.2,
    ]


def test_undefined_ratios_are_null(spark):
    negative_only_report = evaluation_report(scored(spark, [(0.5, 0)]))

    assert negative_only_report.collect() == [
        (1, 0, 0, 1, 0, 1.0, None, 1.0, None, None, None)
    ]
    assert evaluation_report(scored(spark, [])).collect() == [
        (0, 0, 0, 0, 0, *[None] * 6)
    ]


def test_metrics_match_mllib(spark, tiny_dir):
    scores_df = load_logged_scores(spark, tiny_dir)
    actual = classification_metrics(scores_df).first()
    mllib_metrics = {
        "accuracy": ("accuracy", 1),
        "sensitivity": ("recallByLabel", 1),
        "specificity": ("recallByLabel", 0),
        "precision": ("precisionByLabel", 1),
        "f1": ("fMeasureByLabel", 1),
    }
    for name, (metric, label) in mllib_metrics.items():
        evaluator = MulticlassClassificationEvaluator(
            metricName=metric, metricLabel=label
        )
        assert actual[name] == pytest.approx(evaluator.evaluate(scores_df))
    auc_evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0)
    assert area_under_roc(scores_df).first().auc == pytest.approx(
        auc_evaluator.evaluate(scores_df)
    )


@pytest.mark.parametrize(
    "score", ["x", "0.5 + x * 1e-12D", "round(x, 1)", "IF(x < 0.9, 0.3D, x)"]
)
@pytest.mark.parametrize("tasks_per_sketch", ["5", "1000"])
def test_approx_auc_is_accurate_beyond_sketch_capacity(
    spark, settings, score, tasks_per_sketch
):
    settings(TASKS_PER_SKETCH.setting, tasks_per_sketch)
    df = spark.range(200_000, numPartitions=16).selectExpr(
        "id % 2 AS side", "rand(1) AS x", "rand(2) AS u"
    )
    df = df.selectExpr(
        "side", f"{score} AS score", "int(u < pow(x, 1 + 20 * side)) AS label"
    )

    assert_same_rows(
        approximate_auc(df, ["side"]).collect(),
        area_under_roc(df, ["side"]).collect(),
        0.005,
    )


def test_percentiles_weight_shards_by_size(spark, settings):
    settings(TASKS_PER_SKETCH.setting, "5")
    df = spark.range(200_000, numPartitions=16)
    actual = percentiles(df, ["id"], [], (1, 50, 99, 100)).orderBy("pct").collect()

    assert [row.n for row in actual] == [200_000] * 4
    assert [row.estimate for row in actual] == pytest.approx(
        [2e3, 100e3, 198e3, 200e3], abs=200
    )


def test_corrections_are_ordered_by_send_time_not_arrival(spark):
    early = datetime(2025, 3, 1)
    late = datetime(2025, 3, 2)
    schema = """exam_id BIGINT, message_id BIGINT, sent_at TIMESTAMP_NTZ,
        received_at TIMESTAMP_NTZ, probability DOUBLE"""
    out_of_order = [(1, 10, late, late, 0.9), (1, 11, early, late, 0.2)]
    same_prediction = [(2, 12, early, late, 0.6), (2, 13, None, late, 0.8)]
    null_exam_id = [(None, 14, early, late, 0.1), (None, 15, late, late, 0.9)]
    messages_df = create_small_df(
        spark, out_of_order + same_prediction + null_exam_id, schema
    )

    assert find_reversed_predictions(messages_df).collect() == [(1, 11, 0.2, 10, 0.9)]


def test_visit_transitions_use_latest_exam_per_visit(spark):
    schema = "patient_id BIGINT, record_id BIGINT, examined_at TIMESTAMP_NTZ, probability DOUBLE"
    exams = [
        (1, 1, datetime(2024, 5, 1, 17), 0.25),
        (1, 2, datetime(2024, 5, 1, 9), 0.9),
        (1, 3, datetime(2024, 5, 11, 8), 0.75),
        (1, 4, None, 0.1),
        (2, 5, datetime(2024, 5, 2), 0.5),
    ]

    assert compute_visit_transitions(
        create_small_df(spark, exams, schema)
    ).collect() == [(True, 0.0, 1.0, 1, 10.0, 0.5)]


def test_isotonic_regression_pools_across_batches_and_slices(
    spark, settings, large_data_paths
):
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    rng = random.Random(8)
    labels = [int(rng.random() < i / 600) for i in range(500)] + [0] * 150
    df = create_small_df(
        spark,
        [(i / 1000, label) for i, label in enumerate(labels)],
        "score DOUBLE, label INT",
    )
    curve = [
        row.calibrated for row in fit_isotonic_regression(df).orderBy("score").collect()
    ]

    assert curve == brute_force.fit_isotonic(labels, [1] * len(labels))


def test_isotonic_pooling_handles_cascading_merges_in_linear_time():
    size = 200_000
    blocks = pa.table(
        {
            "opens": [True] + [False] * size,
            "positives": [*range(1, size + 1), 0],
            "n": [size] * size + [size**3],
            "last_slice": [0] * (size + 1),
        }
    )
    start = time.process_time()
    pooled = pa.Table.from_batches(_pool_batches(blocks.to_batches(1000)))

    assert time.process_time() - start < 20
    assert pooled["positives"].to_pylist() == [size * (size + 1) // 2]


def test_saved_form_preparation_applies_to_new_forms(spark, tmp_path):
    schema = "id INT, pulse DOUBLE, pain STRING, label BIGINT"
    rows = [
        (1, 60.0, "Dull", 0),
        (2, 100.0, "sharp ", 1),
        (3, None, "SHARP", 1),
        (4, 0.0, "a", 9),
    ]
    new_rows = [(5, 120.0, " DULL", None), (6, float("inf"), "unheard of", None)]
    features = FeatureSet(("pulse",), {"pain": 1})
    prepared_df = prepare_forms(
        create_small_df(spark, rows * 2, schema), "id", str(tmp_path), features
    )
    preparation = FormPreparation.load(spark, f"{tmp_path}/preparation")

    assert sorted(prepared_df.collect()) == [
        (1, 0.0, 0, 0),
        (2, 1.0, 1, 1),
        (3, 0.5, 1, 1),
    ]
    assert [
        row.id for row in rejected(read_table(spark, f"{tmp_path}/forms")).collect()
    ] == [4]
    assert sorted(
        preparation.apply(create_small_df(spark, new_rows, schema)).collect()
    ) == [
        (5, 1.5, 0, None),
        (6, 0.5, 1, None),
    ]
