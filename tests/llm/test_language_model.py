import math
import random

import numpy as np
import pytest

from auscult.llm.language_model import (
    TrainingSchedule,
    score_documents,
    train_language_model,
)
from auscult.llm.window_network import WindowNetwork
from tests.llm.corpora import CONFLICTING_COLUMNS, documents, prose

NETWORK = WindowNetwork(branches=8)
SCHEDULE = TrainingSchedule(syncs=2, shard_tokens=15_000, minibatch=64)


def generate_sentences(seed, count):
    """Generate synthetic sentences in which the subject determines the verb and object."""
    rng = random.Random(seed)
    return " ".join(f"Who{n} does{n} what{n}." for n in rng.choices(range(12), k=count))


TRAINING_DOCS = [
    *((n, generate_sentences(n, 50)) for n in range(300)),
    (None, None),
    (7, generate_sentences(7, 50)),
]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(documents(spark, TRAINING_DOCS), NETWORK, SCHEDULE)


def test_unseen_text_has_lower_perplexity_than_shuffled_text(spark, model):
    words = generate_sentences(1000, 60).split()
    rows = [
        (1, " ".join(words)),
        (2, " ".join(random.Random(0).sample(words, len(words)))),
    ]

    ordered, shuffled = (
        score_documents(documents(spark, rows), model).orderBy("doc_id").collect()
    )

    assert ordered.pseudo_perplexity < 3
    assert shuffled.pseudo_perplexity > 36


def test_score_sums_bidirectional_token_log_likelihoods(spark, model):
    long_text = generate_sentences(1, 30_000)
    rows = [
        (1, None),
        (2, " "),
        (3, "unheard-of"),
        (None, "Who1 does1"),
        (4, long_text),
        (4, long_text),
    ]

    scored_df = score_documents(documents(spark, rows), model)
    scores = {row.doc_id: row[-3:] for row in scored_df.collect()}

    assert scored_df.columns[:-3] == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert scores[1] == scores[2] == (0, 0.0, None)
    assert scores[3][0] == 1 and -math.inf < scores[3][1] < 0
    assert scores[None][2] == pytest.approx(math.exp(-scores[None][1] / 2))
    assert scores[4][0] == 90_000 and scores[4][2] < 3


def test_training_counts_all_tokens_and_ignores_row_order_and_partitioning(
    spark, model
):
    retrained = train_language_model(
        documents(spark, TRAINING_DOCS[::-1], 5), NETWORK, SCHEDULE
    )

    assert model.vocabulary.unit_counts.sum() == 301 * 150
    assert np.array_equal(retrained.weights, model.weights)


def test_rare_tokens_are_scored_by_frequency_regardless_of_broadcast_size(spark):
    words = prose(0, 200).split()
    corpus = [(n, " ".join(words[: 10 * n])) for n in range(1, 21)]
    corpus += [(21, "walking walking walking zzzing")]
    eval_rows = [(22, "walking"), (23, "zzzing"), (24, "missing"), (25, None)]
    eval_rows += [(None, "Walking, walking!")] * 2

    def train_and_score(broadcast_size):
        trained = train_language_model(
            documents(spark, corpus), NETWORK, TrainingSchedule(syncs=1), broadcast_size
        )
        scored_df = score_documents(documents(spark, corpus + eval_rows), trained)
        return scored_df.orderBy("doc_id").collect()

    actual = train_and_score(1)
    expected = train_and_score(1000)

    assert [row[:-2] for row in actual] == [row[:-2] for row in expected]
    for column in ("log_likelihood", "pseudo_perplexity"):
        assert [row[column] for row in actual] == pytest.approx(
            [row[column] for row in expected]
        )
    frequent_score, rare_score, unseen_score = (
        row.log_likelihood for row in actual[-4:-1]
    )
    assert frequent_score - rare_score == pytest.approx(math.log(3), abs=1e-5)
    assert unseen_score == pytest.approx(rare_score)


def test_model_trained_on_empty_corpus_can_score(spark):
    untrained = train_language_model(documents(spark, []), NETWORK)

    assert score_documents(documents(spark, []), untrained).collect() == []
    assert (
        score_documents(documents(spark, [(1, "a b")]), untrained)
        .first()
        .log_likelihood
        < 0
    )


def test_context_windows_do_not_cross_document_boundaries():
    windows = NETWORK.windows(np.array([1, 2, 3, 4]), owners=np.array([0, 0, 0, 2]))

    assert windows.tolist() == [
        [64, 64, 2, 3],
        [64, 1, 3, 64],
        [1, 2, 64, 64],
        [64] * 4,
    ]


def test_probabilities_sum_to_one_and_gradient_matches_finite_difference():
    rng = np.random.default_rng(0)
    weights = NETWORK.initial_weights(np.arange(64), seed=0).astype(float)
    windows, targets, counts = (rng.integers(1, 64, size) for size in ((50, 4), 50, 50))
    step = 1e-6 * rng.normal(size=len(weights))

    def loss(params):
        return -np.average(
            NETWORK.log_chances(params, windows, targets), weights=counts
        )

    log_probs = NETWORK.log_chances(weights, windows[[0] * 64], np.arange(64))
    assert np.exp(log_probs).sum() == pytest.approx(1)
    derivative = NETWORK.gradient(weights, windows, targets, counts) @ step
    assert derivative == pytest.approx(
        (loss(weights + step) - loss(weights - step)) / 2, rel=1e-5
    )
