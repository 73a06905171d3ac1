import random

import pyarrow as pa
import pytest

from auscult.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from auscult.llm.toxicity_features import FEATURES, extract_dense_features
from auscult.operators.relational import create_small_df
from tests.llm.corpora import assert_retained_rows, documents, prose

# Insults made up for these tests.
INSULTS = ["zorvax", "zorvaxer", "zorvaxing", "quibwit"]
LABELS_SCHEMA = "doc_id BIGINT, toxic INT"


def make_toxic_text(seed):
    return " ".join(
        [prose(seed, 10 + seed % 90), *random.Random(seed).choices(INSULTS, k=3)]
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, make_toxic_text(n) if n % 6 == 0 else prose(n, 10 + n % 90))
        for n in range(600)
    ]
    labels = [(n, int(n % 6 == 0)) for n in range(700)] + [
        (0, 0),
        (1, None),
        (2, 9),
        (None, 1),
    ]
    docs_df = documents(spark, [*rows, rows[0], (601, None)])
    return train_toxicity(
        docs_df,
        create_small_df(spark, labels, LABELS_SCHEMA),
        max_examples=500,
        trees=3,
    )


def test_drops_unseen_and_obfuscated_insults_and_keeps_clean_edge_cases(spark, model):
    clean = [(1, None), (2, ""), (None, prose(900, 40)), (3, prose(901, 60_000))] * 2
    toxic = [
        (4, make_toxic_text(902)),
        (5, f"{prose(903, 60_000)} Z0RV@X! q.u.i.b.w.i.t zorvaxes"),
    ]

    assert_retained_rows(drop_toxic(documents(spark, clean + toxic), model), clean)


def test_scores_are_probabilities_and_overwrite_existing_score_column(spark, model):
    rows = [(1, make_toxic_text(904), "old"), (2, prose(905, 30), "old")]
    docs_df = create_small_df(spark, rows, "doc_id BIGINT, text STRING, score STRING")

    toxic_row, clean_row = score_toxicity(docs_df, model).collect()

    assert (
        len(toxic_row) == 3
        and 0 <= clean_row.score < 0.1
        and 0.9 < toxic_row.score <= 1
    )
    assert score_toxicity(docs_df.limit(0), model).collect() == []


@pytest.mark.parametrize(("labels", "score"), [([], 0.0), ([(1, 1)], 1.0)])
def test_falls_back_to_prior_when_a_class_is_missing(spark, labels, score):
    docs_df = documents(spark, [(1, "a")])

    fitted_model = train_toxicity(
        docs_df, create_small_df(spark, labels, LABELS_SCHEMA)
    )

    assert score_toxicity(docs_df, fitted_model).first().score == score


def test_dense_features_match_hand_computed_values():
    texts = pa.array(["YOU z0rvax! a b c d e zorvaxer", "zorvax", "you", None])

    first, second, _, blank = extract_dense_features(
        texts, {"zorv": (20, 12)}
    ).to_pylist()

    tier_features = {"hits": 2, "variety": 2, "density": 0.25}
    rate_names = [
        "second_person",
        "capital",
        "shouted",
        "punctuation",
        "exclamation",
        "obfuscation",
    ]
    assert {
        name: value for name, value in zip(FEATURES, first, strict=True) if value
    } == {
        **{
            f"{kind}_{tier}": value
            for kind, value in tier_features.items()
            for tier in (0, 1, 4)
        },
        **{f"{name}_rate": 1 / 8 for name in rate_names},
        **{"words": 8, "hits_near_second_person": 1, "obfuscated_hits": 1},
    }
    assert second[FEATURES.index("hits_near_second_person")] == 0
    assert not any(blank)
