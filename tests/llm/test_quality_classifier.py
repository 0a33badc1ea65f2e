from __future__ import annotations

import numpy as np
import pytest

from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_prose,
    split,
    with_conflicting_columns,
)
from tests.support.tables import records, collect_sorted_tuples
from viewledger.llm.quality_classifier import (
    estimate_prior,
    fit_quality,
    minimise_non_negative_risk,
    score_quality,
)
from viewledger.llm.training import sample_texts


def generate_text(doc_id: int) -> str:
    """Generate a document's text, corrupting every fourth document in one of three ways."""
    text = generate_prose(doc_id, 40 + doc_id % 200)
    corruptions = [
        text.upper().replace(" ", "!! "),
        text.replace(" ", " | "),
        " ".join(split(text)[:4] * 30),
    ]
    return corruptions[doc_id % 3] if doc_id % 4 == 0 else text


@pytest.fixture(scope="module")
def corpus(spark):
    return documents(spark, [(doc_id, generate_text(doc_id)) for doc_id in range(1200)])


@pytest.fixture(scope="module")
def model(corpus):
    return fit_quality(
        corpus, corpus.filter("doc_id < 600 AND doc_id % 4 != 0"), max_examples=800
    )


def test_detects_low_quality_text_with_only_positive_labels(corpus, model):
    scores = collect_sorted_tuples(score_quality(corpus.filter("doc_id >= 600"), model))
    assert (
        np.mean([(score >= 0.3) == (doc_id % 4 != 0) for doc_id, score in scores])
        >= 0.98
    )
    assert model.prior == pytest.approx(0.75, abs=0.1)


@pytest.mark.parametrize("prior", [0.2, 0.5, 0.85])
def test_recovers_prior_and_decision_boundary_of_known_mixture(prior):
    rng = np.random.default_rng(1)

    def sample_features(is_positive: np.ndarray) -> np.ndarray:
        points = (
            rng.normal(size=(len(is_positive), 4))
            + np.where(is_positive, 1.2, -1.2)[:, None]
        )
        return np.insert(points, 0, 1, axis=1)

    labels = rng.random(6000) < prior
    positive = sample_features(np.ones(3000, bool))
    unlabelled = sample_features(labels)
    estimate = estimate_prior(positive, unlabelled)
    assert estimate == pytest.approx(prior, abs=0.05)
    assert (
        np.mean(
            (
                unlabelled @ minimise_non_negative_risk(positive, unlabelled, estimate)
                > 0
            )
            == labels
        )
        > 0.96
    )


def test_negative_class_risk_stays_non_negative_when_model_can_overfit():
    rng = np.random.default_rng(1)
    positive, unlabelled = (
        np.insert(rng.normal(size=(30, 200)), 0, 1, axis=1) for _ in range(2)
    )
    weights = minimise_non_negative_risk(positive, unlabelled, 0.5)
    assert (
        np.logaddexp(0, unlabelled @ weights).mean()
        - 0.5 * np.logaddexp(0, positive @ weights).mean()
        > -0.05
    )


def test_unsampled_rows_affect_prior_and_weights(spark):
    # Rows with a null id are never sampled, so only the full corpus shows that half of it is low quality.
    clean_rows = [
        (doc_id, generate_text(doc_id)) for doc_id in range(800) if doc_id % 4
    ]
    df = documents(
        spark, [*clean_rows, *((None, generate_text(4 * i)) for i in range(600))]
    )
    model = fit_quality(df, df.filter("doc_id IS NOT NULL"), max_examples=400)
    assert model.prior == pytest.approx(0.5, abs=0.1)
    scored = records(score_quality(df, model))
    assert (
        np.mean(
            [(row["score"] >= 0.3) == (row["doc_id"] is not None) for row in scored]
        )
        >= 0.98
    )


def test_scores_edge_case_rows(spark, model):
    rows = [*make_edge_case_rows(), (None, generate_text(1)), (None, generate_text(1))]
    scored = records(
        score_quality(with_conflicting_columns(documents(spark, rows)), model)
    )
    assert len(scored) == len(rows) and all(0 <= row["score"] <= 1 for row in scored)
    assert {row["score"] for row in scored if row["doc_id"] in (0, 1, 2)} == {0}
    assert len({row["score"] for row in scored if row["doc_id"] is None}) == 1


def test_sample_is_bounded_and_deterministic(corpus):
    sample = collect_sorted_tuples(sample_texts(corpus, corpus.select("doc_id"), 50))
    assert (
        len(sample) == 50
        and collect_sorted_tuples(
            sample_texts(corpus.union(corpus), corpus.select("doc_id"), 50)
        )
        == sample
    )


def test_handles_empty_training_data(spark, corpus):
    empty_df = documents(spark, [])
    model = fit_quality(empty_df, empty_df)
    assert (
        score_quality(empty_df, model).isEmpty()
        and score_quality(corpus, model).first().score == 0.5
    )
