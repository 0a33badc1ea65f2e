"""Text quality classifier trained by positive-unlabelled (PU) learning, without any negative examples.

The class prior (the fraction of good texts in the unlabelled data) is estimated first, by best-bin estimation (Garg et
al., 2021). Given the prior, the loss on negatives can be expressed using only positive and unlabelled data, and a
logistic model is fitted by minimising the non-negative PU risk (Kiryo et al., 2017). Features are materialized once for
all documents. Their means and standard deviations, the score histogram for the prior and the unlabelled risk are
aggregated over the full corpus on the executors. Only the trusted examples and an unlabelled sample are collected to
the driver; candidate weights are fitted on the sample and evaluated on the full corpus.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewledger.llm.batches import list_array, map_texts, segment_ids
from viewledger.llm.tokens import (
    CodePoints,
    distinct_per_text,
    hash_words,
    shingle_hashes,
    split_words,
)
from viewledger.llm.training import sample_texts, sigmoid
from viewledger.operators.lineage import materialize

CHARACTER_KINDS = ("blank", "letter", "capital", "digit", "stop", "exclamation", "sign")
NUM_SHAPE_FEATURES = len(CHARACTER_KINDS) - 1 + 5
WORD_BUCKETS = 128
NUM_FEATURES = NUM_SHAPE_FEATURES + WORD_BUCKETS
STEPS, LEARNING_RATE = 400, 0.05
# L2 regularisation strength. It is divided by the number of examples, so it weakens as the sample grows.
RIDGE_PENALTY = 1.0
# Stop when a corpus pass lowers the risk by less than this. Each pass runs a line search over STEP_FRACTIONS.
TOLERANCE = 1e-4
STEP_FRACTIONS = np.append(0, 0.5 ** np.arange(8))

# Applies a function to every batch of feature rows in a corpus and sums the results.
CorpusAggregator = Callable[[Callable[[np.ndarray], np.ndarray]], np.ndarray]


@dataclass(frozen=True)
class QualityModel:
    """A logistic model over ``text_features``, and the class prior it was fitted with."""

    weights: np.ndarray
    bias: float
    prior: float

    def score(self, texts: pa.Array) -> dict:
        features = text_features(texts)
        scores = sigmoid((features * self.weights).sum(axis=1) + self.bias)
        return {"score": np.where(features.any(axis=1), scores, 0.0)}


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and ``score``, the probability that the full text is high quality, for each input row.

    The score depends only on the text, and is 0 if the text is null or has no words. Null and duplicate ids pass
    through, other columns are ignored, and empty input gives empty output.
    """
    return map_texts(documents, model.score, "score double")


def fit_quality(
    documents: DataFrame,
    trusted: DataFrame,
    max_examples: int = 20_000,
    prior: float | None = None,
) -> QualityModel:
    """Fit a model using documents whose ``doc_id`` is in ``trusted`` as positives and all documents as unlabelled data.

    At most ``max_examples`` trusted documents are sampled. Every row with at least one word is used as unlabelled data,
    with no limit. ``prior``, the fraction of good documents, is estimated if not given. If either sample has fewer than
    two texts, training is skipped and the model scores every text with at least one word as 0.5.
    """
    positive = _collect_features(
        sample_texts(documents, trusted.select("doc_id"), max_examples, seed=1)
    )
    unlabelled = _collect_features(
        sample_texts(documents, documents.select("doc_id"), max_examples, seed=2)
    )
    if min(len(positive), len(unlabelled)) < 2:
        return QualityModel(np.zeros(NUM_FEATURES), 0.0, 0.5)
    corpus = materialize(_extract_features(documents))
    moments = _sum_over_batches(
        corpus, lambda rows: np.stack([(rows**power).sum(axis=0) for power in range(3)])
    )
    count, sums, sums_of_squares = moments.reshape(3, NUM_FEATURES)
    mean = sums / count
    scale = np.sqrt(np.maximum(sums_of_squares / count - mean**2, 0)) + 0.05
    # Scale down the word buckets so that together they carry the weight of one shape feature.
    scale[NUM_SHAPE_FEATURES:] *= np.sqrt(WORD_BUCKETS)

    def standardise(rows: np.ndarray) -> np.ndarray:
        return np.insert(((rows - mean) / scale).astype(np.float32), 0, 1, axis=1)

    def sum_over_corpus(batch_fn: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        return _sum_over_batches(corpus, lambda rows: batch_fn(standardise(rows)))

    positive = standardise(positive)
    unlabelled = standardise(unlabelled)
    prior = (
        estimate_prior(positive, unlabelled, sum_over_corpus)
        if prior is None
        else prior
    )
    bias, *scaled_weights = minimise_non_negative_risk(
        positive, unlabelled, prior, sum_over_corpus
    ).tolist()
    weights = np.array(scaled_weights) / scale
    return QualityModel(weights, bias - float(weights @ mean), prior)


def text_features(texts: pa.Array) -> np.ndarray:
    """Compute character class ratios, word length and count, word, phrase and line repetition, and hashed words.

    Each text gives one feature row, which is all zeros if the text has no words.
    """
    code_points, (words, word_counts) = CodePoints(texts), split_words(texts)
    kind_counts = _histograms(
        code_points.mapped(_character_kind),
        np.diff(code_points.starts),
        len(CHARACTER_KINDS),
    )[:, 1:]
    char_counts = kind_counts.sum(axis=1)
    hashes = hash_words(words)
    bucket_counts = _histograms(hashes % WORD_BUCKETS, word_counts, WORD_BUCKETS)

    def duplicate_ratio(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        return (sizes - distinct_per_text(values, sizes)[1]) / np.maximum(sizes, 1)

    lines_per_text = [
        [line for line in text.split("\n") if line.strip()]
        for text in code_points.texts
    ]
    features = np.column_stack(
        [
            kind_counts / np.maximum(char_counts, 1)[:, None],
            np.log1p(char_counts / np.maximum(word_counts, 1)),
            np.log1p(word_counts),
            duplicate_ratio(hashes, word_counts),
            duplicate_ratio(*shingle_hashes(hashes, word_counts, 3)),
            [
                (len(lines) - len(set(lines))) / max(len(lines), 1)
                for lines in lines_per_text
            ],
            np.sqrt(bucket_counts / np.maximum(word_counts, 1)[:, None]),
        ]
    )
    return features * (word_counts > 0)[:, None]


def estimate_prior(
    positive: np.ndarray,
    unlabelled: np.ndarray,
    sum_over_corpus: CorpusAggregator | None = None,
) -> float:
    """Estimate the fraction of positives among unlabelled feature rows, whose first column is the constant 1.

    Half of each set is used to train a positive-versus-unlabelled classifier. Above a high enough score threshold,
    nearly all unlabelled rows are positives, so the prior is the ratio of the two held-out fractions above it.
    If ``unlabelled`` is a sample, ``sum_over_corpus`` aggregates over the full corpus, which is split the same way.
    """

    def assign_fold(rows: np.ndarray) -> np.ndarray:
        # A low-order bit of the feature sum gives a pseudo-random split that is deterministic across tasks.
        return np.floor(rows.sum(axis=1, dtype=float) * 1024) % 2

    can_split = len(np.unique(assign_fold(unlabelled))) == 2

    def select_fold(rows: np.ndarray, fold: int) -> np.ndarray:
        return rows[assign_fold(rows) == fold] if can_split else rows

    train_positive = positive[::2]
    weights = _minimise(
        lambda w, loss: _logistic_loss(train_positive, -w) + loss,
        lambda w, loss, loss_grad: _logistic_gradient(train_positive, w, 1) + loss_grad,
        train_positive,
        select_fold(unlabelled, 0),
        sum_over_corpus
        and (
            lambda batch_fn: sum_over_corpus(
                lambda rows: batch_fn(select_fold(rows, 0))
            )
        ),
    )
    thresholds = np.sort((positive[1::2] * weights).sum(axis=1))

    def score_histogram(rows: np.ndarray) -> np.ndarray:
        scores = (select_fold(rows, 1) * weights).sum(axis=1)
        return np.bincount(
            np.searchsorted(thresholds, scores, "right"), minlength=len(thresholds) + 1
        )

    unlabelled_counts = (
        sum_over_corpus(score_histogram)
        if sum_over_corpus
        else score_histogram(unlabelled)
    )
    positive_above = 1 - np.searchsorted(thresholds, thresholds) / len(thresholds)
    unlabelled_above = 1 - np.cumsum(unlabelled_counts)[:-1] / unlabelled_counts.sum()
    error_bound = sum(
        np.sqrt(np.log(40) / (2 * count))
        for count in (len(thresholds), unlabelled_counts.sum())
    )
    best = np.argmin((unlabelled_above + error_bound) / positive_above)
    # Bias the prior downwards: an overestimate lets bad texts pass, while an underestimate only lowers scores slightly.
    return float(
        np.clip(
            unlabelled_above[best] / positive_above[best] - error_bound / 4, 0.05, 0.99
        )
    )


def minimise_non_negative_risk(
    positive: np.ndarray,
    unlabelled: np.ndarray,
    prior: float,
    sum_over_corpus: CorpusAggregator | None = None,
) -> np.ndarray:
    """Fit weights to minimise ``prior * loss(positive, 1) + max(0, loss(unlabelled, 0) - prior * loss(positive, 0))``.

    The second term estimates the loss on negatives. It only drops below zero through overfitting, in which case
    gradient ascent corrects it. If ``unlabelled`` is a sample, pass ``sum_over_corpus`` to use the full-corpus risk.
    """

    def risk(weights: np.ndarray, loss: float) -> float:
        return prior * _logistic_loss(positive, -weights) + abs(
            loss - prior * _logistic_loss(positive, weights)
        )

    def gradient(weights: np.ndarray, loss: float, loss_grad: np.ndarray) -> np.ndarray:
        negative_risk_grad = loss_grad - prior * _logistic_gradient(
            positive, weights, 0
        )
        is_overfitted = loss < prior * _logistic_loss(positive, weights)
        return (
            -negative_risk_grad
            if is_overfitted
            else prior * _logistic_gradient(positive, weights, 1) + negative_risk_grad
        )

    return _minimise(risk, gradient, positive, unlabelled, sum_over_corpus)


def _minimise(
    risk_fn: Callable,
    gradient_fn: Callable,
    positive: np.ndarray,
    unlabelled: np.ndarray,
    sum_over_corpus: CorpusAggregator | None,
) -> np.ndarray:
    """Minimise ``risk_fn(weights, unlabelled_loss)``. ``gradient_fn`` also receives the gradient of that loss.

    With ``sum_over_corpus``, a linear correction makes the sample loss and gradient match those of the corpus at the
    current weights. Minimising the corrected risk gives a search direction, and a corpus pass selects the step size.
    """

    def fit_on_sample(loss_offset: float, grad_correction: np.ndarray) -> np.ndarray:
        def gradient(w: np.ndarray) -> np.ndarray:
            return gradient_fn(
                w,
                _logistic_loss(unlabelled, w) + loss_offset + grad_correction @ w,
                _logistic_gradient(unlabelled, w, 0) + grad_correction,
            )

        return _run_adam(gradient, positive)

    def select_best(
        candidates: np.ndarray,
    ) -> tuple[float, np.ndarray, float, np.ndarray]:
        def compute_batch_sums(rows: np.ndarray) -> np.ndarray:
            logits = candidates.astype(float) @ rows.T
            counts = np.full(len(candidates), len(rows))
            return np.column_stack(
                [counts, np.logaddexp(0, logits).sum(axis=1), sigmoid(logits) @ rows]
            )

        sums = sum_over_corpus(compute_batch_sums).reshape(len(candidates), -1)
        losses = sums[:, 1] / sums[:, 0]
        loss_grads = sums[:, 2:] / sums[:, :1]
        penalties = (
            RIDGE_PENALTY / len(positive) / 2 * (candidates[:, 1:] ** 2).sum(axis=1)
        )
        risks = penalties + list(map(risk_fn, candidates, losses))
        best = np.argmin(risks)
        return risks[best], candidates[best], losses[best], loss_grads[best]

    weights = fit_on_sample(0.0, np.zeros_like(positive[0]))
    if sum_over_corpus is None:
        return weights
    previous_risk, (risk, weights, loss, loss_grad) = np.inf, select_best(weights[None])
    while previous_risk - risk > TOLERANCE:
        grad_correction = (
            loss_grad - _logistic_gradient(unlabelled, weights, 0)
        ).astype(weights.dtype)
        step = (
            fit_on_sample(
                loss - _logistic_loss(unlabelled, weights) - grad_correction @ weights,
                grad_correction,
            )
            - weights
        )
        candidates = (weights + np.outer(STEP_FRACTIONS, step)).astype(weights.dtype)
        previous_risk, (risk, weights, loss, loss_grad) = risk, select_best(candidates)
    return weights


def _logistic_loss(rows: np.ndarray, weights: np.ndarray) -> float:
    """Return the mean logistic loss, treating all rows as negatives."""
    return np.logaddexp(0, rows @ weights).mean()


def _logistic_gradient(rows: np.ndarray, weights: np.ndarray, label: int) -> np.ndarray:
    """Return the gradient of the mean logistic loss, using ``label`` for all rows."""
    return (sigmoid(rows @ weights) - label) @ rows / len(rows)


def _run_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray], examples: np.ndarray
) -> np.ndarray:
    """Run full-batch Adam from zero weights, with linear learning rate decay and L2 on all weights except the bias."""
    weights, first_moment, second_moment = np.zeros(
        (3, examples.shape[1]), examples.dtype
    )
    for step in range(1, STEPS + 1):
        grad = gradient_fn(weights)
        grad[1:] += RIDGE_PENALTY / len(examples) * weights[1:]
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.99 * second_moment + 0.01 * grad**2
        lr = LEARNING_RATE * (1 - step / STEPS)
        weights = weights - lr * first_moment / (1 - 0.9**step) / (
            np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8
        )
    return weights


def _extract_features(documents: DataFrame) -> DataFrame:
    def extract_batch(texts: pa.Array) -> dict:
        return {
            "features": list_array(
                text_features(texts).astype(np.float32).ravel(),
                np.full(len(texts), NUM_FEATURES),
            )
        }

    return map_texts(documents, extract_batch, "features array<float>")


def _collect_features(sample: DataFrame) -> np.ndarray:
    return _nonzero_feature_rows(
        _extract_features(sample)
        .toArrow()
        .sort_by("doc_id")["features"]
        .combine_chunks()
    )


def _nonzero_feature_rows(features: pa.ListArray) -> np.ndarray:
    rows = features.flatten().to_numpy().reshape(-1, NUM_FEATURES)
    return rows[rows.any(axis=1)]


def _sum_over_batches(
    corpus: DataFrame, batch_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum ``batch_fn`` over all feature batches into a flat array. Each task pre-aggregates before the shuffle."""

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        feature_batches = (
            _nonzero_feature_rows(batch["features"]).astype(float) for batch in batches
        )
        sums = np.ravel(
            sum(batch_fn(rows) for rows in feature_batches if len(rows))
        ).astype(float)
        yield pa.record_batch([np.arange(len(sums)), sums], ["place", "value"])

    partial_sums = corpus.select("features").mapInArrow(
        sum_partition, "place long, value double"
    )
    return (
        partial_sums.groupBy("place")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("place")["value"]
        .to_numpy()
    )


def _histograms(values: np.ndarray, counts: np.ndarray, num_bins: int) -> np.ndarray:
    flat_indices = segment_ids(counts) * num_bins + values.astype(np.int64)
    return np.bincount(flat_indices, minlength=len(counts) * num_bins).reshape(
        -1, num_bins
    )


def _character_kind(character: str) -> int:
    category = unicodedata.category(character)
    if character.isspace():
        kind = "blank"
    elif category[0] in "LM":
        kind = "capital" if category == "Lu" else "letter"
    elif category[0] == "N":
        kind = "digit"
    else:
        kind = (
            "stop"
            if character in ".,;:。，"
            else "exclamation" if character in "!?" else "sign"
        )
    return CHARACTER_KINDS.index(kind)
