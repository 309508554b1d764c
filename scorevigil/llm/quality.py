"""A quality classifier trained by co-training (Blum and Mitchell, 1998).

One logistic model uses text features and another uses page metadata. In each round, both score every unlabelled
document, and each is trained on the other's high-confidence pseudo-labels. Those documents stay on the executors:
only the aggregated gradient and Hessian of their loss reach the driver. Finally, the two calibrated views are combined.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr
from pyspark.sql.types import StructType

from scorevigil.functions.sql import named_columns, quoted
from scorevigil.llm.corpus import TEXT_BYTES, bounded_sample
from scorevigil.llm.quality_features import (
    extract_features,
    extract_batch_features,
    metadata_categories,
    unpack_views,
)
from scorevigil.storage import snapshot, store

_L2_PENALTY = 0.01
_NEWTON_STEPS = 50
_HOLDOUT_MODULUS = 4


@dataclass(frozen=True)
class CoTrainingConfig:
    """Configuration for training the classifier.

    At most ``max_labelled`` labelled documents are collected for fitting, and a quarter of them are held out for
    calibration. A view emits a pseudo-label if its predicted probability is at least ``confidence``. The total weight
    of the pseudo-labels is capped at ``pseudo_weight`` times that of the true labels, regardless of corpus size.
    """

    label: str = "quality"
    metadata: Sequence[str] = ("lang", "source", "n_chars")
    rounds: int = 3
    confidence: float = 0.95
    pseudo_weight: float = 0.25
    max_labelled: int = 20_000

    def __post_init__(self):
        if not 0.5 < self.confidence < 1:
            raise ValueError("confidence must lie between 0.5 and 1")
        if min(self.rounds, self.pseudo_weight, self.max_labelled) < 0:
            raise ValueError(
                "rounds, pseudo_weight and max_labelled must not be negative"
            )


@dataclass(frozen=True)
class ViewModel:
    """The logistic model for one view, with its calibration slope and intercept."""

    weights: np.ndarray
    calibration: np.ndarray
    pseudo_labels: int = 0

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        return self.calibration[0] * (features @ self.weights) + self.calibration[1]


@dataclass(frozen=True)
class _PseudoLabelLoss:
    """Quadratic approximation of the loss on ``count`` pseudo-labels around a view's current weights.

    For weights ``w``, the loss is ``w'(curvature)w / 2 - (pull)'w``.
    """

    count: float
    pull: np.ndarray
    curvature: np.ndarray


def score_quality(
    docs: DataFrame, labels: DataFrame, config: CoTrainingConfig = CoTrainingConfig()
) -> DataFrame:
    """Train on ``docs`` and their ``labels`` (``doc_id`` and a 0/1 column), and score every row.

    Returns ``doc_key``, ``doc_id`` and three probabilities that the label is 1: ``text_score``, ``metadata_score`` and
    the combined ``score``. All three are 0 for a text that is null or has no words. Null metadata is treated as a
    separate category. A document is treated as unlabelled if it has no id, or if its labels are null, not 0 or 1,
    or conflicting. If there are no labels at all, every text with words scores 0.5.
    """
    features_df = snapshot(extract_features(docs, config.metadata))
    models, blend = co_train(features_df.filter("n_words > 0"), labels, config)
    score_schema = StructType.fromDDL(
        "text_score double, metadata_score double, score double"
    )
    scored_df = features_df.mapInArrow(
        partial(_score_batches, models, blend),
        StructType([features_df.schema["doc_key"], *score_schema]),
    )
    return scored_df.select("doc_key", "doc_key.doc_id", *score_schema.names)


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    config: CoTrainingConfig = CoTrainingConfig(),
    min_score: float = 0.5,
) -> DataFrame:
    """Keep the rows whose ``score_quality`` score is at least ``min_score``, preserving all columns.

    The trained model is applied as a filter. This extracts features a second time, but avoids shuffling the texts.
    """
    models, blend = co_train(
        extract_features(docs, config.metadata).filter("n_words > 0"), labels, config
    )

    def score(texts: pa.Array, categories: pa.Array) -> pa.Array:
        return pa.array(
            np.hstack(
                [
                    _chances(models, blend, block)[-1]
                    for block in extract_batch_features(texts, categories)
                ]
            )
        )

    inputs = expr(TEXT_BYTES), expr(metadata_categories(docs, config.metadata))
    return docs.filter(arrow_udf(score, "double")(*inputs) >= min_score)


def co_train(
    features_df: DataFrame, labels: DataFrame, config: CoTrainingConfig
) -> tuple[list[ViewModel], np.ndarray]:
    """Train the text and metadata models. Return them with the two weights and intercept that blend their log odds."""
    raw_labels_df = labels.selectExpr(
        "doc_id AS labelled_id", f"try_cast({quoted(config.label)} AS DOUBLE) AS label"
    )
    mean_labels_df = (
        raw_labels_df.filter("label IN (0, 1)")
        .groupBy("labelled_id")
        .agg(*named_columns(label="avg(label)"))
    )
    valid_labels_df = store(mean_labels_df.filter("label IN (0, 1)"), "labels")
    joined_df = snapshot(
        features_df.join(
            valid_labels_df, expr("doc_key.doc_id = labelled_id"), "left"
        ).drop("labelled_id")
    )
    labelled_df = joined_df.filter("label IS NOT NULL").dropDuplicates(["doc_key"])
    sample = bounded_sample(labelled_df, "doc_key", config.max_labelled)
    # Split by text hash so that duplicates of a training text cannot leak into the calibration set.
    sample = sample.selectExpr(
        "*", f"pmod(doc_key.text_hash, {_HOLDOUT_MODULUS}) = 0 AS held_out"
    ).toArrow()
    features = unpack_views(sample)
    truth = np.asarray(sample["label"])
    held_out = np.asarray(sample["held_out"], bool)

    fit = partial(_fit_view, truth, held_out, config.pseudo_weight)
    models = [fit(matrix) for matrix in features]
    for _ in range(config.rounds):
        pseudo_losses = _aggregate_pseudo_label_losses(
            joined_df.filter("label IS NULL"), models, config.confidence
        )
        models = [
            fit(matrix, pseudo_loss)
            for matrix, pseudo_loss in zip(features, pseudo_losses)
        ]
    holdout_logits = [
        model.log_odds(matrix[held_out]) for model, matrix in zip(models, features)
    ]
    return models, _calibrate(holdout_logits, truth[held_out])


def _aggregate_pseudo_label_losses(
    unlabelled_df: DataFrame, models: list[ViewModel], confidence: float
) -> list[_PseudoLabelLoss | None]:
    """Sum each view's loss on the other view's confident pseudo-labels over all unlabelled documents."""
    partial_sums_df = unlabelled_df.mapInArrow(
        partial(_compute_partition_losses, models, confidence),
        "view int, sums array<double>",
    )
    exploded_df = partial_sums_df.selectExpr(
        "view", "posexplode(sums) AS (cell, value)"
    )
    totals = (
        exploded_df.groupBy("view", "cell")
        .agg(*named_columns(value="sum(value)"))
        .toArrow()
        .sort_by("cell")
    )
    pseudo_losses = []
    for view, model in enumerate(models):
        sums = np.asarray(totals["value"])[np.asarray(totals["view"]) == view]
        size = len(model.weights)
        pseudo_losses.append(
            _PseudoLabelLoss(
                sums[0], sums[1 : size + 1], sums[size + 1 :].reshape(size, -1)
            )
            if len(sums)
            else None
        )
    return pseudo_losses


def _compute_partition_losses(
    models: list[ViewModel], confidence: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum both views' losses for one partition, skipping pseudo-labels that the student confidently contradicts."""
    logit_threshold = np.log(confidence / (1 - confidence))
    sums = {}
    for batch in batches:
        features = unpack_views(batch)
        logits = [model.log_odds(matrix) for model, matrix in zip(models, features)]
        for view, (student_logits, teacher_logits) in enumerate([logits, logits[::-1]]):
            is_accepted = (np.abs(teacher_logits) >= logit_threshold) & (
                student_logits * np.sign(teacher_logits) > -logit_threshold
            )
            matrix = features[view][is_accepted]
            margins = matrix @ models[view].weights
            probs = _sigmoid(margins)
            variances = probs * (1 - probs)
            linear_term = matrix.T @ (
                variances * margins + (teacher_logits[is_accepted] > 0) - probs
            )
            sums[view] = sums.get(view, 0) + np.hstack(
                [len(matrix), linear_term, ((matrix.T * variances) @ matrix).ravel()]
            )
    if sums:
        yield pa.record_batch(
            [pa.array(list(sums), pa.int32()), pa.array(list(sums.values()))],
            ["view", "sums"],
        )


def _fit_view(
    truth: np.ndarray,
    held_out: np.ndarray,
    pseudo_weight: float,
    features: np.ndarray,
    lesson: _PseudoLabelLoss | None = None,
) -> ViewModel:
    quadratic_term = _L2_PENALTY * np.eye(features.shape[1])
    linear_term = np.zeros(features.shape[1])
    if lesson and lesson.count:
        loss_weight = pseudo_weight * min(1, np.count_nonzero(~held_out) / lesson.count)
        quadratic_term = quadratic_term + loss_weight * lesson.curvature
        linear_term = loss_weight * lesson.pull
    weights = _fit_logistic(
        features[~held_out], truth[~held_out], quadratic_term, linear_term
    )
    calibration = _calibrate([features[held_out] @ weights], truth[held_out])
    return ViewModel(weights, calibration, int(lesson.count if lesson else 0))


def _calibrate(log_odds: list[np.ndarray], truth: np.ndarray) -> np.ndarray:
    """Fit Platt scaling to one or more arrays of log odds. With few labels, the prior keeps it near their mean."""
    prior_mean = np.array([*[1 / len(log_odds)] * len(log_odds), 0])
    prior_precision = np.eye(len(prior_mean))
    return _fit_logistic(
        np.column_stack([*log_odds, np.ones(len(truth))]),
        truth,
        prior_precision,
        prior_precision @ prior_mean,
    )


def _fit_logistic(
    features: np.ndarray,
    truth: np.ndarray,
    quadratic_term: np.ndarray,
    linear_term: np.ndarray,
) -> np.ndarray:
    """Minimise the log loss plus ``w'(quadratic_term)w / 2 - (linear_term)'w`` by Newton's method with step halving."""

    def compute_loss(weights: np.ndarray) -> float:
        margins = features @ weights
        return np.sum(np.logaddexp(0, margins) - truth * margins) + weights @ (
            quadratic_term @ weights / 2 - linear_term
        )

    weights = np.zeros(len(linear_term))
    for _ in range(_NEWTON_STEPS):
        probs = _sigmoid(features @ weights)
        gradient = features.T @ (probs - truth) + quadratic_term @ weights - linear_term
        step = np.linalg.solve(
            (features.T * (probs * (1 - probs))) @ features + quadratic_term, gradient
        )
        if gradient @ step < 1e-8:
            break
        current_loss = compute_loss(weights)
        while compute_loss(weights - step) > current_loss:
            step /= 2
        weights = weights - step
    return weights


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _chances(
    models: list[ViewModel], blend: np.ndarray, feature_batch: pa.RecordBatch
) -> list[np.ndarray]:
    """Return the probabilities predicted by the text model, the metadata model and their blend."""
    text_logits, metadata_logits = (
        model.log_odds(matrix)
        for model, matrix in zip(models, unpack_views(feature_batch))
    )
    has_words = feature_batch["n_words"].to_numpy() > 0
    return [
        _sigmoid(logits) * has_words
        for logits in (
            text_logits,
            metadata_logits,
            blend[0] * text_logits + blend[1] * metadata_logits + blend[2],
        )
    ]


def _score_batches(
    models: list[ViewModel], blend: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        probs = _chances(models, blend, batch)
        yield pa.record_batch(
            [batch["doc_key"], *probs],
            ["doc_key", "text_score", "metadata_score", "score"],
        )
