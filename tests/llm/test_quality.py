from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from scorevigil.llm.corpus import read_table
from scorevigil.llm.quality import (
    CoTrainingConfig,
    co_train,
    drop_low_quality,
    score_quality,
)
from scorevigil.llm.quality_features import extract_features, unpack_views
from scorevigil.llm.queries import quality_scores
from tests.compare import physical_plan
from tests.llm.corpora import (
    make_df,
    make_edge_case_docs,
    prose,
    count_values,
    words_of,
)

SCHEMA = "doc_id bigint, text string, source string"
LABEL_SCHEMA = "doc_id bigint, quality int"
SOURCE_CO_TRAINING = CoTrainingConfig(metadata=["source"], rounds=1)


def shouting(seed: int, words: int = 60) -> str:
    """Generate synthetic low-quality text in uppercase with excessive punctuation."""
    return prose(seed, words).upper().replace(" ", "!! ")


def fit_logistic_newton(
    features: np.ndarray,
    labels: np.ndarray,
    quadratic_term: np.ndarray,
    linear_term: np.ndarray,
) -> np.ndarray:
    """Minimize log loss plus a quadratic penalty using damped Newton steps."""
    weights = np.zeros(len(linear_term))
    for _ in range(60):
        probs = 1 / (1 + np.exp(-features @ weights))
        gradient = (
            features.T @ (probs - labels) + quadratic_term @ weights - linear_term
        )
        weights -= (
            np.linalg.solve(
                features.T @ np.diag(probs * (1 - probs)) @ features + quadratic_term,
                gradient,
            )
            / 2
        )
    return weights


def reference_co_training(
    matrices, labels, train_mask, holdout_mask, unlabelled_ids, rounds
) -> tuple[list[np.ndarray], list[int]]:
    """Return each view's calibrated log odds and pseudo-label count, applying pseudo-labels one document at a time."""
    pseudo_labels, margins = [{}, {}], [None, None]
    for _ in range(rounds + 1):
        log_odds, counts = [], list(map(len, pseudo_labels))
        for view, matrix in enumerate(matrices):
            quadratic_term = 0.01 * np.eye(matrix.shape[1])
            linear_term = np.zeros(matrix.shape[1])
            for doc, label in pseudo_labels[view].items():
                weight = 0.25 * min(1, train_mask.sum() / counts[view])
                prob = 1 / (1 + np.exp(-margins[view][doc]))
                quadratic_term += (
                    weight * prob * (1 - prob) * np.outer(matrix[doc], matrix[doc])
                )
                linear_term += (
                    weight
                    * (prob * (1 - prob) * margins[view][doc] + label - prob)
                    * matrix[doc]
                )
            margins[view] = matrix @ fit_logistic_newton(
                matrix[train_mask], labels[train_mask], quadratic_term, linear_term
            )
            calibration_features = np.column_stack(
                [margins[view], np.ones(len(matrix))]
            )
            log_odds.append(
                calibration_features
                @ fit_logistic_newton(
                    calibration_features[holdout_mask],
                    labels[holdout_mask],
                    np.eye(2),
                    np.array([1.0, 0.0]),
                )
            )
        confident_labels = [
            np.sign(logits) * (np.abs(logits) >= np.log(19)) for logits in log_odds
        ]
        pseudo_labels = [
            {
                doc: teacher[doc] > 0
                for doc in unlabelled_ids
                if teacher[doc] and student[doc] != -teacher[doc]
            }
            for student, teacher in (confident_labels, confident_labels[::-1])
        ]
    return log_odds, counts


def test_co_training_matches_reference(spark):
    rng = random.Random(2)
    y_true = np.array([rng.random() < 0.6 for _ in range(700)])
    sources = [
        rng.choice(
            ["press", "press", "mixed"] if is_good else ["spam", "spam", "mixed"]
        )
        for is_good in y_true
    ]
    docs = [
        (n, (prose if y_true[n] else shouting)(n, rng.randint(5, 200)), sources[n])
        for n in range(700)
    ]
    features_df = extract_features(make_df(spark, docs, SCHEMA), ["source"])
    labels_df = make_df(spark, [(n, int(y_true[n])) for n in range(300)], LABEL_SCHEMA)
    models, _ = co_train(
        features_df, labels_df, CoTrainingConfig(metadata=["source"], rounds=2)
    )

    table = (
        features_df.selectExpr("*", "pmod(doc_key.text_hash, 4) = 0 AS aside")
        .orderBy("doc_key")
        .toArrow()
    )
    labelled_mask = np.arange(700) < 300
    holdout_mask = np.asarray(table["aside"])
    log_odds, counts = reference_co_training(
        unpack_views(table),
        y_true,
        labelled_mask & ~holdout_mask,
        labelled_mask & holdout_mask,
        range(300, 700),
        2,
    )
    assert [model.pseudo_labels for model in models] == counts and 100 < counts[0] < 400
    for model, matrix, expected in zip(models, unpack_views(table), log_odds):
        assert model.log_odds(matrix) == pytest.approx(expected, abs=0.01)


def test_metadata_view_is_independent_of_text_content(spark):
    text = prose("wording", 200)
    text_view, metadata_view = unpack_views(
        extract_features(
            make_df(spark, [(1, text), (2, "x" * len(text))]), []
        ).toArrow()
    )
    assert (metadata_view[0] == metadata_view[1]).all() and (
        text_view[0] != text_view[1]
    ).any()


def test_query_keep_flag_agrees_with_labels(spark, data_dir):
    input_dir = str(data_dir / "sf0.01")
    scores_df = quality_scores(spark, input_dir)
    assert count_values(scores_df, "doc_id") == count_values(
        read_table(spark, input_dir, "documents"), "doc_id"
    )
    confusion_matrix = count_values(
        scores_df.join(read_table(spark, input_dir, "labels"), "doc_id"),
        "keep",
        "quality",
    )
    assert (
        confusion_matrix[True, 1] + confusion_matrix[False, 0]
        > 0.98 * confusion_matrix.total()
        and confusion_matrix[False, 0]
    )


def test_holdout_scores_are_accurate_and_calibrated(spark, data_dir):
    docs_df, labels_df = (
        read_table(spark, data_dir / "sf0.1", table)
        for table in ("documents", "labels")
    )
    scores_df = score_quality(
        docs_df, labels_df.filter("doc_id % 2 = 0"), CoTrainingConfig(max_labelled=1500)
    )
    holdout = scores_df.join(labels_df.filter("doc_id % 2 = 1"), "doc_id").toArrow()
    y_true = np.asarray(holdout["quality"]) == 1
    y_score = np.asarray(holdout["score"])
    assert (
        np.mean(y_score[y_true] >= 0.5) > 0.99
        and np.mean(y_score[~y_true] < 0.5) > 0.95
    )
    assert np.mean((y_score - y_true) ** 2) < 0.01
    for score_col in ("text_score", "metadata_score"):
        assert np.mean(holdout[score_col]) == pytest.approx(y_true.mean(), abs=0.03)


def test_text_view_learns_unlabelled_spam_from_metadata_pseudo_labels(spark):
    randint = random.Random(1).randint
    docs = [(doc_id, prose(doc_id, randint(40, 400)), "press") for doc_id in range(900)]
    docs += [
        (doc_id, shouting(doc_id, randint(40, 400)), "spam")
        for doc_id in range(1000, 1300)
    ]
    # Add a second type of synthetic spam that has the same source but no labels.
    docs += [
        (doc_id, prose(doc_id, randint(40, 400)).title().replace(" ", "#! "), "spam")
        for doc_id in range(2000, 2600)
    ]
    labels_df = make_df(
        spark,
        [(doc_id, int(doc_id < 1000)) for doc_id in [*range(300), *range(1000, 1300)]],
        LABEL_SCHEMA,
    )

    def score_unlabelled_spam(rounds):
        scores_df = score_quality(
            make_df(spark, docs, SCHEMA),
            labels_df,
            CoTrainingConfig(metadata=["source"], rounds=rounds),
        )
        return (
            scores_df.filter("doc_id >= 2000").selectExpr("avg(text_score)").first()[0]
        )

    assert (
        score_unlabelled_spam(rounds=3) < 0.05 < 0.15 < score_unlabelled_spam(rounds=0)
    )


def test_pseudo_labels_all_documents_with_missing_or_invalid_labels(spark):
    docs = [
        (n, prose(n, 60), "press") if n % 2 else (n, shouting(n), "spam")
        for n in range(600)
    ]
    labels = [
        *((n, n % 2) for n in range(200)),
        (1, 1),
        (2, 1),
        (300, None),
        (301, 7),
        (None, 1),
        (9999, 0),
    ]
    models, _ = co_train(
        extract_features(make_df(spark, docs, SCHEMA), ["source"]),
        make_df(spark, labels, LABEL_SCHEMA),
        SOURCE_CO_TRAINING,
    )
    assert [model.pseudo_labels for model in models] == [401, 401]


def test_drops_blank_and_low_quality_edge_case_rows(spark):
    labelled_docs = [
        (n, prose(n, 20 + n) if n % 2 else shouting(n, 20 + n)) for n in range(200)
    ]
    edge_case_docs = [
        doc for doc in make_edge_case_docs(shouting(-1)) if doc[0] != -(2**63)
    ]
    docs_df = make_df(
        spark, [(*doc, None) for doc in labelled_docs + edge_case_docs], SCHEMA
    )
    filtered_df = drop_low_quality(
        docs_df,
        make_df(spark, [(n, n % 2) for n in range(200)], LABEL_SCHEMA),
        SOURCE_CO_TRAINING,
    )
    assert filtered_df.columns == docs_df.columns and "Join" not in physical_plan(
        filtered_df
    )
    assert count_values(filtered_df, "doc_id", "text") == Counter(
        [*labelled_docs[1::2], *edge_case_docs[-2:]]
    )


def test_scores_are_uninformative_without_labels(spark):
    docs = make_edge_case_docs("some words")
    scores_df = score_quality(
        make_df(spark, docs),
        make_df(spark, [], LABEL_SCHEMA),
        CoTrainingConfig(metadata=[], rounds=1),
    )
    assert count_values(scores_df, "doc_id", "score") == Counter(
        (doc_id, 0.5 * bool(words_of(text))) for doc_id, text in docs
    )


def test_single_class_labels_predict_that_class(spark):
    docs_df = make_df(spark, [(n, prose(n, 30), None) for n in range(20)], SCHEMA)
    scores_df = score_quality(
        docs_df,
        make_df(spark, [(n, 1) for n in range(20)], LABEL_SCHEMA),
        SOURCE_CO_TRAINING,
    )
    assert scores_df.filter("score > 0.9").count() == 20


def test_empty_input_returns_no_scores(spark):
    assert (
        score_quality(
            make_df(spark, [], SCHEMA),
            make_df(spark, [(1, 1)], LABEL_SCHEMA),
            SOURCE_CO_TRAINING,
        ).count()
        == 0
    )
