"""Test the quality classifier's components against their definitions, and its held-out accuracy."""

import numpy as np
import pytest

from orderflow.llm.classifier import (
    dual_coordinate_descent,
    fit_quality_model,
    log_count_ratios,
    score_quality,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    make_prose,
    words,
)

# Generators for synthetic, deliberately low-quality texts.
JUNK_GENERATORS = [
    lambda seed: " ".join(f"{word.upper()}!!" for word in words(seed, 70)),
    lambda seed: " | ".join(words(seed, 70)),
    lambda seed: " ".join(word for word in words(seed, 6) for _ in range(15)),
]
TEXTS = [
    make_prose(n, 40 + n % 90) if n % 4 else JUNK_GENERATORS[n % 3](n)
    for n in range(400)
]
QUALITY_LABELS = [int(n % 4 > 0) for n in range(400)]


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def model(spark):
    label_rows = [
        *enumerate(QUALITY_LABELS[:200]),
        (1, 1),
        (300, None),
        (None, 0),
        (9999, 0),
    ]
    return fit_quality_model(
        make_documents_df(spark, TEXTS), labels(spark, label_rows), sample_documents=150
    )


def test_classifies_held_out_documents_accurately(spark, model):
    predicted = collect_by_id(
        score_quality(make_documents_df(spark, TEXTS[200:]), model), "predicted"
    )
    assert np.mean(np.equal(predicted, QUALITY_LABELS[200:])) >= 0.98


def test_score_depends_only_on_text(spark, model):
    scores = collect_by_id(
        score_quality(
            make_documents_df(spark, [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS[::-1]]), model
        ),
        "score",
    )
    assert scores == scores[::-1]
    assert scores[0] == scores[1]
    assert all(0 <= score <= 1 for score in scores)


def test_model_is_independent_of_partitioning(spark, model):
    docs = make_documents_df(spark, TEXTS).repartition(7)
    labels_df = labels(spark, [*enumerate(QUALITY_LABELS[:200])])
    assert (
        fit_quality_model(docs, labels_df, sample_documents=150).weights
        == model.weights
    ).all()


@pytest.mark.parametrize(
    ("known", "side"), [([], 0), ([(0, 1), (1, 1)], 1), ([(0, 0), (0, 1)], -1)]
)
def test_prediction_is_constant_with_fewer_than_two_classes(spark, known, side):
    docs = make_documents_df(spark, TEXTS[:3])
    scores = collect_by_id(
        score_quality(docs, fit_quality_model(docs, labels(spark, known))), "score"
    )
    assert [np.sign(score - 0.5) for score in scores] == [side] * 3


def test_log_count_ratios_compare_bucket_frequencies_between_classes(spark):
    rows = [(True, [1, 2])] * 6 + [(False, [2, 3])] * 3 + [(True, [4, 5])]
    ratios = log_count_ratios(
        spark.createDataFrame(rows, "good boolean, features array<int>")
    )
    positive_freq = np.array([6, 6, 0]) / 12
    negative_freq = np.array([0, 3, 3]) / 6
    prior = 2 / 18
    assert ratios[1:4] == pytest.approx(
        np.log((positive_freq + prior) / (negative_freq + prior))
    )
    assert not ratios[4:].any()


def test_dual_coordinate_descent_minimizes_hinge_objective():
    rng = np.random.default_rng(0)
    ratios = rng.normal(size=8)
    feature_mask = rng.random((60, 8)) < 0.6
    scaled = (
        feature_mask
        * ratios
        / np.linalg.norm(feature_mask * ratios, axis=1, keepdims=True)
    )
    signs = np.sign(scaled[:, :4].sum(axis=1) - 0.4 + rng.normal(scale=0.3, size=60))

    def objective(params):
        margins = signs * (scaled @ params[:-1] + params[-1])
        return params @ params / 2 + np.maximum(1 - margins, 0).sum()

    rows = [*map(np.flatnonzero, feature_mask)]
    solution = np.append(
        *dual_coordinate_descent(rows, signs, ratios, 1.0, 1e-7, 20_000)
    )
    perturbed = solution + rng.normal(scale=0.02, size=(2000, 9))
    assert objective(solution) <= min(map(objective, perturbed)) + 1e-6
