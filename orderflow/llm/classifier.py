"""A quality classifier: a support vector machine on Naive Bayes features.

Binary hashed n-gram features are scaled by their log-count ratios between the classes (Wang and
Manning, "Baselines and Bigrams", 2012), and a hinge-loss model is fitted to them by dual coordinate
descent (Hsieh et al., 2008). Spark counts the n-grams of all labelled documents. Only the solver,
which is sequential, runs on a bounded sample. Scoring is a single pass without a shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.llm.frames import (
    BroadcastValue,
    bounded_sample,
    broadcast_if_small,
    map_text_slices,
    store,
    make_struct_array,
    with_struct_fields,
)
from orderflow.llm.words import Words, distinct, hash_strings, mix64
from orderflow.session import release

FEATURE_BITS = 20
SAMPLE_DOCUMENTS = 12_000
SAMPLE_FEATURES = 10_000_000

_WORD_NGRAMS = (1, 2)
_SHAPE_NGRAMS = (1, 2, 4)
_REPEAT_WINDOW = 5

# Minimum document frequency. Rarer n-grams would only memorise the training labels.
_MIN_DOCUMENTS = 3
# Scales margins before the sigmoid, so a document on the margin scores 0.05 or 0.95.
_SIGMOID_SCALE = 3.0


def _hash_word_shapes(words: Words) -> np.ndarray:
    """Hash each word's shape: its case, character classes and two repetition flags.

    The flags mark whether the word is in a repeated phrase and whether it recurs two words later.
    """
    vocabulary = words.vocabulary
    flags = [
        pc.utf8_is_lower(vocabulary),
        pc.utf8_is_upper(vocabulary),
        pc.utf8_is_alpha(vocabulary),
        pc.utf8_is_alnum(pc.ascii_rtrim(vocabulary, ".,")),
        pc.ends_with(vocabulary, "."),
    ]
    shapes = sum(
        np.asarray(flag).astype(np.uint64) << bit for bit, flag in enumerate(flags, 2)
    )
    shapes = shapes[words.codes] + words.in_repeated_window(_REPEAT_WINDOW)
    starts = words.windows(3).starts
    shapes[starts[words.codes[starts] == words.codes[starts + 2]]] += np.uint64(2)
    return mix64(shapes + np.uint64(1))


def ngram_features(texts: pa.Array) -> pa.ListArray:
    """Return the hash buckets of each text's word n-grams, word-shape n-grams and length.

    Shape features generalise to low-quality text made of words not seen in training.
    """
    words = Words.of(texts)
    word_hashes = hash_strings(pc.utf8_lower(words.vocabulary))[words.codes]
    length_bins = (2 * np.log2(words.lengths + 1)).astype(np.uint64)
    features = [(np.arange(len(texts)), mix64(~length_bins))]
    for values, sizes in (
        (word_hashes, _WORD_NGRAMS),
        (_hash_word_shapes(words), _SHAPE_NGRAMS),
    ):
        features += [
            (ngrams.owners, ngrams.hashes(values))
            for ngrams in map(words.windows, sizes)
        ]
    text_indices, hashes = map(np.concatenate, zip(*features))
    buckets = (hashes >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
    entries = distinct(text_indices << FEATURE_BITS | buckets)
    offsets = np.searchsorted(entries, np.arange(len(texts) + 1) << FEATURE_BITS)
    return pa.ListArray.from_arrays(
        offsets, (entries & (1 << FEATURE_BITS) - 1).astype(np.int32)
    )


@dataclass(frozen=True)
class QualityModel:
    """A log-count ratio and a weight for each of the 2 ** `FEATURE_BITS` buckets, and a bias."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Score each text from 0 to 1 by applying a sigmoid to its margin."""
        features = ngram_features(texts)
        buckets = features.values.to_numpy()
        starts = features.offsets.to_numpy()[:-1]
        scaled = self.ratios[buckets].astype(float)
        norms = np.maximum(np.sqrt(np.add.reduceat(scaled**2, starts)), 1e-12)
        margins = (
            np.add.reduceat(scaled * self.weights[buckets], starts) / norms + self.bias
        )
        return 0.5 + 0.5 * np.tanh(_SIGMOID_SCALE * margins / 2)


def log_count_ratios(examples: DataFrame, smoothing: float = 1.0) -> np.ndarray:
    """Compute the log ratio of each bucket's relative frequency in good versus bad documents.

    Smoothing is split between the classes in proportion to their size, so that rare buckets are
    not biased towards either class.
    """
    counts = (
        examples.select("good", F.explode("features").alias("bucket"))
        .groupBy("bucket")
        .agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"))
        .filter(F.col("good") + F.col("bad") >= _MIN_DOCUMENTS)
        .toArrow()
    )
    good_counts = counts["good"].to_numpy()
    bad_counts = counts["bad"].to_numpy()
    ratios = np.zeros(1 << FEATURE_BITS, np.float32)
    if good_counts.any() and bad_counts.any():
        prior = 2 * smoothing / (good_counts.sum() + bad_counts.sum())
        odds = (good_counts / good_counts.sum() + prior) / (
            bad_counts / bad_counts.sum() + prior
        )
        ratios[counts["bucket"].to_numpy()] = np.log(odds)
    return ratios


def dual_coordinate_descent(
    features: list[np.ndarray],
    labels: np.ndarray,
    ratios: np.ndarray,
    cost: float = 1.0,
    tolerance: float = 0.05,
    max_epochs: int = 30,
) -> tuple[np.ndarray, float]:
    """Fit weights and a bias to minimise half their squared norm plus `cost` times the hinge loss.

    Example i takes its values from `ratios` at the buckets `features[i]`, L2-normalised, and has
    class `labels[i]`, 1 or -1. Each step solves for one dual variable and updates the weights.
    """
    weights = np.zeros(len(ratios))
    bias = 0.0
    duals = np.zeros(len(features))
    norms = [float(np.linalg.norm(ratios[buckets])) for buckets in features]
    rng = np.random.default_rng(0)
    for _ in range(max_epochs):
        max_violation = 0.0
        for i in rng.permutation(len(features)).tolist():
            values = ratios[features[i]] / (norms[i] or 1)
            curvature = 2 if norms[i] else 1
            gradient = labels[i] * (weights[features[i]] @ values + bias) - 1
            if step := min(max(duals[i] - gradient / curvature, 0), cost) - duals[i]:
                duals[i] += step
                weights[features[i]] += step * labels[i] * values
                bias += step * labels[i]
                max_violation = max(max_violation, abs(step) * curvature)
        if max_violation < tolerance:
            break
    return weights, float(bias)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_documents: int = SAMPLE_DOCUMENTS,
    sample_features: int = SAMPLE_FEATURES,
    cost: float = 1.0,
) -> QualityModel:
    """Train a quality model on the `docs` that have a `quality` of 0 or 1 in `labels`.

    The ratios use all labelled documents. The weights are fitted on a uniform sample of at most
    `sample_documents`, reduced if it is expected to contain more than `sample_features` features.
    Null labels and null ids are ignored, an id with conflicting labels counts as 0, and duplicate
    documents each count. Trained on one class, the model always predicts that class; with no
    training data, it scores every text 0.5.
    """
    labels_by_doc = labels.filter(F.col("quality").isin(0, 1)).groupBy("doc_id")
    labelled = docs.select("doc_id", "text").join(
        broadcast_if_small(labels_by_doc.agg((F.min("quality") == 1).alias("good"))),
        "doc_id",
    )
    features = map_text_slices(ngram_features, "array<int>").alias("features")
    examples = store(labelled.select("doc_id", "good", features))
    ratios = log_count_ratios(examples)

    mean_features = examples.agg(F.avg(F.size("features"))).first()[0] or 1
    sample_size = min(sample_documents, int(sample_features / mean_features))
    sample = (
        bounded_sample(examples, sample_size)
        .withColumn("order", F.xxhash64("*"))
        .toArrow()
    )
    release(examples)
    order = np.argsort(sample["order"].to_numpy())
    rows = [buckets.values.to_numpy() for buckets in sample["features"]]
    targets = np.where(sample["good"].to_numpy(), 1.0, -1.0)
    weights, bias = dual_coordinate_descent(
        [rows[i] for i in order], targets[order], ratios, cost
    )
    return QualityModel(ratios, weights.astype(np.float32), bias)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add `score` (0 to 1, higher is better) and `predicted` (1 if `score` >= 0.5, else 0).

    The score depends only on the full text; null is scored as empty. Rows are scored
    independently. Existing `score` and `predicted` columns are replaced; others pass through.
    """
    broadcast_model = BroadcastValue(docs, model)

    def predict(texts: pa.Array) -> pa.Array:
        scores = broadcast_model.value.scores(texts)
        return make_struct_array(
            score=scores, predicted=(scores >= 0.5).astype(np.int32)
        )

    return with_struct_fields(
        docs, map_text_slices(predict, "score double, predicted int")
    )
