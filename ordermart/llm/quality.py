"""Text quality scoring with a support vector machine on naive Bayes features (NBSVM; Wang and Manning, 2012).

Features are binary indicators of hashed n-grams over words and *word shapes*. A shape encodes a word's character
classes and whether it repeats the previous word. Each indicator is scaled by its log-count ratio between the
classes, and the vector is L2-normalized so that long and short texts are comparable.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ordermart.llm.arrays import (
    NOT_SPACE,
    sizes_to_offsets,
    buckets,
    to_byte_strings,
    flatten,
    hash_ngrams,
    parent_indices,
    concat_ranges,
    find_run_starts,
    sigmoid,
    split_words,
    hash_strings,
    unflatten,
)
from ordermart.llm.tasks import slice_by_bytes, make_scoring_udf
from ordermart.llm.training import (
    SampleLimits,
    deduplicate_examples,
    fit_logistic,
    fit_on_sample,
)

_FEATURE_HASH_BITS = 20
_WORD_GRAMS, _SHAPE_GRAMS = (1, 2), (1, 2, 4)
_MIN_DOC_FREQ = 3
_SMOOTHING = 1.0
_PENALTY = 4.0
_MAX_EPOCHS, _TOLERANCE = 30, 0.1
_NUM_FOLDS = 3
# Map uppercase letters to "A", digits to "0", and lowercase letters and non-ASCII bytes to "a". Keep punctuation.
_CHAR_CLASSES = np.arange(256, dtype=np.uint8)
_CHAR_CLASSES[ord("A") : ord("Z") + 1], _CHAR_CLASSES[ord("0") : ord("9") + 1] = ord(
    "A"
), ord("0")
_CHAR_CLASSES[ord("a") : ord("z") + 1] = _CHAR_CLASSES[128:] = ord("a")


class Indicators(NamedTuple):
    """Binary feature matrix in CSR layout: each text's distinct ``features``, with row offsets in ``bounds``."""

    features: np.ndarray
    bounds: np.ndarray

    def take(self, rows: np.ndarray) -> "Indicators":
        """Select rows by index."""
        sizes = np.diff(self.bounds)[rows]
        return Indicators(
            self.features[concat_ranges(self.bounds[rows], sizes)],
            sizes_to_offsets(sizes),
        )

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-feature ``values`` over the features of each text."""
        return np.bincount(
            parent_indices(self.bounds), values[self.features], len(self.bounds) - 1
        )


class LinearSVM(NamedTuple):
    """Linear SVM over indicator features scaled by the log-count ``ratios``."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def margins(self, texts: Indicators) -> np.ndarray:
        """Evaluate the decision function for each text. Positive values predict label 1."""
        return (
            texts.sums(self.weights * self.ratios)
            / _compute_l2_norms(texts, self.ratios)
            + self.bias
        )


@dataclass(frozen=True)
class QualityModel:
    """Linear SVM with logistic calibration of its margins (Platt scaling). The model size is fixed at 8 MB."""

    separator: LinearSVM
    slope: float
    intercept: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is high quality, or 0 for a text with no words."""
        indicators = extract_ngram_features(texts)
        scores = sigmoid(
            self.slope * self.separator.margins(indicators) + self.intercept
        )
        return np.where(np.diff(indicators.bounds) > 0, scores, 0)


def train_quality(
    docs: DataFrame, labels: DataFrame, sample: SampleLimits = SampleLimits()
) -> QualityModel:
    """Train on a bounded sample to predict ``labels.quality`` from text alone (see ``fit_on_sample`` for edge cases).

    If there are no labels, every text that contains words scores 0.5.
    """
    return fit_on_sample(docs, labels, "quality", fit_quality, sample)


def quality_scores(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and a ``score`` in [0, 1] for every row, including rows with duplicate or null ids.

    Texts are never truncated. Null texts and texts with no words score 0. Other columns are ignored.
    """
    return docs.select(
        "doc_id",
        make_scoring_udf(docs.sparkSession, model.score)("text").alias("score"),
    )


def extract_ngram_features(texts: pa.Array) -> Indicators:
    """Extract the distinct hashed word and word shape n-grams of each text."""
    words = split_words(texts, NOT_SPACE)
    word_hashes = hash_strings(words.vocabulary)[words.indexes]
    shape_hashes = hash_strings(_get_word_shapes(words.vocabulary))[words.indexes]
    rows = parent_indices(words.bounds)
    shape_hashes[1:] += (np.diff(words.indexes) == 0) & (np.diff(rows) == 0)
    keys = []
    for namespace, (hashes, ngram_sizes) in enumerate(
        ((word_hashes, _WORD_GRAMS), (shape_hashes, _SHAPE_GRAMS))
    ):
        for ngram_size in ngram_sizes:
            features = buckets(
                hash_ngrams(hashes, ngram_size, seed=namespace << 32),
                _FEATURE_HASH_BITS,
            )
            start_rows = rows[: len(features)]
            keys.append(
                (start_rows << _FEATURE_HASH_BITS | features)[
                    start_rows == rows[ngram_size - 1 :]
                ]
            )
    keys = np.sort(np.concatenate(keys))
    keys = keys[find_run_starts(keys)]
    offsets = np.searchsorted(keys, np.arange(len(texts) + 1) << _FEATURE_HASH_BITS)
    return Indicators((keys & (1 << _FEATURE_HASH_BITS) - 1).astype(np.int32), offsets)


def fit_quality(texts: pa.Array, good: np.ndarray) -> QualityModel:
    """Train on in-memory texts, fitting the logistic calibration on out-of-fold margins."""
    texts, good = deduplicate_examples(texts, good)
    batches = [
        extract_ngram_features(texts[rows]) for rows in slice_by_bytes(texts, 1 << 20)
    ] or [extract_ngram_features(texts)]
    sizes = np.concatenate([np.diff(batch.bounds) for batch in batches])
    indicators = Indicators(
        np.concatenate([batch.features for batch in batches]), sizes_to_offsets(sizes)
    )
    margins = np.zeros(len(good))
    folds = np.arange(len(good)) % _NUM_FOLDS
    for fold in range(_NUM_FOLDS):
        train_idx = np.flatnonzero(folds != fold)
        val_idx = np.flatnonzero(folds == fold)
        margins[val_idx] = fit_svm(indicators.take(train_idx), good[train_idx]).margins(
            indicators.take(val_idx)
        )
    (slope,), intercept = fit_logistic(margins, good)
    return QualityModel(fit_svm(indicators, good), slope, intercept)


def fit_svm(texts: Indicators, good: np.ndarray) -> LinearSVM:
    """Minimize the regularized hinge loss by dual coordinate descent (Hsieh et al., 2008).

    The bias is learned as the weight of an extra constant feature equal to 1.
    """
    ratios = _compute_log_count_ratios(texts, good)
    features = np.split(texts.features, texts.bounds[1:-1])[: len(good)]
    features = [indices[ratios[indices] != 0].astype(np.intp) for indices in features]
    vectors = [
        ratios[indices] / norm
        for indices, norm in zip(features, _compute_l2_norms(texts, ratios))
    ]
    hessian_diag = [float(vector @ vector) + 1 for vector in vectors]
    signs = np.where(good, 1.0, -1.0).tolist()
    duals = [0.0] * len(good)
    weights = np.zeros(len(ratios))
    bias = 0.0
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_violation = 0.0
        for row in rng.permutation(len(good)).tolist():
            gradient = (
                signs[row] * (float(weights[features[row]] @ vectors[row]) + bias) - 1
            )
            delta = (
                min(max(duals[row] - gradient / hessian_diag[row], 0), _PENALTY)
                - duals[row]
            )
            if delta:
                duals[row] += delta
                weights[features[row]] += delta * signs[row] * vectors[row]
                bias += delta * signs[row]
                max_violation = max(max_violation, abs(gradient))
        if max_violation < _TOLERANCE:
            break
    return LinearSVM(ratios, weights.astype(np.float32), bias)


def _get_word_shapes(vocabulary: pa.Array) -> pa.Array:
    """Map each word to its character classes, collapsing consecutive repeats: ``Paris,`` becomes ``Aa,``."""
    data, offsets = flatten(vocabulary)
    char_classes = _CHAR_CLASSES[data]
    keep_mask = np.zeros(len(data), bool)
    keep_mask[find_run_starts(char_classes)] = keep_mask[offsets[:-1]] = True
    return unflatten(char_classes[keep_mask], sizes_to_offsets(keep_mask)[offsets])


def _compute_l2_norms(texts: Indicators, ratios: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(texts.sums(ratios**2), 1e-12))


def _compute_log_count_ratios(texts: Indicators, good: np.ndarray) -> np.ndarray:
    """Return each feature's log ratio of positive to negative class frequency, or 0 if below ``_MIN_DOC_FREQ``.

    Smoothing is proportional to class size so that rare features are not biased toward either class.
    """
    is_positive = np.repeat(good, np.diff(texts.bounds))
    counts = np.stack(
        [
            np.bincount(texts.features[mask], minlength=1 << _FEATURE_HASH_BITS)
            for mask in (is_positive, ~is_positive)
        ]
    )
    totals = counts.sum(axis=1, keepdims=True) + 1
    pos_freq, neg_freq = counts / totals + _SMOOTHING / totals.min()
    return np.where(
        counts.sum(axis=0) >= _MIN_DOC_FREQ, np.log(pos_freq / neg_freq), 0
    ).astype(np.float32)
