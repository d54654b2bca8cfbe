"""Toxicity scoring using a bidirectional GRU with attention over sliding windows of a text.

Each word's input vector combines word-level and character-level features: a learned embedding of the hashed word,
the mean learned embedding of its character trigrams, and the *evidence* weights of the word and of its
highest-weighted character n-gram. Evidence is the smoothed log-odds of toxicity in the training sample. It lets the
model learn from a few hundred labels where embeddings alone would need many thousands.

A text's score combines its three highest-scoring windows, so a toxic passage is not diluted by a long document and
several borderline passages add up. Labels are document-level only, so training uses the window of each text that
currently scores highest.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from ordermart.llm import recurrent
from ordermart.llm.arrays import (
    LETTER_OR_DIGIT,
    TokenizedTexts,
    sizes_to_offsets,
    buckets,
    extend_hashes,
    flatten,
    parent_indices,
    concat_ranges,
    find_run_starts,
    sigmoid,
    split_words,
    hash_strings,
)
from ordermart.llm.tasks import make_scoring_udf
from ordermart.llm.training import (
    SampleLimits,
    deduplicate_examples,
    fit_logistic,
    fit_on_sample,
)

_WINDOW, _STRIDE = 32, 24
_TOP_K_WINDOWS = 3
_HIDDEN, _EMBEDDING = 16, 8
# Scale down the embeddings and add noise to all training inputs to avoid overfitting to mislabelled examples.
_EMBEDDING_SCALE, _INPUT_NOISE = 0.02, 0.15
_EMBEDDING_BITS, _EVIDENCE_BITS = 13, 20
# One hash table for words and two for n-grams. An n-gram takes the minimum of its two entries, so hash collisions
# rarely inflate its weight.
_EVIDENCE_SHAPE = (3, 1 << _EVIDENCE_BITS)
_CHAR_NGRAM_SIZES = range(3, 9)
_PRIOR_WEIGHT = 10
_NUM_FOLDS = 10
_PASSES = 2
_STEPS_PER_PASS = 100
_TRAINING_BATCH = 64
_LEARNING_RATE = 0.01
_SCORING_BATCH_SIZE = 256


class _Spellings(NamedTuple):
    """The hash of each vocabulary word and its bytes, padded with a space on both sides."""

    hashes: np.ndarray
    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, vocabulary: pa.Array) -> "_Spellings":
        return cls(
            hash_strings(vocabulary),
            *flatten(pc.binary_join_element_wise(b" ", vocabulary, b" ", b""))
        )

    def grams(self) -> Iterator[np.ndarray]:
        """For each n-gram size, yield the n-gram hash at every byte offset, or 0 where it crosses a word boundary."""
        remaining_bytes = np.repeat(self.bounds[1:], np.diff(self.bounds)) - np.arange(
            len(self.data)
        )
        padded = np.pad(self.data, (0, _CHAR_NGRAM_SIZES[-1]))
        hashes = np.ones(len(self.data), np.uint64)
        for size in range(1, _CHAR_NGRAM_SIZES[-1] + 1):
            hashes = extend_hashes(hashes, padded[size - 1 : size - 1 + len(hashes)])
            if size in _CHAR_NGRAM_SIZES:
                yield hashes * (remaining_bytes >= size)


class _Lexicon(NamedTuple):
    """Input features for each vocabulary word: evidence weights and embedding table indices."""

    evidence: np.ndarray
    word_rows: np.ndarray
    trigram_rows: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, vocabulary: pa.Array, evidence: np.ndarray) -> "_Lexicon":
        spellings = _Spellings.of(vocabulary)
        ngram_max = np.zeros(len(spellings.data), evidence.dtype)
        for hashes in spellings.grams():
            buckets_1, buckets_2 = _get_evidence_buckets(hashes)
            ngram_max = np.maximum(
                ngram_max,
                np.minimum(evidence[1].take(buckets_1), evidence[2].take(buckets_2)),
            )
        word_evidence = evidence[0, buckets(spellings.hashes, _EVIDENCE_BITS)]
        return cls(
            np.stack(
                [word_evidence, np.maximum.reduceat(ngram_max, spellings.bounds[:-1])],
                axis=1,
            )
            / np.float32(16),
            buckets(spellings.hashes, _EMBEDDING_BITS).astype(np.int16),
            buckets(next(spellings.grams()), _EMBEDDING_BITS).astype(np.int16),
            spellings.bounds,
        )

    def take(self, indices: np.ndarray) -> "_Lexicon":
        sizes = self.bounds[indices + 1] - self.bounds[indices]
        trigram_rows = self.trigram_rows[concat_ranges(self.bounds[indices], sizes)]
        return _Lexicon(
            self.evidence[indices],
            self.word_rows[indices],
            trigram_rows,
            sizes_to_offsets(sizes),
        )

    def vectors(self, weights: recurrent.Weights) -> np.ndarray:
        sums = np.add.reduceat(
            weights["trigrams"].take(self.trigram_rows, axis=0), self.bounds[:-1]
        )
        embeddings = np.hstack(
            [weights["words"][self.word_rows], sums / np.diff(self.bounds)[:, None]],
            dtype="f4",
        )
        return np.hstack([_EMBEDDING_SCALE * embeddings, self.evidence])

    def gradients(
        self, weights: recurrent.Weights, d_vectors: np.ndarray
    ) -> recurrent.Weights:
        d_words, d_means, _ = np.hsplit(
            _EMBEDDING_SCALE * d_vectors, [_EMBEDDING, 2 * _EMBEDDING]
        )
        sizes = np.diff(self.bounds)
        grads = {name: np.zeros_like(weights[name]) for name in ("words", "trigrams")}
        np.add.at(grads["words"], self.word_rows, d_words)
        np.add.at(
            grads["trigrams"],
            self.trigram_rows,
            np.repeat((d_means / sizes[:, None]).astype("f4"), sizes, 0),
        )
        return grads


class _Windows(NamedTuple):
    """Sliding windows for a batch of texts as rows of word indices, with each text's window offsets in ``bounds``."""

    words: np.ndarray
    bounds: np.ndarray
    lexicon: _Lexicon

    @classmethod
    def of(cls, words: TokenizedTexts, evidence: np.ndarray) -> "_Windows":
        """Build windows, aligning the last to the end of its text and padding short texts with the empty word."""
        sizes = np.diff(words.bounds)
        last_starts = np.maximum(sizes - _WINDOW, 0)
        offsets = sizes_to_offsets(-(-last_starts // _STRIDE) + 1)
        text_indices = parent_indices(offsets)
        starts = np.minimum(
            (np.arange(len(text_indices)) - offsets[text_indices]) * _STRIDE,
            last_starts[text_indices],
        )
        positions = (words.bounds[text_indices] + starts)[:, None] + np.arange(_WINDOW)
        positions[positions >= words.bounds[text_indices + 1][:, None]] = len(
            words.indexes
        )
        word_indices = np.append(words.indexes, np.int32(len(words.vocabulary)))
        vocabulary = pa.concat_arrays([words.vocabulary, pa.array([b""])])
        return cls(word_indices[positions], offsets, _Lexicon.of(vocabulary, evidence))

    def logits(
        self,
        weights: recurrent.Weights,
        window_indices: np.ndarray | slice = slice(None),
    ) -> np.ndarray:
        vectors = self.lexicon.vectors(weights)
        words = self.words[window_indices]
        batches = np.split(
            words, range(_SCORING_BATCH_SIZE, len(words), _SCORING_BATCH_SIZE)
        )
        return np.concatenate(
            [
                recurrent.forward(weights, vectors.take(batch.T, axis=0).mT).logits
                for batch in batches
            ]
        )

    def worst(self, scores: np.ndarray) -> np.ndarray:
        """Return each text's top-k window indices, one row per rank. Texts with fewer windows repeat their lowest."""
        order = np.lexsort((-scores, parent_indices(self.bounds)))
        return order[
            np.minimum(
                self.bounds[:-1] + np.arange(_TOP_K_WINDOWS)[:, None],
                self.bounds[1:] - 1,
            )
        ]


@dataclass(frozen=True)
class ToxicityModel:
    """Network weights, evidence tables (in units of 1/16) and top-k window coefficients; 4 MB in total."""

    weights: recurrent.Weights
    evidence: np.ndarray
    slopes: np.ndarray
    intercept: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic, or 0 for a text with no words."""
        words = _tokenize(texts)
        windows = _Windows.of(words, self.evidence)
        logits = windows.logits(self.weights)
        scores = sigmoid(
            self.slopes @ _pool_window_logits(logits[windows.worst(logits)])
            + self.intercept
        )
        return np.where(np.diff(words.bounds) > 0, scores, 0)


def train_toxicity(
    docs: DataFrame, labels: DataFrame, sample: SampleLimits = SampleLimits()
) -> ToxicityModel:
    """Train a model on a bounded sample to predict ``labels.toxic`` from text alone.

    See ``fit_on_sample`` for null and duplicate handling. With no labels, the model classifies nothing as toxic.
    """
    return fit_on_sample(docs, labels, "toxic", fit_toxicity, sample)


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and a ``score`` from 0 to 1 for every row, including duplicates and rows with a null id.

    Texts are never truncated. A null text or one with no words scores 0. Other columns are ignored.
    """
    return docs.select(
        "doc_id",
        make_scoring_udf(docs.sparkSession, model.score)("text").alias("score"),
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows that score below ``threshold``, preserving all columns. Does not shuffle."""
    return docs.filter(
        make_scoring_udf(docs.sparkSession, model.score)("text") < lit(threshold)
    )


def fit_toxicity(texts: pa.Array, toxic: np.ndarray) -> ToxicityModel:
    """Train a toxicity model on in-memory texts.

    Training uses out-of-fold evidence weights so that the network learns how predictive they are on unseen texts.
    """
    texts, toxic = deduplicate_examples(texts, toxic)
    rng = np.random.default_rng(0)
    weights = recurrent.init_weights(rng, 2 * _EMBEDDING + 2, _HIDDEN)
    weights |= {
        name: np.zeros((1 << _EMBEDDING_BITS, _EMBEDDING), np.float32)
        for name in ("words", "trigrams")
    }
    prior = np.log((toxic.sum() + 0.5) / ((~toxic).sum() + 1))
    if toxic.all() or not toxic.any():
        return ToxicityModel(
            weights,
            np.zeros(_EVIDENCE_SHAPE, np.uint8),
            np.zeros(_TOP_K_WINDOWS),
            prior,
        )
    weights["output_bias"] += prior
    folds = [
        rows for rows in np.array_split(np.arange(len(toxic)), _NUM_FOLDS) if len(rows)
    ]
    folds = [(_tokenize(texts.take(rows)), toxic[rows]) for rows in folds]
    counts = sum(_count_features(*fold) for fold in folds)
    windows = [
        _Windows.of(
            words, _compute_evidence_weights(counts - _count_features(words, labels))
        )
        for words, labels in folds
    ]
    optimizer = recurrent.Adam(weights)
    for epoch in range(_PASSES):
        top_k = [
            fold.worst(
                fold.logits(weights)
                if epoch
                else fold.lexicon.evidence.max(axis=1)[fold.words].max(axis=1)
            )
            for fold in windows
        ]
        examples = _concat_lexicons(
            [
                fold.lexicon.take(fold.words[rows[0]].ravel())
                for fold, rows in zip(windows, top_k)
            ]
        )
        _train_step(
            weights, optimizer, examples, toxic, rng, _LEARNING_RATE / (1 + epoch)
        )
    logits = np.hstack(
        [
            fold.logits(weights, rows.ravel()).reshape(rows.shape)
            for fold, rows in zip(windows, top_k)
        ]
    )
    return ToxicityModel(
        weights,
        _compute_evidence_weights(counts),
        *fit_logistic(_pool_window_logits(logits), toxic)
    )


def _pool_window_logits(logits: np.ndarray) -> np.ndarray:
    """Keep the top window's logit and apply softplus to the rest, so that non-toxic ones contribute almost nothing."""
    return np.vstack([logits[0], np.logaddexp(0, logits[1:])])


def _get_evidence_buckets(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return buckets(hashes, _EVIDENCE_BITS), buckets(
        hashes << np.uint64(_EVIDENCE_BITS), _EVIDENCE_BITS
    )


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    return split_words(pc.utf8_lower(texts), LETTER_OR_DIGIT)


def _count_features(words: TokenizedTexts, toxic: np.ndarray) -> np.ndarray:
    """Count word and character n-gram occurrences per class, counting each word once per text."""
    size = len(words.vocabulary)
    text_word_keys = np.sort(parent_indices(words.bounds) * size + words.indexes)
    text_idx, word_idx = np.divmod(
        text_word_keys[find_run_starts(text_word_keys)], max(size, 1)
    )
    word_counts = (
        np.bincount(toxic[text_idx] * size + word_idx, minlength=2 * size)
        .reshape(2, size)
        .astype(np.float32)
    )
    spellings = _Spellings.of(words.vocabulary)
    counts = np.zeros((2, *_EVIDENCE_SHAPE), np.float32)

    def add_counts(table: int, bucket_ids: np.ndarray, increments: np.ndarray) -> None:
        for label in (0, 1):
            np.add.at(counts[label, table], bucket_ids, increments[label])

    add_counts(0, buckets(spellings.hashes, _EVIDENCE_BITS), word_counts)
    ngram_counts = np.repeat(word_counts, np.diff(spellings.bounds), axis=1)
    for hashes in spellings.grams():
        for table, bucket_ids in enumerate(_get_evidence_buckets(hashes), 1):
            add_counts(table, bucket_ids, ngram_counts)
    return counts


def _compute_evidence_weights(counts: np.ndarray) -> np.ndarray:
    """Compute each feature's increase in toxicity log-odds, in units of 1/16, shrinking rare features towards 0."""
    evidence = np.empty(_EVIDENCE_SHAPE, np.uint8)
    for table, class_counts in enumerate(counts.swapaxes(0, 1)):
        totals = class_counts.sum(axis=1, keepdims=True) + 1
        non_toxic, toxic = class_counts * (totals.sum() / totals) + _PRIOR_WEIGHT
        evidence[table] = np.clip(16 * np.log(toxic / non_toxic), 0, 255)
    return evidence


def _concat_lexicons(lexicons: list[_Lexicon]) -> _Lexicon:
    *columns, offsets = zip(*lexicons)
    return _Lexicon(
        *map(np.concatenate, columns),
        sizes_to_offsets(np.concatenate([np.diff(x) for x in offsets]))
    )


def _train_step(
    weights: recurrent.Weights,
    optimizer: recurrent.Adam,
    windows: _Lexicon,
    toxic: np.ndarray,
    rng: np.random.Generator,
    learning_rate: float,
) -> None:
    """Run one pass of mini-batch updates on the cross-entropy loss, using one window per text."""
    for rows in rng.integers(len(toxic), size=(_STEPS_PER_PASS, _TRAINING_BATCH)):
        batch = windows.take((rows * _WINDOW + np.arange(_WINDOW)[:, None]).ravel())
        inputs = batch.vectors(weights).reshape(_WINDOW, len(rows), -1).mT
        noise = _INPUT_NOISE * rng.standard_normal(inputs.shape, np.float32)
        outputs = recurrent.forward(weights, inputs + noise, keep_steps=True)
        grads, d_inputs = recurrent.backward(
            weights, outputs, (sigmoid(outputs.logits) - toxic[rows]) / len(rows)
        )
        optimizer.step(
            grads | batch.gradients(weights, d_inputs.mT.reshape(-1, inputs.shape[1])),
            learning_rate,
        )
