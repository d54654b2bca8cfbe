"""Fit a text classifier on a bounded sample of labelled documents."""

import pickle
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    octet_length,
    xxhash64,
)

from ordermart.llm.arrays import to_byte_strings, hash_ngrams, sigmoid, hash_words
from ordermart.llm.tasks import Batches, release_worker_memory, map_batches

Model = TypeVar("Model")
FitFunction = Callable[[pa.Array, np.ndarray], Model]

_NUM_FOLDS = 5
_L2_PENALTY = 0.1
_SHINGLE_WORDS, _SKETCH = 5, 16


@dataclass(frozen=True)
class SampleLimits:
    """Size limits for the training sample. Whole documents are sampled in order of their hashed ids."""

    max_rows: int = 8_000
    max_bytes: int = 32 << 20


def held_out() -> Column:
    """Return a predicate for the 20% of documents held out for evaluation. It is false for null ids."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % _NUM_FOLDS).eqNullSafe(
        0
    )


def fit_on_sample(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    fit: FitFunction,
    limits: SampleLimits,
) -> Model:
    """Run ``fit`` on the sampled texts and binary labels in a single task and return the fitted model.

    Null labels and labels with no matching document are ignored. Duplicate ids resolve to the maximum label and the
    minimum text. Null text is treated as empty. The sample does not depend on partitioning.
    """
    doc_labels = labels.select(
        "doc_id", col(label_col).cast("int").alias("label")
    ).dropna()
    doc_labels = doc_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    candidates = doc_labels.join(docs.select("doc_id").distinct(), "doc_id").withColumn(
        "lot", xxhash64("doc_id")
    )
    sampled = candidates.orderBy("lot", "doc_id").limit(limits.max_rows)
    texts = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled), "doc_id")
        .groupBy("lot", "doc_id", "label")
    )
    texts = texts.agg(coalesce(make_valid_utf8(F.min("text")), lit("")).alias("text"))
    within_limit = texts.filter(octet_length("text") <= limits.max_bytes)
    examples = (
        within_limit.repartition(1)
        .sortWithinPartitions("lot", "doc_id")
        .select("text", "label")
    )
    models = map_batches(
        examples,
        partial(_fit_partition, fit=fit, max_bytes=limits.max_bytes),
        "model binary",
    ).collect()
    return (
        pickle.loads(models[0].model)
        if models
        else fit(pa.array([], pa.string()), np.empty(0, bool))
    )


def deduplicate_examples(
    texts: pa.Array, labels: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Drop examples that are near-duplicates of an earlier example with the same label.

    This prevents overfitting to heavily duplicated texts and leakage across folds.
    A text is a near-duplicate if at least half of the shingle hashes in its bottom-k sketch have already been seen.
    """
    seen_hashes, keep_indices = set(), []
    for i, (text, label) in enumerate(zip(to_byte_strings(texts), labels.tolist())):
        hashes = hash_words(text)
        sketch = np.unique(
            hash_ngrams(hashes, min(len(hashes), _SHINGLE_WORDS), seed=label << 32)
        )[:_SKETCH].tolist()
        if 2 * len(seen_hashes.intersection(sketch)) < len(sketch):
            keep_indices.append(i)
            seen_hashes.update(sketch)
    return texts.take(np.array(keep_indices, np.int64)), labels[keep_indices]


def fit_logistic(features: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, float]:
    """Fit a small logistic regression by Newton's method and return its coefficients and intercept.

    ``features`` has one row per feature. Targets are smoothed as in Platt (1999).
    """
    targets = np.where(labels, 1 - 1 / (labels.sum() + 2), 1 / ((~labels).sum() + 2))
    features = np.vstack([features, np.ones(len(labels))])
    weights = np.zeros(len(features))
    for _ in range(30):
        scores = sigmoid(weights @ features)
        hessian = features * scores * (1 - scores) @ features.T + _L2_PENALTY * np.eye(
            len(features)
        )
        weights -= np.linalg.solve(
            hessian, features @ (scores - targets) + _L2_PENALTY * weights
        )
    return weights[:-1], float(weights[-1])


def _fit_partition(batches: Batches, fit: FitFunction, max_bytes: int) -> Batches:
    release_worker_memory()
    sample = []
    for batch in batches:
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64
        )
        if num_rows := int(np.searchsorted(cumulative_bytes, max_bytes, "right")):
            sample.append(batch[:num_rows])
        max_bytes -= cumulative_bytes[-1]
    if sample:
        sample = pa.concat_batches(sample)
        yield pa.record_batch(
            {
                "model": [
                    pickle.dumps(fit(sample["text"], sample["label"].to_numpy() > 0))
                ]
            }
        )
