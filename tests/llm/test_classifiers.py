"""Tests for the quality and toxicity classifiers: optimiser correctness and accuracy on held-out labels."""

import numpy as np
import pyarrow as pa
import pytest

from ordermart.llm import recurrent
from ordermart.llm.quality import (
    fit_svm,
    extract_ngram_features,
    quality_scores,
    train_quality,
)
from ordermart.llm.queries import (
    quality_predictions,
    read_table,
    toxicity_predictions,
    read_training_labels,
)
from ordermart.llm.toxicity import drop_toxic, toxicity_scores, train_toxicity
from ordermart.llm.training import SampleLimits, fit_on_sample
from tests.llm.corpus import EDGE_CASE_ROWS, documents, with_conflicting_columns

CLASSIFIERS = [(train_toxicity, toxicity_scores), (train_quality, quality_scores)]


def labels(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, quality int, toxic int")
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: w + rng.normal(0, 0.1, w.shape)
        for name, w in recurrent.init_weights(rng, 3, 4).items()
    }
    inputs = rng.normal(size=(5, 3, 2))
    d_logits = np.array([1.0, -2.0])
    gradients, d_inputs = recurrent.backward(
        weights, recurrent.forward(weights, inputs, keep_steps=True), d_logits
    )
    for values, gradient in [
        (inputs, d_inputs),
        *((weights[name], gradients[name]) for name in weights),
    ]:
        perturbation = 1e-7 * rng.normal(size=values.shape)
        baseline = recurrent.forward(weights, inputs).logits @ d_logits
        values += perturbation
        delta = recurrent.forward(weights, inputs).logits @ d_logits - baseline
        assert delta == pytest.approx((gradient * perturbation).sum(), rel=1e-3)


def test_svm_reaches_unit_margin_on_separable_texts():
    features = extract_ngram_features(
        pa.array(["plain words in a row"] * 6 + ["### 123 ||| $$$"] * 4)
    )
    is_positive = np.arange(10) < 6
    assert (
        np.where(is_positive, 1, -1) * fit_svm(features, is_positive).margins(features)
    ) == pytest.approx(1, abs=0.1)


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    docs = documents(spark, [(i, f"text {i:05d}") for i in range(200)])
    labels_df = labels(spark, [(i, 1, 0) for i in range(100, 400)])

    def sample_texts(df, limits):
        return fit_on_sample(
            df, labels_df, "toxic", lambda texts, _: texts.to_pylist(), limits
        )

    sample = sample_texts(docs, SampleLimits(max_rows=30))
    assert len(sample) == 30
    assert (
        sample_texts(docs.repartition(3), SampleLimits(max_rows=30, max_bytes=105))
        == sample[:10]
    )


def collect_held_out_rows(spark, query, data_dir):
    return (
        query(spark, data_dir)
        .where("held_out")
        .join(read_table(spark, data_dir, "labels"), "doc_id")
        .toPandas()
    )


def test_quality_classifier_is_accurate_on_held_out_documents(spark, large_dir):
    positive_rate = (
        collect_held_out_rows(spark, quality_predictions, large_dir)
        .groupby("quality")
        .predicted.mean()
    )
    assert positive_rate[0] < 0.05 and positive_rate[1] > 0.95


def test_toxicity_classifier_is_accurate_on_held_out_documents(spark, large_dir):
    predictions = collect_held_out_rows(spark, toxicity_predictions, large_dir)
    assert (predictions.predicted == predictions.toxic).mean() > 0.98
    # Some garbled documents are labelled toxic but no longer contain an insult, so measure recall on high-quality ones.
    assert predictions.query("toxic == 1 and quality == 1").predicted.mean() > 0.95


def test_detects_toxicity_at_any_position_in_long_text(spark, medium_dir):
    docs = read_table(spark, medium_dir, "documents")
    model = train_toxicity(docs, read_training_labels(spark, medium_dir))
    # The insults are synthetic test data.
    neutral = "the and of to in " * 20_000
    insults = "idiot stupid moron "
    rows = [
        (1, neutral + neutral),
        (2, insults + neutral),
        (3, neutral + insults + neutral),
        (4, neutral + insults),
        (5, None),
    ]
    assert sorted(
        row.doc_id for row in drop_toxic(documents(spark, rows), model).collect()
    ) == [1, 5]


@pytest.mark.parametrize("train, scores", CLASSIFIERS)
@pytest.mark.parametrize(
    "marks",
    [
        [],
        [(9001, 1, 1)],
        [
            (9004, 1, 0),
            (9004, 0, 1),
            (9005, None, None),
            (9006, 0, 0),
            (None, 1, 1),
            (1, 1, 0),
        ],
    ],
)
def test_handles_edge_case_rows_and_labels(spark, train, scores, marks):
    docs = documents(spark, [*EDGE_CASE_ROWS, (9100, "x" * 200_000 + " word" * 50_000)])
    scored = scores(docs, train(docs, labels(spark, marks))).collect()
    assert len(scored) == len(EDGE_CASE_ROWS) + 1 and all(
        0 <= row.score <= 1 for row in scored
    )
    assert [row.score for row in scored if row.doc_id in (9001, 9002, 9003)] == [
        0,
        0,
        0,
    ]


@pytest.mark.parametrize("train, scores", CLASSIFIERS)
def test_empty_input_returns_no_scores(spark, train, scores):
    docs = documents(spark, [])
    assert scores(docs, train(docs, labels(spark, [(1, 1, 1)]))).collect() == []
