import math
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from raceform.llm import jobs
from raceform.llm.quality import (
    FtrlConfig,
    fit_quality_model,
    fit_ftrl,
    ngram_features,
    predict_quality,
)
from raceform.llm.sparse import SampleConfig, SparseRows, sigmoid, sample_training_rows
from raceform.llm.tables import read_corpus_table
from raceform.llm.toxicity import (
    fit_toxicity_model,
    likelihood_gradient,
    gaps_to_thresholds,
    predict_toxicity,
)
from tests.llm.support import make_documents, edge_case_rows, random_text, make_table
from tests.support import read_input, sample_dir, values

# Synthetic insults in order of increasing severity, starting with none.
INSULTS = ["", "grumph", "grumph snarf", "grumph snarf zorgle"]


def make_labels(spark, label_column, rows):
    return make_table(spark, rows, **{"doc_id": pa.int64(), label_column: pa.int32()})


def to_sparse_rows(matrix):
    n_rows, n_cols = matrix.shape
    return SparseRows(
        np.arange(n_rows + 1) * n_cols,
        np.tile(np.arange(n_cols), n_rows),
        matrix.ravel(),
    )


def test_sampling_respects_row_and_entry_limits_regardless_of_partitioning(spark):
    rng = random.Random(1)
    docs = make_documents(spark, [(n, random_text(rng, 20)) for n in range(50)])
    labels = make_labels(spark, "label", [(n, n) for n in range(500)]).select(
        "doc_id", "label"
    )
    _, sampled_labels = sample_training_rows(
        docs, labels, ngram_features, SampleConfig(rows=10)
    )
    features, capped_labels = sample_training_rows(
        docs.repartition(7), labels, ngram_features, SampleConfig(10, entries=130)
    )
    assert (
        len(sampled_labels) == 10
        and len(features.columns) <= 130
        and capped_labels.tolist() == sampled_labels[:3].tolist()
    )


def test_ftrl_matches_reference_implementation():
    rng = np.random.default_rng(2)
    ftrl = FtrlConfig(alpha=0.5, beta=1, l1=0.3, l2=0.1, epochs=1)
    matrix = rng.random((40, 3))
    targets = rng.integers(0, 2, 40)
    linear_acc, squared_acc = [0.0] * 4, [0.0] * 4

    def compute_weight(n):
        soft_thresholded = math.copysign(
            max(abs(linear_acc[n]) - ftrl.l1, 0), linear_acc[n]
        )
        return -soft_thresholded / (
            (ftrl.beta + squared_acc[n] ** 0.5) / ftrl.alpha + ftrl.l2
        )

    for row, target in zip(np.column_stack([matrix, np.ones(40)]), targets):
        error = sigmoid(sum(compute_weight(n) * row[n] for n in range(4))) - target
        for n, gradient in enumerate(error * row):
            new_squared_acc = squared_acc[n] + gradient**2
            linear_acc[n] += gradient - (
                new_squared_acc**0.5 - squared_acc[n] ** 0.5
            ) / ftrl.alpha * compute_weight(n)
            squared_acc[n] = new_squared_acc
    model = fit_ftrl(to_sparse_rows(matrix), targets, ftrl)
    assert [*model.weights[:3], model.intercept] == pytest.approx(
        [compute_weight(n) for n in range(4)]
    )


def test_quality_model_learns_word_order_and_handles_edge_cases(spark):
    rng = random.Random(3)
    rows = [
        (n, f"{random_text(rng, 10)} {'well said' if n % 2 else 'said well'}")
        for n in range(300)
    ]
    docs = make_documents(
        spark, [*rows, *edge_case_rows(rng), (301, "well said, " * 100_000)]
    )
    labels = [
        *((n, n % 2) for n in range(200)),
        (1, 0),
        (None, 1),
        (2, None),
        (9001, 0),
        (9006, 1),
    ]
    model = fit_quality_model(docs, make_labels(spark, "quality", labels))
    scores = docs.select("doc_id", predict_quality(docs, model)).collect()
    assert len(scores) == docs.count() and all(0 <= score <= 1 for _, score in scores)
    assert all((score > 0.5) == n % 2 for n, score in scores if n in range(200, 302))
    assert dict(scores)[9001] == dict(scores)[9002]


def test_held_out_quality_accuracy_on_sample_data(spark):
    data_dir = sample_dir("sf0.1")
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_input(data_dir, "labels")
    }
    result = jobs.score_quality(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in result
    )
    assert all(row.predicted == (row.score >= 0.3) for row in result)
    for label in (0, 1):
        predictions = [
            row.predicted
            for row in result
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) > 0.95 * len(predictions)


def test_ordinal_gradient_matches_finite_differences():
    rng = np.random.default_rng(4)
    matrix = rng.random((30, 3))
    ranks = np.arange(30) % 4
    params = rng.normal(size=6)

    def compute_loss(theta):
        thresholds = np.r_[-np.inf, gaps_to_thresholds(theta[3:]), np.inf]
        severity = matrix @ theta[:3]
        return -np.log(
            sigmoid(thresholds[ranks + 1] - severity)
            - sigmoid(thresholds[ranks] - severity)
        ).sum()

    numerical_gradient = [
        (compute_loss(params + step) - compute_loss(params - step)) / 2e-6
        for step in 1e-6 * np.eye(6)
    ]
    gradient = np.concatenate(
        likelihood_gradient(to_sparse_rows(matrix), ranks, params[:3], params[3:])
    )
    assert gradient == pytest.approx(numerical_gradient, rel=1e-5)


def test_toxicity_model_learns_four_ordinal_grades_and_handles_edge_cases(spark):
    rng = random.Random(5)
    rows = [(n, f"{random_text(rng, 30)} {INSULTS[n % 4]}") for n in range(400)]
    docs = make_documents(
        spark,
        [
            *rows,
            *edge_case_rows(rng),
            (403, random_text(rng, 90_000) + f" {INSULTS[3]}" * 200),
        ],
    )
    labels = [
        *((n, n % 4 * 10) for n in range(300)),
        (3, 0),
        (None, 30),
        (4, None),
        (9001, 0),
    ]
    model = fit_toxicity_model(docs, make_labels(spark, "grade", labels))
    assert (
        model.grades.tolist() == [0, 10, 20, 30]
        and (np.diff(model.thresholds) > 0).all()
    )
    predictions = docs.select("doc_id", predict_toxicity(docs, model)).collect()
    assert len(predictions) == docs.count()
    for doc_id, prediction in predictions:
        expected = doc_id % 4 * 10 if doc_id in range(404) else 0
        assert (
            prediction.grade == expected
            and abs(prediction.expected_severity - expected) < 3
        )
        assert min(prediction.chances) >= 0 and sum(
            prediction.chances
        ) == pytest.approx(1)


def test_held_out_toxicity_accuracy_on_sample_data(spark):
    docs, labels = (
        read_corpus_table(spark, sample_dir("sf0.1"), name)
        for name in ("documents", "labels")
    )
    model = fit_toxicity_model(
        docs, labels.filter("doc_id % 4 > 0").withColumnRenamed("toxic", "grade")
    )
    held_out = docs.join(labels.filter("doc_id % 4 = 0"), "doc_id")
    predictions = held_out.select(
        "toxic", predict_toxicity(held_out, model).grade.alias("grade")
    )
    positive_rates = dict(predictions.groupBy("toxic").avg("grade").collect())
    assert positive_rates[1] > 0.9 and positive_rates[0] < 0.005


def test_toxicity_report_covers_every_document(spark, tiny_dir):
    flags = dict(values(jobs.grade_toxicity(spark, tiny_dir), "doc_id", "toxic"))
    assert len(flags) == len(read_input(tiny_dir, "documents"))
    assert (
        np.mean(
            [
                flags[row["doc_id"]] == row["toxic"]
                for row in read_input(tiny_dir, "labels")
            ]
        )
        > 0.9
    )


def test_handles_empty_input_and_single_grade(spark):
    docs = make_documents(spark, [(1, "some text")])
    empty_docs = make_documents(spark, [])
    untrained_model = fit_quality_model(empty_docs, make_labels(spark, "quality", []))
    assert docs.select(predict_quality(docs, untrained_model)).first()[0] == 0.5
    assert (
        empty_docs.select(predict_quality(empty_docs, untrained_model)).collect() == []
    )
    for labels, grade in (([], 0), ([(1, 2)], 2)):
        model = fit_toxicity_model(docs, make_labels(spark, "grade", labels))
        assert tuple(docs.select(predict_toxicity(docs, model)).first()[0]) == (
            grade,
            grade,
            [1.0],
        )
        assert empty_docs.select(predict_toxicity(empty_docs, model)).collect() == []
