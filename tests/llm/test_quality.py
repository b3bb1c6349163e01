"""Test the quality classifier: factorisation machine scoring and held-out accuracy on synthetic prose and spam."""

from itertools import combinations
from random import Random

import numpy as np
import pytest

from closebook.llm.factorisation_machine import (
    FactorisationMachine,
    SparseRows,
    fit_factorisation_machine,
)
from closebook.llm.quality import drop_low_quality, quality_score, train_quality_model
from tests.llm.corpus import TEXT_SCHEMA, create_documents_df
from tests.support.tables import create_df, collect_sorted_rows

SCHEMA = {**TEXT_SCHEMA, "channel": "string", "links": "double"}
LABEL_SCHEMA = {"doc_id": "bigint", "quality": "int"}


def to_sparse_rows(matrix):
    rows, columns = np.nonzero(matrix)
    return SparseRows(len(matrix), rows, columns, matrix[rows, columns])


def test_linear_time_score_matches_pairwise_sum():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(5, 9)) * (rng.random((5, 9)) < 0.6)
    model = FactorisationMachine(0.3, rng.normal(size=9), rng.normal(size=(3, 9)))
    interaction_weights = model.factors.T @ model.factors
    pairwise_terms = [
        sum(
            interaction_weights[i, j] * row[i] * row[j]
            for i, j in combinations(range(9), 2)
        )
        for row in features
    ]
    expected = 1 / (1 + np.exp(-(0.3 + features @ model.weights + pairwise_terms)))
    assert model.probabilities(to_sparse_rows(features)) == pytest.approx(expected)


def test_factorisation_machine_learns_xor():
    xor_features = np.array([[1.0, 0, 1, 0], [1, 0, 0, 1], [0, 1, 1, 0], [0, 1, 0, 1]])
    labels = np.array([0.0, 1, 1, 0])
    model = fit_factorisation_machine(
        to_sparse_rows(xor_features), labels, width=4, rank=2
    )
    assert model.probabilities(to_sparse_rows(xor_features)) == pytest.approx(
        labels, abs=0.1
    )


def make_labelled_corpus():
    rng = Random(0)
    for doc_id in range(500):
        words = [
            "".join(rng.choices("aeioutnsrl", k=4))
            for _ in range(rng.randrange(20, 90))
        ]
        category = doc_id % 7
        low_quality_texts = {
            0: f"{words[0]} " * len(words),
            1: "!! ".join(words).upper(),
        }
        yield (
            doc_id,
            low_quality_texts.get(category, " ".join(words) + "."),
            "spam" if category == 2 else "news",
            1.0,
        ), int(category > 2)


def test_classifies_held_out_documents_using_text_and_metadata(spark):
    rows, true_labels = zip(*make_labelled_corpus())
    spam_with_clean_prefix = rows[3][1] + " spam" * 200_000
    edge_cases = [
        (500, None, None, None),
        (501, "", None, None),
        (502, spam_with_clean_prefix, "news", float("nan")),
    ]
    docs = create_documents_df(
        spark, [*rows, *edge_cases, rows[3], (None, *rows[3][1:])], SCHEMA
    )
    training_labels = create_documents_df(
        spark,
        [*enumerate(true_labels[:300]), (3, 1), (301, None), (None, 0), (999, 0)],
        LABEL_SCHEMA,
    )
    model = train_quality_model(
        docs, training_labels, metadata=["channel", "links"], max_examples=250
    )
    scored_rows = collect_sorted_rows(docs.select("doc_id", quality_score(docs, model)))
    scores = dict(scored_rows)
    assert (
        np.mean(
            [
                (scores[doc_id] >= 0.5) == true_labels[doc_id]
                for doc_id in range(300, 500)
            ]
        )
        >= 0.98
    )
    assert all(0 <= score <= 1 for score in scores.values())
    assert (
        scores[500] == scores[501] and scores[None] == scores[3] and scores[502] < 0.5
    )

    filtered = drop_low_quality(docs, model)
    assert filtered.columns == docs.columns
    assert collect_sorted_rows(filtered, "doc_id") == [
        (doc_id,) for doc_id, score in scored_rows if score >= 0.5
    ]


def test_scores_default_to_half_without_training_data(spark):
    model = train_quality_model(
        create_documents_df(spark, []), create_df(spark, LABEL_SCHEMA, [(1, 0)])
    )
    docs = create_documents_df(spark, [(1, "any text"), (2, None)])
    assert collect_sorted_rows(docs.select(quality_score(docs, model))) == [
        (0.5,),
        (0.5,),
    ]
