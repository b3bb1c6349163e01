"""Test language identification on synthetic languages: held-out accuracy and the naive Bayes posterior."""

import math
import re
from collections import Counter
from random import Random

import pyarrow as pa
import pytest

from closebook.llm.language_id import (
    identify_languages,
    ngram_counts,
    train_language_model,
)
from tests.llm.corpus import TEXT_SCHEMA, create_documents_df
from tests.support.tables import collect_sorted_rows

SCHEMA = {**TEXT_SCHEMA, "lang": "string"}
# The first two languages use the same letters, so unigrams alone cannot distinguish them.
SYLLABLES = {
    "ka": ("ka", "ti", "no"),
    "ak": ("ak", "it", "on"),
    "жя": ("жя", "漢", "ßé"),
}


def collect_predictions(docs, model):
    predictions = collect_sorted_rows(
        identify_languages(docs, model).select("doc_id", "prediction")
    )
    return dict(predictions)


def test_classifies_held_out_documents_using_full_text(spark):
    rng = Random(0)

    def generate_text(language, num_words):
        return " ".join(
            "".join(rng.choices(SYLLABLES[language], k=3)) for _ in range(num_words)
        )

    rows = [
        (doc_id, generate_text(language, 8), language)
        for doc_id, language in enumerate([*SYLLABLES] * 60)
    ]
    misleading_prefix_text = generate_text("ka", 500) + generate_text("ak", 90_000)
    edge_cases = [
        (200, None, "ka"),
        (201, "", None),
        (202, "12 ... ½", "ak"),
        (203, misleading_prefix_text, None),
    ]
    docs = create_documents_df(
        spark,
        [*rows, *edge_cases, rows[0], (None, generate_text("ak", 9).upper(), None)],
        SCHEMA,
    )
    predictions = collect_predictions(
        docs, train_language_model(docs.filter("doc_id NOT BETWEEN 90 AND 199"))
    )
    assert [predictions[doc_id][0] for doc_id in range(90, 180)] == [
        row[2] for row in rows[90:]
    ]
    assert [predictions[doc_id] for doc_id in (200, 201, 202)] == [("und", 0)] * 3
    assert (predictions[203][0], predictions[None][0]) == ("ak", "ak")


def test_score_matches_naive_bayes_posterior(spark):
    def extract_ngrams(text):
        padded = re.sub("[^a-z]+", " ", f" {text.lower()} ")
        return [
            gram
            for n in (1, 2)
            for i in range(len(padded) - n + 1)
            if (gram := padded[i : i + n]) != " "
        ]

    training_texts = {"x": ["abba, cab", "Baa"], "y": ["cc ba!"]}
    counts_by_lang = {
        lang: Counter(gram for text in texts for gram in extract_ngrams(text))
        for lang, texts in training_texts.items()
    }
    vocabulary = set().union(*counts_by_lang.values())
    joint_scores = {
        lang: len(training_texts[lang])
        * math.prod(
            (counts[gram] + 1) / (counts.total() + len(vocabulary))
            for gram in extract_ngrams("ab cz")
            if gram in vocabulary
        )
        for lang, counts in counts_by_lang.items()
    }
    training_docs = create_documents_df(
        spark,
        [(0, text, lang) for lang, texts in training_texts.items() for text in texts],
        SCHEMA,
    )
    model = train_language_model(training_docs, longest=2, smoothing=1)
    expected = (
        max(joint_scores, key=joint_scores.get),
        pytest.approx(
            max(joint_scores.values()) / sum(joint_scores.values()), rel=1e-5
        ),
    )
    assert collect_predictions(create_documents_df(spark, [(1, "ab cz")]), model) == {
        1: expected
    }


def test_counts_each_ngram_once_in_long_text():
    row_indices, _, counts = ngram_counts(
        pa.array(["ab", "x" * 700_000]), longest=3, bucket_bits=17
    )
    assert (counts[row_indices == 0].sum(), counts[row_indices == 1].sum()) == (
        2 + 3 + 2,
        3 * 700_000 + 1,
    )


def test_breaks_ties_by_language_sort_order(spark):
    docs = create_documents_df(spark, [(1, "same", "b"), (2, "same", "a")], SCHEMA)
    assert collect_predictions(docs, train_language_model(docs)) == {
        1: ("a", 0.5),
        2: ("a", 0.5),
    }
    with pytest.raises(ValueError, match="more than 1 values"):
        train_language_model(docs, max_languages=1)


def test_predicts_undetermined_without_training_data(spark):
    empty_docs = create_documents_df(spark, [], SCHEMA)
    model = train_language_model(empty_docs)
    assert collect_predictions(create_documents_df(spark, [(1, "text")]), model) == {
        1: ("und", 0)
    }
    assert collect_predictions(empty_docs, model) == {}
