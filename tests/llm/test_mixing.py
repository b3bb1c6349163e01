"""Test source mixing against hand-computed targets and check that word budgets are met exactly."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import length

from closebook.llm.mixing import (
    MixConfig,
    mix_sources,
    plan_mix,
    rotating_weights,
    compute_source_targets,
)
from tests.llm.corpus import TEXT_SCHEMA, create_documents_df, random_words, split_words
from tests.support.tables import create_df, collect_sorted_rows

SCHEMA = {**TEXT_SCHEMA, "source": "string"}


def make_corpus():
    rng = Random(0)
    sources = ["hot"] * 6 + ["Z", "a", "é", None]
    rows = [
        (
            doc_id,
            " \n".join(random_words(rng, rng.randrange(1, 40))),
            rng.choice(sources),
        )
        for doc_id in range(400)
    ]
    edge_cases = [
        (400, None, "a"),
        (401, " ", "blank"),
        (None, "no id", "a"),
        (402, "\tword" * 20_000, "hot"),
    ]
    return [*rows, *edge_cases, *[(403, "the same row", "Z")] * 3]


def test_weights_rotate_in_code_point_order_with_null_last(spark):
    weights = rotating_weights(
        create_documents_df(spark, make_corpus(), SCHEMA), (5, 2, 1)
    )
    assert dict(collect_sorted_rows(weights)) == {
        "Z": 5,
        "a": 2,
        "blank": 1,
        "hot": 5,
        "é": 2,
        None: 1,
    }


def test_redistributes_excess_budget_from_capped_sources(spark):
    # Of 1,500 words, "a" is allocated 937.5 and capped at 200. Then "b" is allocated 866.7 and capped at 600.
    word_counts = [("a", 100), ("b", 300), (None, 500), ("x", 100)]
    sizes = create_df(spark, {"source": "string", "source_size": "bigint"}, word_counts)
    weights = create_df(
        spark,
        {"source": "string", "weight": "int"},
        [("a", 5), ("b", 2), (None, 1), ("absent", 9)],
    )
    targets = compute_source_targets(
        sizes, MixConfig(weights, total_share=1.5, max_epochs=2)
    )
    assert dict(collect_sorted_rows(targets, "source", "target")) == {
        "a": 200,
        "b": 600,
        None: 700,
        "x": 0,
    }


def test_plan_and_mix_meet_each_budget_exactly(spark, as_on_a_cluster):
    rows = make_corpus()
    docs = create_documents_df(spark, rows, SCHEMA).withColumn(
        "n_chars", length("text")
    )
    weights = create_df(
        spark,
        {"source": "string", "weight": "int"},
        [("hot", 30), ("Z", 9), ("a", 1), (None, 1)],
    )
    config = MixConfig(weights, total_share=1.2, max_epochs=2.5)
    plan = collect_sorted_rows(plan_mix(docs, config))
    assert Counter(row[:2] for row in plan) == Counter(
        (doc_id, len(split_words(text))) for doc_id, text, _ in rows
    )

    words_by_source = Counter()
    words_by_id = Counter()
    truncated_by_source = Counter()
    for doc_id, doc_size, source_size, target, sampled_words, source in plan:
        epochs = round(target) // max(source_size, 1)
        assert epochs * doc_size <= sampled_words <= (epochs + 1) * doc_size
        words_by_source[source] += sampled_words
        words_by_id[doc_id] += sampled_words
        truncated_by_source[source] += bool(doc_size and sampled_words % doc_size)
    targets = {row[5]: row[3] for row in plan}
    assert words_by_source == Counter(
        {source: round(target) for source, target in targets.items()}
    )
    assert sum(targets.values()) == pytest.approx(1.2 * sum(row[1] for row in plan))
    assert max(truncated_by_source.values()) == 1

    mixed = mix_sources(docs.repartition(7), config, length_column="n_chars")
    assert mixed.columns == docs.columns
    texts = {doc_id: text for doc_id, text, _ in rows}
    mixed_words_by_id = Counter()
    for doc_id, text, n_chars in collect_sorted_rows(
        mixed, "doc_id", "text", "n_chars"
    ):
        assert texts[doc_id].startswith(text) and n_chars == len(text)
        mixed_words_by_id[doc_id] += len(split_words(text))
    assert mixed_words_by_id == words_by_id


def test_empty_input_returns_no_rows(spark):
    docs = create_documents_df(spark, [], SCHEMA)
    assert plan_mix(docs, MixConfig(rotating_weights(docs, (1,)))).isEmpty()
