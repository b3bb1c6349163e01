"""Tests for substring deduplication against a brute-force Python reference implementation."""

from random import Random

import pytest

from closebook.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpus import create_documents_df, random_words, split_words
from tests.support.tables import sort_rows, collect_sorted_rows


def brute_force_dedup(rows, window):
    seen = set()
    for doc_id, text in sort_rows((doc_id, text or "") for doc_id, text in rows):
        words, removed_positions = split_words(text), set()
        for start in range(len(words) - window + 1 if doc_id is not None else 0):
            passage = tuple(words[start : start + window])
            if passage in seen:
                removed_positions.update(range(start, start + window))
            seen.add(passage)
        yield doc_id, len(words), len(removed_positions), " ".join(
            word for n, word in enumerate(words) if n not in removed_positions
        )


def make_corpus(window):
    rng, texts = Random(window), []
    for length in (window - 1, window, window + 1, 3 * window):
        for offset in range(window):
            passage = random_words(rng, length)
            texts += [
                random_words(rng, offset) + passage,
                random_words(rng, rng.randrange(window)) + passage + ["end"],
            ]
    frequent_passage = random_words(rng, 2 * window)
    texts += [
        random_words(rng, n % 13) + frequent_passage + random_words(rng, 5)
        for n in range(150)
    ]
    texts += [
        ["same"] * 100,
        ["a", "b", "c"] * 40,
        random_words(rng, 30_000, vocabulary=2),
    ]
    rng.shuffle(texts)
    rows = [
        (n - 50, rng.choice([" ", "\n", " \t"]).join(words))
        for n, words in enumerate(texts)
    ]
    duplicate_text = " ".join(random_words(rng, 2 * window + 3))
    null_id_text = " ".join(frequent_passage + random_words(rng, window))
    edge_cases = [
        (900, None),
        (901, ""),
        (902, " \n"),
        (903, "Same " * 50),
        (904, duplicate_text),
        (904, duplicate_text),
        (904, "aside"),
    ]
    return [
        *rows,
        *edge_cases,
        (None, null_id_text),
        (None, null_id_text),
        (905, null_id_text),
    ]


@pytest.mark.parametrize(("window", "block_bytes"), [(20, 20_000), (5, 10**7)])
def test_dedup_matches_brute_force_reference(spark, window, block_bytes):
    rows = make_corpus(window)
    deduped_df = remove_repeated_passages(
        create_documents_df(spark, rows), window, block_bytes=block_bytes
    )
    assert collect_sorted_rows(
        deduped_df, "doc_id", "n_words", "n_removed", "kept_text"
    ) == sort_rows(brute_force_dedup(rows, window))


def test_reports_full_repeated_span_and_first_occurrence(spark):
    rng = Random(1)
    passage = random_words(rng, 73)
    texts = {
        5: random_words(rng, 7) + passage,
        6: random_words(rng, 31) + passage + random_words(rng, 9),
        7: passage[3:40],
    }
    deduped_df = remove_repeated_passages(
        create_documents_df(spark, [(n, " ".join(words)) for n, words in texts.items()])
    )
    assert collect_sorted_rows(deduped_df, "doc_id", "repeats") == [
        (5, []),
        (6, [(31, 73, 5, 7)]),
        (7, [(0, 37, 5, 10)]),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    assert collect_sorted_rows(
        remove_repeated_passages(create_documents_df(spark, rows))
    ) == [(1, 0, 0, "", [])] * len(rows)
