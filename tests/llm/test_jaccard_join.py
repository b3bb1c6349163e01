"""Test the Jaccard similarity join against a brute-force all-pairs comparison in pure Python."""

import re
from itertools import combinations, product
from random import Random

import numpy as np
import pytest

from closebook.llm.jaccard_join import (
    JoinSettings,
    drop_near_duplicates,
    near_duplicate_groups,
    similar_pairs,
)
from closebook.llm.signature_tree import SignatureJoin, TokenSet, overlap_upper_bound
from tests.llm.corpus import create_documents_df, random_words, split_words
from tests.support.tables import sort_rows, collect_sorted_rows

SMALL_TILES = JoinSettings(tile_sets=7, block_bytes=30_000)


def shingles(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return frozenset(
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    )


def brute_force_similar_pairs(sets_by_id):
    for (id_a, set_a), (id_b, set_b) in combinations(sorted(sets_by_id.items()), 2):
        if set_a and 100 * len(set_a & set_b) >= 80 * (
            len(set_a) + len(set_b) - len(set_a & set_b)
        ):
            yield id_a, id_b, len(set_a & set_b), len(set_a | set_b)


def find_connected_components(sets_by_id):
    labels = {set_id: set_id for set_id in sets_by_id}
    for id_a, id_b, *_ in brute_force_similar_pairs(sets_by_id):
        min_label, max_label = sorted((labels[id_a], labels[id_b]))
        labels = {
            set_id: min_label if label == max_label else label
            for set_id, label in labels.items()
        }
    return labels


@pytest.fixture(scope="module")
def rows():
    rng = Random(0)

    def replace_random_words(words, num_edits):
        positions = set(rng.sample(range(len(words)), num_edits))
        return [
            random_words(rng, 1)[0] if i in positions else word
            for i, word in enumerate(words)
        ]

    hot_doc, boilerplate, sliding_doc, threshold_doc, long_doc = (
        random_words(rng, length) for length in (120, 60, 500, 104, 20_000)
    )
    texts = [replace_random_words(hot_doc, rng.randrange(6)) for _ in range(90)]
    texts += [
        boilerplate + random_words(rng, suffix_length) for suffix_length in range(1, 25)
    ]
    texts += [
        sliding_doc[start : start + 100]
        for start in (*range(0, 200, 10), *range(201, 400, 10))
    ]
    texts += [
        threshold_doc,
        threshold_doc[:84],
        threshold_doc[21:],
        long_doc,
        replace_random_words(long_doc, 50),
    ]
    texts += [random_words(rng, rng.randrange(5, 60), vocabulary=2) for _ in range(40)]
    texts = [
        *map(" ".join, texts),
        "Two words",
        "two\nWORDS ",
        "two words more",
        "É",
        "é",
        None,
        "",
        " ",
    ]
    rng.shuffle(texts)
    return list(enumerate(texts, -20))


def test_near_duplicate_groups_match_brute_force(spark, rows):
    sets_by_id = {doc_id: shingles(text) for doc_id, text in rows}
    labels = find_connected_components(sets_by_id)
    input_rows = [*rows, *rows[:9], (None, "two words"), (None, None)]
    expected = sort_rows(
        (doc_id, len(shingles(text)), labels.get(doc_id)) for doc_id, text in input_rows
    )
    actual = near_duplicate_groups(create_documents_df(spark, input_rows), SMALL_TILES)
    assert (
        collect_sorted_rows(actual, "doc_id", "n_shingles", "component_id") == expected
    )


def test_each_similar_pair_of_distinct_sets_is_returned_once(spark, rows):
    first_id_by_shingles = {shingles(text): doc_id for doc_id, text in reversed(rows)}
    pairs, membership = similar_pairs(create_documents_df(spark, rows), SMALL_TILES)
    expected = sorted(
        brute_force_similar_pairs(
            {
                doc_id: shingle_set
                for shingle_set, doc_id in first_id_by_shingles.items()
            }
        )
    )
    assert collect_sorted_rows(pairs) == expected
    assert (80, 100) in [pair[2:] for pair in expected]
    expected_membership = [
        (doc_id, first_id_by_shingles[shingles(text)])
        for doc_id, text in rows
        if shingles(text)
    ]
    assert [row for row in collect_sorted_rows(membership) if row[0] != row[1]] == [
        row for row in expected_membership if row[0] != row[1]
    ]


def test_dedup_keeps_one_full_row_per_group(spark):
    docs = create_documents_df(
        spark, [(2, "a b"), (1, "A B"), (1, "A B"), (3, None), (4, ""), (None, "a b")]
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_sorted_rows(deduplicated, "doc_id", "text") == [
        (None, "a b"),
        (1, "A B"),
        (3, None),
        (4, ""),
    ]


def make_token_sets(count, seed):
    rng = np.random.default_rng(seed)
    vocabulary = rng.integers(-(2**63), 2**63 - 1, 14)
    token_arrays = [
        rng.permutation(vocabulary)[: rng.integers(1, 14)] for _ in range(count)
    ]
    return [
        TokenSet(set_id, len(tokens), tokens)
        for set_id, tokens in enumerate(token_arrays)
    ]


@pytest.mark.parametrize("seed", range(20))
def test_pruning_has_no_false_negatives(seed):
    token_sets = make_token_sets(40, seed)
    sets_by_id = {token_set.name: set(token_set.tokens) for token_set in token_sets}
    join = SignatureJoin(token_sets, 80, spanning=False)
    bound = overlap_upper_bound(join.tree(token_sets[:3]), join.tree(token_sets[3:5]))
    assert bound >= max(
        len(sets_by_id[id_a] & sets_by_id[id_b])
        for id_a, id_b in product(range(3), range(3, 5))
    )
    assert sorted(join.within(join.tree(token_sets))) == sorted(
        brute_force_similar_pairs(sets_by_id)
    )

    spanning_join = SignatureJoin(token_sets, 80, spanning=True)
    edges = list(spanning_join.within(spanning_join.tree(token_sets)))
    assert {
        set_id: spanning_join.root(set_id) for set_id in sets_by_id
    } == find_connected_components(sets_by_id)
    assert len(edges) == len(sets_by_id) - len(
        set(find_connected_components(sets_by_id).values())
    )
