"""Test exact deduplication against a pure Python reference implementation."""

import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import length

from closebook.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    sha256,
)
from tests.llm.corpus import create_documents_df
from tests.support.tables import sort_rows, collect_sorted_rows

LONG_TEXT = "long text " * 50_000
ROWS = [
    *enumerate(
        [
            "a b",
            "a  b",
            "a\tb",
            "a \r\n\v\fb",
            " a b",
            "\na b",
            "a b ",
            "A b",
            "a\xa0b",
            None,
            "",
            " ",
            "\t\t",
        ]
    ),
    *[(20, LONG_TEXT), (21, LONG_TEXT + "x"), (22, LONG_TEXT.replace(" ", "\n"))],
    *[(30, "twice"), (30, "twice"), (None, "twice"), (None, "no id"), (None, "no  id")],
    *((doc_id, "the hot text") for doc_id in range(100, 400)),
]


def brute_force_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    for ids in groups.values():
        ids.sort(key=lambda doc_id: (doc_id is None, doc_id))
        yield from (
            (doc_id, ids[0], len(ids), rank == 0) for rank, doc_id in enumerate(ids)
        )


@pytest.mark.parametrize(
    "digest", [sha256, lambda text: length(text) % 2], ids=["sha256", "colliding"]
)
def test_duplicate_groups_are_unaffected_by_hash_collisions(spark, digest):
    actual = find_exact_duplicates(
        create_documents_df(spark, ROWS), salts=2, digest=digest
    )
    assert collect_sorted_rows(
        actual, "doc_id", "keep_id", "group_size", "kept"
    ) == sort_rows(brute_force_dedup(ROWS))


def test_dedup_keeps_one_full_row_per_group_without_python_udfs(spark, plan_of):
    docs = create_documents_df(spark, ROWS)
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_sorted_rows(deduplicated, "doc_id", "digest") == sort_rows(
        (row[0], "extra") for row in brute_force_dedup(ROWS) if row[3]
    )
    assert not re.findall("Python|Pandas|InArrow", plan_of(deduplicated))


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(create_documents_df(spark, [])).isEmpty()
