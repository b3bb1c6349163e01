"""End-to-end tests for the built-in queries and the corpus pipeline."""

import base64
import hashlib
import os
import zlib
from collections import Counter
from pathlib import Path
from random import Random

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

import corpus_pipeline
from closebook.llm import queries, statements
from closebook.scaling.scratch import materialize
from tests.llm.corpus import CLASHING_COLUMNS, TEXT_SCHEMA, random_words, split_words
from tests.support.tables import (
    create_arrow_table,
    assert_same_table,
    collect_sorted_rows,
)

DOCUMENT_SCHEMA = {
    **TEXT_SCHEMA,
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}


def table(data_dir, name, *columns):
    return collect_sorted_rows(pq.read_table(f"{data_dir}/{name}.parquet"), *columns)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"]) / queries.TOKENIZER_FILE)
    )


@pytest.mark.parametrize(
    "name", ["exact_copies", "near_duplicates", "repeated_passages"]
)
def test_query_matches_reference_sql(spark, supplied_dir, name):
    with duckdb.connect(config={"threads": 2}) as connection:
        connection.execute(
            f"CREATE VIEW documents AS SELECT * FROM '{supplied_dir}/documents.parquet'"
        )
        expected = connection.sql(getattr(statements, name.upper())).to_arrow_table()
    assert_same_table(getattr(queries, name)(spark, supplied_dir).toArrow(), expected)


def test_nearest_neighbours_meet_recall_target(spark, supplied_dir):
    ids, embeddings = map(
        np.array, zip(*table(supplied_dir, "embeddings", "vec_id", "embedding"))
    )
    scores = embeddings @ embeddings.T
    np.fill_diagonal(scores, -np.inf)
    expected = {
        (ids[row], neighbour_id)
        for row in np.flatnonzero(ids % 20 == 0)
        for neighbour_id in ids[np.argsort(-scores[row])[:20]]
    }
    actual = collect_sorted_rows(
        queries.nearest_neighbours(spark, supplied_dir), "query_id", "vec_id"
    )
    assert len(actual) == len(expected) and len(expected & set(actual)) >= 0.9 * len(
        expected
    )


def test_token_digests_match_reference_tokenizer(spark, supplied_dir, library):
    expected = []
    for doc_id, text in table(supplied_dir, "documents", "doc_id", "text"):
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        expected.append(
            (doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(decoded))
        )
    assert (
        collect_sorted_rows(queries.token_round_trip(spark, supplied_dir)) == expected
    )


def test_duplicate_payloads_refer_to_largest_page_id(spark, tmp_path):
    pages = [
        (1, "u", "đ"),
        (9, "u", "đ"),
        (5, None, "đ"),
        (2, "u", None),
        (3, "u", ""),
        (4, "u", "alone"),
    ]
    schema = {"page_id": "bigint", "url": "string", "html": "string"}
    pq.write_table(create_arrow_table(schema, pages), tmp_path / "pages.parquet")

    def make_expected_row(page_id, payload, refers_to):
        digest = base64.b32encode(hashlib.sha1(payload.encode()).digest()).decode()
        return (
            page_id,
            len(payload.encode()),
            digest,
            "revisit" if refers_to else "response",
            refers_to,
        )

    expected = [
        (1, "đ", 9),
        (2, "", 3),
        (3, "", None),
        (4, "alone", None),
        (5, "đ", 9),
        (9, "đ", None),
    ]
    assert collect_sorted_rows(queries.archive_round_trip(spark, str(tmp_path))) == [
        make_expected_row(*page) for page in expected
    ]


def test_document_shards_report_checksums_and_rebalance_only_to_new_shard(
    spark, supplied_dir
):
    actual = collect_sorted_rows(queries.document_shards(spark, supplied_dir))
    texts = [
        (doc_id, (text or "").encode())
        for doc_id, text in table(supplied_dir, "documents", "doc_id", "text")
    ]
    assert [row[:4] for row in actual] == [
        (doc_id, len(text) + 8, zlib.crc32(text), "key") for doc_id, text in texts
    ]
    assert {row[4] for row in actual} == set(range(24))
    assert {row[6] for row in actual if row[6] != row[4]} == {24}


@pytest.mark.parametrize(
    ("query", "answer", "truth", "fold", "folds"),
    [
        (queries.quality_scores, "predicted", ("labels", "doc_id", "quality"), 1, 3),
        (
            queries.document_languages,
            "lang_pred",
            ("documents", "doc_id", "lang"),
            2,
            4,
        ),
    ],
)
def test_classifiers_are_accurate_on_their_held_out_fold(
    spark, supplied_dir, query, answer, truth, fold, folds
):
    predictions = collect_sorted_rows(
        query(spark, supplied_dir), "doc_id", "held_out", answer
    )
    labels = dict(table(supplied_dir, *truth))
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % folds == fold)
        for doc_id, held_out, _ in predictions
    )
    is_correct = [
        predicted == labels[doc_id]
        for doc_id, held_out, predicted in predictions
        if held_out and doc_id in labels
    ]
    assert np.mean(is_correct) >= 0.97


def write_corpus(data_dir, rows, labels):
    pq.write_table(
        create_arrow_table(DOCUMENT_SCHEMA, rows), data_dir / "documents.parquet"
    )
    pq.write_table(
        create_arrow_table({"doc_id": "bigint", "quality": "int"}, labels),
        data_dir / "labels.parquet",
    )
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path, library):
    rng = Random(0)
    texts = {
        n: " ".join(random_words(rng, 80)) if n < 30 else "BUY!! " * 80
        for n in range(45)
    }
    texts |= {
        50: texts[0].replace(" ", "\n"),
        51: texts[1] + " more",
        52: " ".join(random_words(rng, 20_000)),
        53: None,
    }
    rows = [
        (n, text, None, rng.choice(["a", "b", None]), text and len(text))
        for n, text in texts.items()
    ]
    rows += [rows[2], (None, " ".join(random_words(rng, 80)), "en", "a", None)]
    data_dir = write_corpus(
        tmp_path, rows, [*((n, int(n < 30)) for n in range(10, 40)), (53, 1)]
    )

    docs = queries.read_table(spark, data_dir, "documents").withColumns(
        dict.fromkeys(CLASHING_COLUMNS, lit(0))
    )
    input_dtypes, stage_outputs = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir))
        assert docs.dtypes == input_dtypes
        stage_outputs[name] = collect_sorted_rows(docs, "doc_id", "text")
    ids = {
        name: [doc_id for doc_id, _ in stage_rows]
        for name, stage_rows in stage_outputs.items()
    }
    assert ids["quality"] == [None, 0, 1, 2, *range(2, 30), 50, 51, 52, 53]
    assert ids["exact_dedup"] == [None, *range(30), 51, 52, 53]
    assert ids["near_dedup"] == [None, *range(30), 52, 53]
    word_counts = {
        name: sum(len(split_words(text)) for _, text in stage_rows)
        for name, stage_rows in stage_outputs.items()
    }
    assert (
        word_counts["mix"] == pytest.approx(1.5 * word_counts["near_dedup"], abs=2)
        and max(Counter(ids["mix"]).values()) == 2
    )

    encoded = collect_sorted_rows(
        corpus_pipeline.encode(spark, docs, data_dir), "token_ids"
    )
    assert encoded == sorted(
        (library.encode(text, add_special_tokens=False).ids,)
        for _, text in stage_outputs["mix"]
    )


def test_pipeline_returns_no_rows_for_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [], [])).isEmpty()
