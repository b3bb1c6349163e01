"""Test BPE encoding and decoding against the tokenizers library. The edge-case texts are synthetic."""

import os
from pathlib import Path
from random import Random
from string import ascii_lowercase, punctuation

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from closebook.llm.bpe import CorpusTokenizer, encode_texts
from closebook.llm.bpe_rules import parse_rules
from closebook.llm.lexicon import Lexicon, compile_lexicon
from closebook.llm.queries import TOKENIZER_FILE
from tests.llm.corpus import create_documents_df
from tests.support.tables import sort_rows, collect_sorted_rows

EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " \n\t",
        "Hello, World!",
        "Hello, World!",
        "it's they'RE we'll ''s 'x",
        "12,345.60 ½ ²",
    ),
    *("a<|endoftext|>b <|ENDOFTEXT|> <|startoftext|><|endoftext|≯", "</w> a</w>"),
    *("ΟΔΟΣ Σ İstanbul ẞ ǅ", "é ́ 가 Å", "a\xa0b\x85c d\x1ce​f\x00g\xadh"),
    *(
        "漢字かな 👩‍👩‍👧 \U000e0041",
        "a" * 10_001,
        "ab" * 3000 + "!" * 777,
        "a rather long text. " * 20_000,
    ),
]


@pytest.fixture(scope="module")
def path():
    return Path(os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(str(path))


def build_lexicon(tmp_path, entries):
    (tmp_path / "lexicon").write_bytes(compile_lexicon(entries))
    return Lexicon(str(tmp_path / "lexicon"))


def test_encode_and_decode_match_reference_tokenizer(spark, path, library, plan_of):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id")]
    docs = create_documents_df(spark, rows)
    tokenizer = CorpusTokenizer(docs, str(path), lexicon_words=12)
    encoded = docs.select("doc_id", tokenizer.encode("text").alias("ids")).withColumn(
        "text", tokenizer.decode("ids")
    )
    assert plan_of(encoded).count("[encode(") == 1
    expected = [
        (doc_id, library.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in rows
    ]
    assert collect_sorted_rows(encoded) == sort_rows(
        (*row, library.decode(row[1], skip_special_tokens=False)) for row in expected
    )

    edge_case_ids = spark.createDataFrame(
        [(None,), ([],), ([None, -1, 320, 10**6],)], "ids array<int>"
    )
    assert collect_sorted_rows(edge_case_ids.select(tokenizer.decode("ids"))) == [
        ("",),
        ("",),
        (library.decode([320]),),
    ]


def test_empty_input_returns_no_rows(spark, path):
    docs = create_documents_df(spark, [])
    assert (
        collect_sorted_rows(
            docs.select(CorpusTokenizer(docs, str(path)).encode("text"))
        )
        == []
    )


def test_random_text_encoding_matches_reference_tokenizer(path, library, tmp_path):
    rules = parse_rules(path.read_text(encoding="utf-8"))
    rng = Random(0)
    alphabets = [
        [chr(code_point) for code_point in range(limit)]
        for limit in (0x80, 0x180, 0x500, 0xD800)
    ] + ["ab'st ", "aa!"]
    texts = [
        "".join(rng.choices(alphabet, k=rng.randrange(30)))
        for alphabet in alphabets
        for _ in range(1500)
    ]
    actual = encode_texts(rules, build_lexicon(tmp_path, {}), pa.array(texts))
    assert actual.to_pylist() == [
        library.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_merges_for_mixed_long_and_short_words_match_reference_tokenizer(
    path, library, tmp_path
):
    rules = parse_rules(path.read_text(encoding="utf-8"))
    rng = Random(0)
    alphabets = [
        ascii_lowercase,
        ascii_lowercase + "z" * 40,
        punctuation,
        ["the", "ing", "é", "漢", "ha", "zzz"],
    ]
    texts = [
        f"before {''.join(rng.choices(alphabet, k=length))} after"
        for alphabet in alphabets
        for length in (100, 200, 400, 3000, 60_000)
    ]
    actual = encode_texts(rules, build_lexicon(tmp_path, {}), pa.array(texts))
    assert actual.to_pylist() == [
        library.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_lexicon_lookup_matches_exactly_the_compiled_words(tmp_path):
    rng = Random(0)
    words = sorted(
        {"".join(rng.choices("abé漢", k=rng.randrange(1, 7))) for _ in range(3000)}
    )
    entries = {word: rng.choices(range(4), k=rng.randrange(4)) for word in words[::2]}
    in_lexicon, ids = build_lexicon(tmp_path, entries).look_up(pa.array(["", *words]))
    assert in_lexicon.tolist() == [word in entries for word in ["", *words]]
    assert ids.to_pylist() == list(entries.values())


def test_lexicon_shares_states_for_common_suffixes(tmp_path):
    # The start state, one state after the first letter and after each letter of "ing", and the accepting state.
    assert (
        build_lexicon(
            tmp_path, {f"{letter}ing": [ord(letter), 7] for letter in "dkprsw"}
        ).states
        == 6
    )


def test_rejects_unsupported_tokenizer_type(path):
    with pytest.raises(ValueError, match="word ends"):
        parse_rules(path.with_name("byte_bpe_50k.json").read_text(encoding="utf-8"))
