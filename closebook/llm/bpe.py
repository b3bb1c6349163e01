"""BPE encoding and decoding of a corpus, using a precomputed lexicon of its frequent words.

The most frequent words in the corpus are BPE-encoded once and compiled into a transducer. Executors memory-map
that file for lookups and run BPE merges only for words missing from it. Token ids match those of the
tokenizers library regardless of the lexicon's contents.
"""

import uuid
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc, octet_length

from closebook.filesystem import SharedPath
from closebook.llm.arrays import (
    slice_batches,
    interleave,
    list_array,
    lengths_to_offsets,
)
from closebook.llm.bpe_rules import BpeRules, merge_words, parse_rules, split_chunks
from closebook.llm.fitting import compute_on_executor
from closebook.llm.frames import materialize_with_cleanup, text_or_empty
from closebook.llm.lexicon import Lexicon, compile_lexicon
from closebook.llm.words import split_words
from closebook.scaling.scratch import create_session_folder

MAX_LEXICON_WORDS = 100_000
# Longer words are excluded from the lexicon to bound its size; they are encoded on the fly.
MAX_ENTRY_BYTES = 48

_SLICE_BYTES = 6 << 20
_SLICE_TOKENS = 1 << 19


def _count_words(rules: BpeRules, texts: pa.Array) -> pa.RecordBatch:
    chunks = split_words(texts)
    words = split_chunks(rules, chunks.vocabulary)
    dict_encoded = words.flatten().dictionary_encode()
    weights = np.bincount(chunks.codes, minlength=len(words))[
        words.value_parent_indices().to_numpy()
    ]
    counts = np.bincount(dict_encoded.indices.to_numpy(), weights).astype(np.int64)
    return pa.record_batch({"word": dict_encoded.dictionary, "uses": counts})


def _build_lexicon_bytes(rules: BpeRules, frequent_words: pa.Table) -> bytes:
    words = frequent_words["word"].combine_chunks()
    entries = dict(zip(words.to_pylist(), merge_words(rules, words).to_pylist()))
    return compile_lexicon(
        entries | {token: [token_id] for token, token_id in rules.special_ids.items()}
    )


def _concat_lists(
    lists: pa.ListArray, indices: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """Take the lists at `indices` and concatenate each group delimited by consecutive `offsets`."""
    selected = lists.take(indices)
    return list_array(selected.offsets.to_numpy()[offsets], selected.values)


def encode_texts(rules: BpeRules, lexicon: Lexicon, texts: pa.Array) -> pa.ListArray:
    """Encode a batch of texts as token ids. Each distinct word is looked up or BPE-encoded only once."""
    chunks = split_words(texts)
    words = split_chunks(rules, chunks.vocabulary)
    dict_encoded = words.flatten().dictionary_encode()
    in_lexicon, lexicon_ids = lexicon.look_up(dict_encoded.dictionary)
    word_token_ids = interleave(
        in_lexicon,
        lexicon_ids,
        merge_words(rules, dict_encoded.dictionary.filter(~in_lexicon)),
    )
    chunk_token_ids = _concat_lists(
        word_token_ids, dict_encoded.indices.to_numpy(), words.offsets.to_numpy()
    )
    return _concat_lists(chunk_token_ids, chunks.codes, chunks.offsets)


def _slice_arrays(arrays: Iterator[pa.Array], target_size: int) -> Iterator[pa.Array]:
    batches = (pa.record_batch({"value": array}) for array in arrays)
    return (batch["value"] for batch in slice_batches(batches, "value", target_size))


class CorpusTokenizer:
    """A tokenizer loaded from the JSON file at `path`, caching up to `lexicon_words` of the most frequent words in `docs`.

    `encode` and `decode` return column expressions, so they cause no shuffle or column name collisions. They
    work on any DataFrame, including an empty one, and return identical results for identical rows.
    """

    def __init__(
        self,
        docs: DataFrame,
        path: str,
        text_column: str = "text",
        lexicon_words: int = MAX_LEXICON_WORDS,
    ):
        spark = docs.sparkSession
        broadcast_rules = self._rules = spark.sparkContext.broadcast(
            tuple(parse_rules(SharedPath(spark, path).read_text()))
        )
        words = self._frequent_words(
            docs.select(text_or_empty(text_column).alias("text")), lexicon_words
        )
        self._lexicon_name = f"lexicon-{uuid.uuid4().hex}.arrow"
        # Executors added later also fetch this file, so it must outlive the job that uses it.
        lexicon_path = (
            SharedPath(spark, create_session_folder(spark)) / self._lexicon_name
        )
        lexicon_path.create_bytes(
            compute_on_executor(
                words,
                lambda table: _build_lexicon_bytes(
                    BpeRules(*broadcast_rules.value), table
                ),
            )
        )
        spark.sparkContext.addFile(str(lexicon_path))

    def _frequent_words(self, texts: DataFrame, limit: int) -> DataFrame:
        broadcast_rules = self._rules

        def count_partition_words(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rules = BpeRules(*broadcast_rules.value)
            return (
                _count_words(rules, batch["text"])
                for batch in slice_batches(batches, "text", _SLICE_BYTES)
            )

        partial_counts = texts.mapInArrow(
            count_partition_words, "word string, uses bigint"
        ).filter(octet_length("word") <= MAX_ENTRY_BYTES)
        counts = materialize_with_cleanup(
            texts.sparkSession,
            lambda: partial_counts.groupBy("word").agg(F.sum("uses").alias("uses")),
        )
        # A top-k would collect `limit` words per partition. A corpus of n words has fewer than sqrt(2n) distinct frequencies.
        histogram = (
            counts.groupBy("uses")
            .count()
            .orderBy(desc("uses"))
            .limit(limit + 1)
            .collect()
        )
        cumulative_words = accumulate(num_words for _, num_words in histogram)
        cutoff = next(
            (
                frequency
                for (frequency, _), num_words in zip(histogram, cumulative_words)
                if num_words > limit
            ),
            0,
        )
        return counts.filter(col("uses") > cutoff).select("word")

    def encode(self, text_column: str) -> Column:
        """Encode each text as token ids without truncation, recognizing special tokens. Null or blank text gives no ids."""
        broadcast_rules = self._rules
        lexicon_name = self._lexicon_name

        @arrow_udf("array<int>")
        def encode(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
            rules = BpeRules(*broadcast_rules.value)
            lexicon = Lexicon(SparkFiles.get(lexicon_name))
            return (
                encode_texts(rules, lexicon, texts)
                for texts in _slice_arrays(arrays, _SLICE_BYTES)
            )

        # Mark the UDF nondeterministic so that the optimizer does not re-evaluate it for every reference to its result.
        return encode.asNondeterministic()(text_or_empty(text_column))

    def decode(self, ids_column: str) -> Column:
        """Decode each list of ids to space-separated tokens. Null and unknown ids are skipped; empty input gives ''."""
        broadcast_rules = self._rules

        @arrow_udf("string")
        def decode(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
            tokens = pa.array(BpeRules(*broadcast_rules.value).tokens)
            for id_lists in _slice_arrays(arrays, _SLICE_TOKENS):
                ids = id_lists.flatten().fill_null(-1).to_numpy()
                in_vocab = (ids >= 0) & (ids < len(tokens))
                offsets = lengths_to_offsets(in_vocab)[
                    lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
                ]
                yield pc.binary_join(
                    list_array(offsets, tokens.take(ids[in_vocab])), " "
                )

        return decode(ids_column)
