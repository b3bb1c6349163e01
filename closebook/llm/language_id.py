"""Language identification using multinomial naive Bayes over hashed character n-grams.

Texts are lower-cased and each run of non-letters is collapsed to one space. Training aggregates n-gram counts
over all labelled texts. The resulting fixed-size matrix of log-probabilities is broadcast and used to score each
batch of texts, represented as a sparse matrix of n-gram counts.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from closebook.llm.arrays import (
    slice_batches,
    lengths_to_offsets,
    run_offsets,
    count_values,
)
from closebook.llm.frames import text_or_empty

UNDETERMINED = "und"

_SLICE_BYTES = 1 << 18
_SPACE = ord(" ")
# A prime near 2^32 divided by the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(2_654_435_761)


class LanguageModel(NamedTuple):
    """A naive Bayes model over n-grams of up to `longest` characters.

    `log_likelihoods` has one row per language and one column per hash bucket.
    """

    languages: list[str]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray
    longest: int
    bucket_bits: int


def _normalise_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' lower-cased code points, with one space around and between words, and each text's length."""
    padded = [f" {text} " for text in texts.to_pylist()]
    starts = lengths_to_offsets(np.fromiter(map(len, padded), np.int64, len(padded)))[
        :-1
    ]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    lookup_table = np.zeros(code_points.max() + 1, np.uint32)
    lookup_table[code_points] = True
    distinct_code_points = np.flatnonzero(lookup_table)
    lookup_table[distinct_code_points] = [
        ord(char.lower()[0]) if char.isalpha() else _SPACE
        for char in map(chr, distinct_code_points)
    ]
    code_points = lookup_table[code_points]
    keep_mask = code_points != _SPACE
    keep_mask[1:] |= code_points[:-1] != _SPACE
    keep_mask[starts] = True
    return code_points[keep_mask], np.add.reduceat(keep_mask, starts, dtype=np.int32)


def _ngram_cells(
    code_points: np.ndarray, rows: np.ndarray, longest: int, bucket_bits: int
) -> np.ndarray:
    """Return a packed (row, bucket) index for each n-gram starting in the first `_SLICE_BYTES` code points."""
    hashes = code_points * _HASH_MULTIPLIER
    cells = []
    for offset in range(longest):
        if offset:
            hashes = (
                (hashes ^ hashes >> 15)[:-1] + code_points[offset:]
            ) * _HASH_MULTIPLIER
        is_valid = rows[offset:] == rows[:-offset] if offset else code_points != _SPACE
        is_valid[_SLICE_BYTES:] = False
        cells.append((rows[offset:] | hashes >> (32 - bucket_bits))[is_valid])
    return np.concatenate(cells)


def ngram_counts(
    texts: pa.Array, longest: int, bucket_bits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse n-gram counts as (row, bucket, count), sorted by row. Texts without letters have no entries.

    Long texts are counted in overlapping slices to bound memory use, so they may have several entries per bucket.
    """
    code_points, lengths = _normalise_code_points(texts)
    cell_dtype = np.uint32 if len(texts) << bucket_bits <= 2**32 else np.uint64
    rows = np.repeat(np.arange(len(texts), dtype=cell_dtype) << bucket_bits, lengths)
    chunks = (
        slice(start, start + _SLICE_BYTES + longest - 1)
        for start in range(0, len(code_points), _SLICE_BYTES)
    )
    chunk_counts = [
        count_values(
            _ngram_cells(code_points[chunk], rows[chunk], longest, bucket_bits)
        )
        for chunk in chunks
    ]
    cells, counts = map(np.concatenate, zip(*chunk_counts))
    return (
        (cells >> bucket_bits).astype(np.intp),
        (cells & (2**bucket_bits - 1)).astype(np.intp),
        counts,
    )


def _corpus_counts(
    examples: DataFrame, languages: list[str], longest: int, bucket_bits: int
) -> np.ndarray:
    def count_partition_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(languages) << bucket_bits, np.int64)
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            language_idx = (
                pc.index_in(batch["language"], pa.array(languages))
                .to_numpy()
                .astype(np.intp)
            )
            rows, buckets, counts = ngram_counts(batch["text"], longest, bucket_bits)
            np.add.at(totals, (language_idx << bucket_bits)[rows] | buckets, counts)
        cells = np.flatnonzero(totals)
        yield pa.record_batch({"cell": cells, "total": totals[cells]})

    partial_counts = examples.mapInArrow(
        count_partition_ngrams, "cell bigint, total bigint"
    )
    total_counts = (
        partial_counts.groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
    )
    counts = np.zeros((len(languages), 2**bucket_bits))
    counts.flat[total_counts["cell"].to_numpy()] = total_counts["total"].to_numpy()
    return counts


def train_language_model(
    docs: DataFrame,
    text_column: str = "text",
    language_column: str = "lang",
    longest: int = 4,
    bucket_bits: int = 17,
    smoothing: float = 0.1,
    max_languages: int = 256,
) -> LanguageModel:
    """Train a model on the full text of every labelled row, including duplicates.

    The model has at most `max_languages` * 2^`bucket_bits` entries, which bounds the data collected to the driver
    and broadcast. Raises `ValueError` if there are more languages. Without labelled rows, the model has no languages.
    """
    examples = docs.select(
        col(language_column).cast("string").alias("language"),
        text_or_empty(text_column).alias("text"),
    ).filter(col("language").isNotNull())
    doc_counts = dict(
        examples.groupBy("language")
        .count()
        .orderBy("language")
        .limit(max_languages + 1)
        .collect()
    )
    if len(doc_counts) > max_languages:
        raise ValueError(f"{language_column} has more than {max_languages} values")
    counts = _corpus_counts(examples, list(doc_counts), longest, bucket_bits)
    # Ignore n-grams unseen in training, as they provide no evidence for any language.
    is_seen = counts.any(axis=0)
    smoothed = counts[:, is_seen] + smoothing
    log_likelihoods = np.zeros(counts.shape, np.float32)
    log_likelihoods[:, is_seen] = np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
    class_counts = np.array(list(doc_counts.values()), np.float64)
    return LanguageModel(
        list(doc_counts),
        np.log(class_counts / class_counts.sum()),
        log_likelihoods,
        longest,
        bucket_bits,
    )


def _classify(model: LanguageModel, texts: pa.Array) -> pa.StructArray:
    language_idx = np.full(len(texts), len(model.languages))
    posterior = np.zeros(len(texts))
    rows, buckets, counts = ngram_counts(texts, model.longest, model.bucket_bits)
    if len(rows) and model.languages:
        starts, counts = run_offsets(rows)[:-1], counts.astype(np.float64)
        log_likelihoods = [
            np.add.reduceat(weights.take(buckets) * counts, starts)
            for weights in model.log_likelihoods
        ]
        log_joint = np.column_stack(log_likelihoods) + model.log_priors
        language_idx[rows[starts]] = log_joint.argmax(axis=1)
        posterior[rows[starts]] = 1 / np.exp(
            log_joint - log_joint.max(axis=1, keepdims=True)
        ).sum(axis=1)
    labels = pa.array([*model.languages, UNDETERMINED]).take(language_idx)
    return pa.StructArray.from_arrays(
        [labels, pa.array(posterior)], ["language", "score"]
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    text_column: str = "text",
    output_column: str = "prediction",
) -> DataFrame:
    """Add or replace `output_column` with a struct of the most likely `language` and its posterior `score`.

    Predictions depend only on the text, which is never truncated. The result is `und` with score 0 if the text is
    null or has no letters, or if the model has no languages. Ties go to the language that sorts first. All rows,
    including duplicates, and their other columns pass through without a shuffle.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    @arrow_udf("language string, score double")
    def classify(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_model = LanguageModel(*broadcast_model.value)
        for batch in slice_batches(
            (pa.record_batch({"text": texts}) for texts in text_batches),
            "text",
            _SLICE_BYTES,
        ):
            yield _classify(local_model, batch["text"])

    return docs.withColumn(output_column, classify(text_or_empty(text_column)))
