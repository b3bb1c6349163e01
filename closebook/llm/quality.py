"""Document quality scoring with a factorisation machine over hashed words, text statistics and metadata."""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    broadcast,
    col,
    lit,
    log1p,
    octet_length,
    pmod,
    rint,
    signum,
    struct,
    xxhash64,
)
from pyspark.sql.types import NumericType

from closebook.llm.arrays import (
    slice_batches,
    list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    count_values,
)
from closebook.llm.factorisation_machine import (
    FactorisationMachine,
    SparseRows,
    fit_factorisation_machine,
)
from closebook.llm.fitting import compute_on_executor, hash_sample
from closebook.llm.frames import text_or_empty
from closebook.llm.words import TokenizedTexts, rolling_hashes, split_words
from closebook.scaling.scratch import materialize

WORD_BITS = 16
METADATA_BUCKETS = 1024

# Word shapes whose frequencies are used as features: lowercase, capitalised, uppercase, ending a sentence,
# ending a clause, containing a digit, containing consecutive punctuation, and entirely non-alphanumeric.
_WORD_SHAPE_PATTERNS = (
    r"^\p{Ll}+$",
    r"^\p{Lu}\p{Ll}",
    r"^\p{Lu}{2}",
    r"[\pL\pN][.!?]$",
    r"[\pL\pN][,;:]$",
    r"[0-9]",
    r"[[:punct:]]{2}",
    r"^[^\pL\pN]+$",
)
_NUM_STATISTICS = len(_WORD_SHAPE_PATTERNS) + 6
_FIRST_METADATA_COLUMN = 2**WORD_BITS + _NUM_STATISTICS
_SLICE_BYTES = 4 << 20


class QualityModel(NamedTuple):
    """A fitted factorisation machine and the names of the metadata columns that it uses in addition to the text."""

    machine: FactorisationMachine
    metadata: tuple[str, ...]


def _compute_text_statistics(
    texts: pa.Array, words: TokenizedTexts, hashes: np.ndarray, row_idx: np.ndarray
) -> np.ndarray:
    """Return one row of statistics per text, each scaled to [-1, 1]."""
    word_counts = np.maximum(np.diff(words.offsets), 1)

    def word_fraction(selection: np.ndarray) -> np.ndarray:
        return np.bincount(row_idx[selection], minlength=len(texts)) / word_counts

    def duplicate_ngram_fraction(n: int) -> np.ndarray:
        starts = words.window_starts(n)
        keys = np.sort(
            row_idx[starts] << 32
            | (rolling_hashes(hashes, starts, n) >> 32).astype(np.int64)
        )
        return (
            np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=len(texts))
            / word_counts
        )

    shape_masks = [
        pc.match_substring_regex(words.vocabulary, pattern)
        for pattern in _WORD_SHAPE_PATTERNS
    ]
    bigram_starts = words.window_starts(2)
    statistics = [
        *(
            word_fraction(mask.to_numpy(zero_copy_only=False)[words.codes])
            for mask in shape_masks
        ),
        word_fraction(
            bigram_starts[words.codes[bigram_starts] == words.codes[bigram_starts + 1]]
        ),
        duplicate_ngram_fraction(1),
        duplicate_ngram_fraction(3),
        pc.count_substring(texts, "\n").to_numpy() / word_counts,
        pc.utf8_length(texts).to_numpy() / word_counts / 20,
        np.log2(word_counts) / 20,
    ]
    return 2 * np.sqrt(np.minimum(np.column_stack(statistics), 1)) - 1


def document_features(texts: pa.Array, metadata: pa.ListArray) -> SparseRows:
    """Build sparse features per text: L2-normalised word frequencies, text statistics and one-hot `metadata`."""
    words, num_rows = split_words(texts), len(texts)
    hashes = words.hashes()[0]
    row_idx = offsets_to_parent_indices(words.offsets).astype(np.int64)
    keys, counts = count_values(
        row_idx << WORD_BITS | (hashes >> (64 - WORD_BITS)).astype(np.int64)
    )
    word_rows = keys >> WORD_BITS
    metadata_columns = metadata.flatten().to_numpy()
    feature_groups = (
        (
            word_rows,
            keys & (2**WORD_BITS - 1),
            np.sqrt(counts / np.diff(words.offsets)[word_rows]),
        ),
        (
            np.repeat(np.arange(num_rows), _NUM_STATISTICS),
            np.tile(2**WORD_BITS + np.arange(_NUM_STATISTICS), num_rows),
            _compute_text_statistics(texts, words, hashes, row_idx).ravel(),
        ),
        (
            offsets_to_parent_indices(metadata.offsets.to_numpy()),
            metadata_columns,
            np.ones(len(metadata_columns)),
        ),
    )
    return SparseRows(num_rows, *map(np.concatenate, zip(*feature_groups)))


def _metadata_feature_indices(docs: DataFrame, column_names: Sequence[str]) -> Column:
    """Hash each metadata value to a feature index. Numbers are binned on a log scale; null is its own category."""
    features = []
    for position, name in enumerate(column_names):
        value = col(name)
        if isinstance(docs.schema[name].dataType, NumericType):
            value = signum(value) * rint(log1p(F.abs(value.cast("double"))))
        bucket = pmod(xxhash64(value.cast("string")), lit(METADATA_BUCKETS))
        features.append(bucket + _FIRST_METADATA_COLUMN + position * METADATA_BUCKETS)
    return array(*features).cast("array<bigint>")


def _sample_labelled_rows(
    docs: DataFrame, labels: DataFrame, max_examples: int, max_bytes: int, seed: int
) -> DataFrame:
    """Sample labelled rows deterministically, selecting by id and size to avoid shuffling unsampled text."""
    sampled_labels = materialize(
        hash_sample(
            labels.join(docs, "doc_id", "left_semi"),
            "doc_id",
            max_examples,
            f"fit {seed}",
        )
    )
    sizes = (
        docs.join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id")
        .agg(F.max(octet_length("text")).alias("size"))
    )
    candidates = (
        sizes.filter(col("size") <= max_bytes)
        .orderBy(xxhash64("doc_id"), "doc_id")
        .collect()
    )
    cumulative_bytes = accumulate(row.size for row in candidates)
    selected_ids = [
        (row.doc_id,)
        for row, total in zip(candidates, cumulative_bytes)
        if total <= max_bytes
    ]
    selected_labels = sampled_labels.join(
        docs.sparkSession.createDataFrame(selected_ids, "doc_id bigint"), "doc_id"
    )
    examples = docs.join(broadcast(selected_labels), "doc_id").groupBy(
        "doc_id", "label"
    )
    return examples.agg(F.max(struct("text", "metadata")).alias("example")).select(
        "doc_id", "label", "example.*"
    )


def _featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text", _SLICE_BYTES):
        x = document_features(batch["text"], batch["metadata"])
        row_order = np.argsort(x.rows, kind="stable")
        offsets = lengths_to_offsets(np.bincount(x.rows))
        columns = list_array(offsets, x.columns[row_order].astype(np.int32))
        values = list_array(offsets, x.values[row_order].astype(np.float32))
        yield batch.select(["doc_id", "label"]).append_column(
            "columns", columns
        ).append_column("values", values)


def _fit_model_params(width: int, rank: int, seed: int, examples: pa.Table) -> tuple:
    table = examples.sort_by("doc_id")
    columns = table["columns"].combine_chunks()
    values = table["values"].combine_chunks()
    x = SparseRows(
        len(table),
        columns.value_parent_indices().to_numpy(),
        columns.flatten().to_numpy(),
        values.flatten().to_numpy(),
    )
    return tuple(
        fit_factorisation_machine(x, table["label"].to_numpy(), width, rank, seed)
    )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    rank: int = 8,
    max_examples: int = 10_000,
    max_sample_bytes: int = 64 << 20,
    seed: int = 0,
) -> QualityModel:
    """Fit on a hash sample of at most `max_examples` labelled documents and `max_sample_bytes` of untruncated text.

    `labels` maps ids to 0 or 1. Null ids and labels are ignored, conflicting labels are averaged, and examples are
    deduplicated by id. With no training examples, the model scores every document 0.5.
    """
    doc_id = col(id_column).cast("bigint").alias("doc_id")
    inputs = docs.select(
        doc_id,
        text_or_empty(text_column).alias("text"),
        _metadata_feature_indices(docs, metadata).alias("metadata"),
    )
    valid_labels = labels.select(
        doc_id, col(label_column).cast("double").alias("label")
    ).dropna()
    valid_labels = valid_labels.groupBy("doc_id").agg(avg("label").alias("label"))
    examples = _sample_labelled_rows(
        inputs, valid_labels, max_examples, max_sample_bytes, seed
    ).mapInArrow(
        _featurise,
        "doc_id bigint, label double, columns array<int>, values array<float>",
    )
    num_features = _FIRST_METADATA_COLUMN + len(metadata) * METADATA_BUCKETS
    parameters = compute_on_executor(
        examples, partial(_fit_model_params, num_features, rank, seed)
    )
    return QualityModel(FactorisationMachine(*parameters), tuple(metadata))


def quality_score(
    docs: DataFrame, model: QualityModel, text_column: str = "text"
) -> Column:
    """Return a column for `docs` with the probability of label 1, predicted from the full text and metadata.

    Null text is scored as an empty string, and null metadata is its own category. Identical rows get identical
    scores, and no other columns are read.
    """
    broadcast_params = docs.sparkSession.sparkContext.broadcast(tuple(model.machine))

    @arrow_udf("double")
    def score(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        classifier = FactorisationMachine(*broadcast_params.value)
        batches = (
            pa.record_batch(list(pair), ["text", "metadata"]) for pair in columns
        )
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            yield pa.array(
                classifier.probabilities(
                    document_features(batch["text"], batch["metadata"])
                )
            )

    return score(
        text_or_empty(text_column), _metadata_feature_indices(docs, model.metadata)
    )


def drop_low_quality(
    docs: DataFrame,
    model: QualityModel,
    threshold: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that score at least `threshold`, unchanged and without a shuffle."""
    return docs.filter(quality_score(docs, model, text_column) >= threshold)
