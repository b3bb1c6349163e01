"""Queries that apply the corpus operators to the tables in an input folder, using production settings."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    get,
    length,
    lit,
    octet_length,
    size,
)

from closebook.llm.bpe import CorpusTokenizer
from closebook.llm.exact_dedup import find_exact_duplicates, sha256
from closebook.llm.frames import materialize_with_cleanup, text_or_empty
from closebook.llm.jaccard_join import near_duplicate_groups
from closebook.llm.language_id import identify_languages, train_language_model
from closebook.llm.mixing import MixConfig, plan_mix, rotating_weights
from closebook.llm.neighbours import build_index, search
from closebook.llm.quality import QualityModel, quality_score, train_quality_model
from closebook.llm.sharding import assign_shards, shard_for_key
from closebook.llm.substring_dedup import remove_repeated_passages
from closebook.llm.warc import (
    assemble_captures,
    read_records,
    resolve_revisits,
    write_archives,
)
from closebook.scaling.scratch import materialize, create_scratch_folder
from closebook.sources.inputs import input_path

TOKENIZER_FILE = "word_bpe_49k.json"
SHARDS = 24
# Bytes per record in addition to its text: the size of the id.
RECORD_OVERHEAD = 8


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a corpus table: `documents`, `labels`, `embeddings` or `pages`."""
    return spark.read.parquet(input_path(folder, table))


def _in_fold(fold: int, num_folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def standard_mix_config(docs: DataFrame) -> MixConfig:
    """Return the standard config: round-robin weights 5, 2 and 1, 150% of all words, at most two epochs per source."""
    return MixConfig(rotating_weights(docs, (5, 2, 1)), total_share=1.5, max_epochs=2)


def standard_quality_model(spark: SparkSession, folder: str) -> QualityModel:
    """Train the quality model on two thirds of the folder's labels, with `n_chars` as a metadata feature."""
    labels = read_table(spark, folder, "labels").filter(~_in_fold(1, 3))
    return train_quality_model(
        read_table(spark, folder, "documents"), labels, metadata=["n_chars"]
    )


def standard_tokenizer(
    docs: DataFrame, tokenizer_folder: str | None = None
) -> CorpusTokenizer:
    """Load the word-level BPE tokenizer from `tokenizer_folder`, defaulting to the local path in TOKENIZER_DIR."""
    folder = tokenizer_folder or f"file://{Path(os.environ['TOKENIZER_DIR']).resolve()}"
    return CorpusTokenizer(docs, f"{folder}/{TOKENIZER_FILE}")


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 20 approximate nearest neighbours by inner product for every twentieth embedding."""
    embeddings = read_table(spark, folder, "embeddings")
    return search(build_index(embeddings), embeddings.filter("vec_id % 20 = 0"), k=20)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how many words the standard mix samples from each document."""
    docs = read_table(spark, folder, "documents")
    return plan_mix(docs, standard_mix_config(docs))


def token_round_trip(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return each document's token count, with SHA-256 digests of its token ids and decoded text."""
    docs = read_table(spark, folder, "documents")
    tokenizer = standard_tokenizer(docs, tokenizer_folder)
    return docs.select("doc_id", tokenizer.encode("text").alias("ids")).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha256(array_join(col("ids").cast("array<string>"), " ")).alias("ids_sha256"),
        sha256(tokenizer.decode("ids")).alias("decoded_sha256"),
    )


def archive_round_trip(
    spark: SparkSession, folder: str, archive_folder: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, then read back each capture's payload size, digest and revisit target."""
    archive_folder = archive_folder or f"{create_scratch_folder(spark)}/archives"
    write_archives(read_table(spark, folder, "pages"), archive_folder)
    records = read_records(spark, archive_folder, with_payload=False).select(
        "record_id",
        "record_type",
        "concurrent_to",
        "refers_to",
        "fields",
        "payload_bytes",
        "payload_digest",
    )
    captures = materialize_with_cleanup(
        spark, lambda: assemble_captures(materialize(records))
    )

    def extract_page_id(metadata_column: str) -> Column:
        return get(metadata_column, 0)["fields"]["page-id"].cast("bigint")

    return resolve_revisits(captures).select(
        extract_page_id("metadata").alias("page_id"),
        coalesce("original.response.payload_bytes", "response.payload_bytes").alias(
            "payload_bytes"
        ),
        coalesce("original.response.payload_digest", "response.payload_digest").alias(
            "payload_digest"
        ),
        "response.record_type",
        extract_page_id("original.metadata").alias("refers_to"),
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shard and slot among 24 equally weighted shards, and its shard after adding a 25th."""
    text = text_or_empty("text")
    records = read_table(spark, folder, "documents").select(
        "doc_id",
        (octet_length(text).cast("bigint") + RECORD_OVERHEAD).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("key").alias("law"),
    )
    assigned = assign_shards(records, "doc_id", [1] * SHARDS)
    return assigned.withColumn(
        "grown_shard", shard_for_key(col("doc_id"), [1] * (SHARDS + 1))
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents using five-word shingles and a Jaccard similarity threshold of 0.8."""
    return near_duplicate_groups(read_table(spark, folder, "documents")).drop(
        "text_hash"
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score, predicted label, and whether it was held out of training."""
    docs = read_table(spark, folder, "documents")
    docs = docs.withColumn(
        "n_chars", coalesce("n_chars", length(text_or_empty("text")))
    )
    score = quality_score(docs, standard_quality_model(spark, folder))
    scored = docs.select(
        "doc_id", _in_fold(1, 3).alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace differences, and identify the document to keep in each group."""
    duplicates = find_exact_duplicates(read_table(spark, folder, "documents"))
    return duplicates.select(
        "doc_id", "keep_id", "group_size", "kept", col("digest").alias("text_sha256")
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words that duplicate an earlier 20-word window, and hash the remaining text."""
    cleaned = remove_repeated_passages(
        read_table(spark, folder, "documents"), window=20
    )
    return cleaned.select(
        "doc_id", "n_words", "n_removed", sha256(col("kept_text")).alias("kept_sha256")
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained on three quarters of the documents."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "text", "lang", _in_fold(2, 4).alias("held_out")
    )
    predictions = identify_languages(
        docs, train_language_model(docs.filter("NOT held_out"))
    )
    return predictions.select(
        "doc_id",
        "held_out",
        col("prediction.language").alias("lang_pred"),
        "prediction.score",
    )
