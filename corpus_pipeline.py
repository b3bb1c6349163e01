"""Pipeline that filters, deduplicates, mixes and encodes raw documents into token IDs.

Each stage takes the Spark session, the previous stage's output and the input directory. Every stage except the
last preserves its input columns, including extra columns of any name. Texts are processed in full regardless of
length, nulls in columns that a stage does not use pass through, and empty input produces empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from closebook.llm.exact_dedup import drop_exact_duplicates
from closebook.llm.frames import materialize_with_cleanup
from closebook.llm.jaccard_join import drop_near_duplicates
from closebook.llm.mixing import mix_sources
from closebook.llm.quality import drop_low_quality
from closebook.llm.queries import (
    read_table,
    standard_quality_model,
    standard_mix_config,
    standard_tokenizer,
)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with a quality score of at least 0.5, including duplicates. Without labels, all are kept.

    Null text is scored as an empty string, and a null `n_chars` is treated as a distinct length value.
    """
    return drop_low_quality(docs, standard_quality_model(spark, sf_dir))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalised text, keeping the row with the lowest ID.

    Null text is treated as empty, null IDs sort last, and identical rows are kept once.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest ID in each group of near-duplicates.

    Rows with no words or a null ID are not grouped and pass through. Identical rows are kept once.
    """
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents with the standard mix, returning one row each time a document is selected.

    Each source's last document is truncated to fit its budget. A null source is treated as a separate source.
    Rows with null or duplicate IDs are eligible, and documents with no words are never selected.
    """
    return mix_sources(docs, standard_mix_config(docs), length_column="n_chars")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates. Null text produces no tokens.

    Returns `doc_id`, `lang`, `source`, `token_ids` and `n_tokens`.
    """
    encoded = docs.select(
        "doc_id",
        "lang",
        "source",
        standard_tokenizer(docs).encode("text").alias("token_ids"),
    )
    return encoded.withColumn("n_tokens", size("token_ids").cast("bigint"))


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("mix", mix),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet for the next."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_with_cleanup(spark, partial(stage, spark, docs, sf_dir))
    return docs
