"""Exact deduplication that handles skew when one text makes up much of the corpus.

Duplicates are aggregated in three stages: within each input partition, within each of `salts` salt buckets,
and then across buckets. Every stage groups by both the full text and its digest. As a result, no task processes
more than a small fraction of a large duplicate group.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    regexp_replace,
    row_number,
    sha2,
    spark_partition_id,
    xxhash64,
)

from closebook.llm.frames import (
    WHITE_SPACE,
    select_id_and_text,
    filter_selected_docs,
    materialize_with_cleanup,
)
from closebook.scaling.joins import lookup_join

NUM_SALTS = 64

# Matches any whitespace run except a single space, which is already normalised.
_IRREGULAR_WHITESPACE_PATTERN = rf"[{WHITE_SPACE}](?:[{WHITE_SPACE}]+|(?<!\x20))"


def sha256(text: Column) -> Column:
    """Return the SHA-256 of the text's UTF-8 bytes as lower-case hex."""
    return sha2(text, 256)


def _aggregate_duplicate_groups(df: DataFrame, salts: int) -> DataFrame:
    # The salt is constant within a partition, so partial aggregation emits one row per partition and text.
    salted = df.withColumn("salt", spark_partition_id() % salts)
    partial_groups = salted.groupBy("digest", "salt", "content").agg(
        F.min("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    return partial_groups.groupBy("digest", "content").agg(
        F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")
    )


def find_exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    salts: int = NUM_SALTS,
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """Assign each row to a group of exact duplicates and flag the row to keep.

    Returns `doc_id`, `keep_id`, `group_size`, `kept`, `digest` (normalised text) and `text_hash` (raw text).

    Texts of any length are compared after collapsing each whitespace run to one space; null is treated as empty.
    Each group keeps its smallest id, or a null id only if it has no other. Exactly one row per group is `kept`,
    even if that row is duplicated. Other columns are ignored, and empty input produces empty output. Collisions
    from a weak `digest` slow the job down but never merge different texts.
    """
    normalised = select_id_and_text(docs, id_column, text_column).select(
        "doc_id",
        xxhash64("text").alias("text_hash"),
        regexp_replace("text", _IRREGULAR_WHITESPACE_PATTERN, " ").alias("content"),
    )
    normalised = normalised.withColumn("digest", digest(col("content")))
    groups = materialize_with_cleanup(
        docs.sparkSession,
        lambda: _aggregate_duplicate_groups(normalised, salts).drop("content"),
    )
    if groups.groupBy("digest").count().filter("count > 1").isEmpty():
        # There are no digest collisions, so join on the digest alone to avoid shuffling the texts again.
        members = lookup_join(normalised.drop("content"), groups, ["digest"], "inner")
    else:
        members = lookup_join(
            normalised,
            _aggregate_duplicate_groups(normalised, salts),
            ["digest", "content"],
            "inner",
        )
    dedup_keys = [
        name for name in ("doc_id", "digest", "content") if name in members.columns
    ]
    is_first_occurrence = (
        row_number().over(Window.partitionBy(*dedup_keys).orderBy("text_hash")) == 1
    )
    is_kept = col("doc_id").eqNullSafe(col("keep_id")) & is_first_occurrence
    return members.select(
        "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "digest", "text_hash"
    )


def drop_exact_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Return the rows of `docs` that `find_exact_duplicates` flags as `kept`, with all columns unchanged."""
    return filter_selected_docs(
        docs,
        find_exact_duplicates(docs, id_column, text_column).filter("kept"),
        id_column,
        text_column,
    )
