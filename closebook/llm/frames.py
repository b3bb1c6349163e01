"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    row_number,
    struct,
    to_json,
    xxhash64,
)

from closebook.scaling.scratch import create_scratch_folder, scratch_scope

# Whitespace characters that delimit words, for use inside a regex character class.
WHITE_SPACE = r"\x20\x09-\x0D"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty(column: str) -> Column:
    """Cast the column to a valid UTF-8 string, replacing null with an empty string."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def select_id_and_text(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Select only `doc_id` and a non-null `text`, to avoid name collisions with an operator's own columns."""
    return docs.select(
        col(id_column).cast("bigint").alias("doc_id"),
        text_or_empty(text_column).alias("text"),
    )


def filter_selected_docs(
    docs: DataFrame, selected_keys: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Return one full row of `docs` per (`doc_id`, `text_hash`) in `selected_keys`, even for null or duplicate ids."""

    def build_join_key(doc_id: Column, text_hash: Column) -> Column:
        return struct(
            doc_id.cast("bigint").alias("doc_id"), text_hash.alias("text_hash")
        ).alias("identity")

    keyed_docs = docs.select(
        build_join_key(col(id_column), xxhash64(text_or_empty(text_column))),
        struct("*").alias("row"),
    )
    matched_docs = keyed_docs.join(
        selected_keys.select(build_join_key(col("doc_id"), col("text_hash"))),
        "identity",
        "left_semi",
    )
    dedup_window = Window.partitionBy("identity").orderBy(
        to_json(col("row").dropFields(text_column))
    )
    return (
        matched_docs.withColumn("repeat", row_number().over(dedup_window))
        .filter("repeat = 1")
        .select("row.*")
    )


def materialize_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build_df` in the shared scratch folder and clean up intermediate files.

    Each step's shuffle files are deleted as soon as its table is written. The intermediate tables are deleted
    once the final result is written.
    """
    path = f"{create_scratch_folder(spark)}/rows"
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        with scratch_scope(spark):
            result = build_df()
            result.write.parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(result.schema).parquet(path)
