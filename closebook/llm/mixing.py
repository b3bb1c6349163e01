"""Mix sources according to target weights, with exact word budgets.

Each document gets a pseudorandom hash key. Within a source, the keys are split into ranges that are sorted in
parallel; adding the totals of the preceding ranges to each range's cumulative sum gives the source-wide cumulative
sum. A source is repeated for as many full epochs as fit in its budget, and the last epoch is truncated where the
cumulative sum reaches the remaining budget.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    call_function,
    col,
    count_if,
    explode,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    regexp_count,
    sequence,
    shiftright,
    split,
    struct,
    when,
    xxhash64,
)

from closebook.llm.frames import WHITE_SPACE, text_or_empty
from closebook.scaling.joins import lookup_join
from closebook.scaling.ordering import with_row_number
from closebook.scaling.scratch import materialize


@dataclass(frozen=True)
class MixConfig:
    """Configuration for source mixing.

    `weights` has the columns `source` and `weight`; a source without a positive weight contributes nothing. The
    mix is `total_share` times as large as the corpus, and no source is used more than `max_epochs` times.
    """

    weights: DataFrame
    total_share: float = 1.0
    max_epochs: float = 1.0
    seed: int = 0


def rotating_weights(
    docs: DataFrame, pattern: Sequence[float], source_column: str = "source"
) -> DataFrame:
    """Assign the weights in `pattern` round-robin to the sources, sorted by code point with nulls last."""
    sources = docs.select(col(source_column).alias("source")).distinct()
    ranked_sources = with_row_number(sources, [], [asc_nulls_last("source")], "rank")
    pattern_index = ((col("rank") - 1) % len(pattern)).cast("int")
    return ranked_sources.select(
        "source",
        get(lit([float(weight) for weight in pattern]), pattern_index).alias("weight"),
    )


def compute_source_targets(source_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Return `source`, `source_size` and `target`, redistributing any budget above a source's epoch cap by weight."""
    weights = config.weights.groupBy("source").agg(
        F.max(col("weight").cast("double")).alias("weight")
    )
    sources = materialize(
        lookup_join(source_sizes, weights, ["source"]).withColumn(
            "weight", greatest("weight", lit(0.0))
        )
    )
    weight = col("weight")
    cap = col("source_size") * float(config.max_epochs)
    allocation, prev_num_capped = lit(0.0), -1
    while True:
        is_capped = allocation > cap
        num_capped, remaining_budget, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum("source_size") * float(config.total_share)
            - F.sum(when(is_capped, cap).otherwise(0.0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return sources.select(
                "source", "source_size", least(allocation, cap).alias("target")
            )
        allocation = weight * remaining_budget / uncapped_weight
        prev_num_capped = num_capped


def _compute_doc_sizes(
    docs: DataFrame, seed: int, id_column: str, text_column: str, source_column: str
) -> DataFrame:
    doc_id = col(id_column).cast("bigint")
    text = text_or_empty(text_column)
    return docs.select(
        doc_id.alias("doc_id"),
        col(source_column).alias("source"),
        regexp_count(text, lit(f"[^{WHITE_SPACE}]+")).cast("bigint").alias("size"),
        xxhash64(lit(seed), doc_id, text).alias("key"),
        struct("*").alias("row"),
    )


def _with_sampled_word_counts(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    # Use several ranges per shuffle partition to avoid skew from a dominant source. The count does not affect results.
    range_bits = (
        int(
            doc_sizes.sparkSession.conf.get("spark.sql.shuffle.partitions")
        ).bit_length()
        + 2
    )
    key_range = struct("source", shiftright("key", 64 - range_bits).alias("number"))
    ranged_docs = doc_sizes.withColumn("key_range", key_range)
    range_totals = materialize(
        ranged_docs.groupBy("source", "key_range").agg(F.sum("size").alias("total"))
    )
    targets = compute_source_targets(
        range_totals.groupBy("source").agg(F.sum("total").alias("source_size")), config
    )
    range_offset = F.sum("total").over(
        Window.partitionBy("source").orderBy("key_range.number")
    ) - col("total")
    ranges = lookup_join(
        range_totals.withColumn("offset", range_offset), targets, ["source"], "inner"
    ).drop("source")

    range_window = (
        Window.partitionBy("key_range")
        .orderBy("key", "doc_id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    preceding_words = col("offset") + F.sum("size").over(range_window) - col("size")
    budget = F.round("target").cast("bigint")
    epoch_size = greatest("source_size", lit(1))
    last_epoch_words = least(
        "size", greatest(budget % epoch_size - preceding_words, lit(0))
    )
    sampled_words = (
        call_function("div", budget, epoch_size) * col("size") + last_epoch_words
    )
    return ranged_docs.join(ranges, "key_range").withColumn("taken", sampled_words)


def plan_mix(
    docs: DataFrame,
    config: MixConfig,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Compute how many words to sample from each document.

    Returns `doc_id`, `size` (in words), `source_size`, `target`, `taken` (words sampled, including repeats) and
    `source` for each input row.

    The words sampled from a source sum to its rounded target. Null or empty text has size 0, a null source is
    treated as a separate source, and rows with null or duplicate ids are treated as ordinary documents. A very long
    document is truncated if the budget runs out within it. Other columns are ignored, and empty input returns no
    rows. The same seed gives the same plan on any cluster.
    """
    doc_sizes = materialize(
        _compute_doc_sizes(
            docs, config.seed, id_column, text_column, source_column
        ).drop("row")
    )
    return _with_sampled_word_counts(doc_sizes, config).select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def mix_sources(
    docs: DataFrame,
    config: MixConfig,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    length_column: str | None = None,
) -> DataFrame:
    """Build the mix described by `plan_mix`, with the columns of `docs` and one row per sampled copy of a document.

    Documents without words are dropped. At most one row per source has its text truncated, after the last word of
    the budget; `length_column`, if given, is then set to the truncated length in characters.
    """
    plan = _with_sampled_word_counts(
        _compute_doc_sizes(docs, config.seed, id_column, text_column, source_column),
        config,
    )
    doc_copies = plan.filter("taken > 0").select(
        "row",
        "size",
        explode(sequence("taken", lit(1), -col("size"))).alias("words_left"),
    )
    row = col("row")
    words_with_whitespace = split(
        row[text_column], f"(?<=[^{WHITE_SPACE}])(?=[{WHITE_SPACE}])"
    )
    prefix = array_join(
        F.slice(words_with_whitespace, 1, col("words_left").cast("int")), ""
    )
    truncated = row.withField(text_column, prefix)
    if length_column:
        truncated = truncated.withField(
            length_column, length(prefix).cast(docs.schema[length_column].dataType)
        )
    return doc_copies.select(
        inline(array(when(col("words_left") < col("size"), truncated).otherwise(row)))
    )
