"""Many-to-one joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    struct,
)

from closebook.scaling.frames import repartition_by_size
from closebook.scaling.screens import get_hashable_keys

_ROWS_PER_JOIN_TASK = 200_000


def lookup_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `rows` to a lookup `table` that has one row per key, using null-safe equality.

    There is no broadcast hint: Spark broadcasts `table` only while its size is below
    `spark.sql.autoBroadcastJoinThreshold`, and shuffles both sides otherwise. Adaptive query execution then
    splits a hot key across tasks, but only if the join does not share a shuffle with an upstream or downstream
    aggregation. The null-safe comparison guarantees this because it partitions differently from a `groupBy`.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return rows.join(table.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def partitioned_lookup_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], match_count_col: str
) -> DataFrame:
    """Run an inner lookup join whose task count grows with the number of matches, keeping task size bounded.

    `match_count_col` in `table` holds the number of matching rows per key. Keys that exceed the per-task row limit are
    salted using the rows' other columns. Only the hashes of these hot keys are broadcast; they are fewer than the tasks.
    """
    key_hash = F.hash(*get_hashable_keys(rows, keys))
    salts_needed = ceil(col(match_count_col) / _ROWS_PER_JOIN_TASK).cast("int")
    hot_keys = (
        table.filter(salts_needed > 1)
        .groupBy(key_hash.alias("_hash"))
        .agg(F.max(salts_needed).alias("_pieces"))
    )
    (total_matches,) = table.agg(F.sum(match_count_col)).first()

    def salt_and_repartition(df: DataFrame, salt: Column) -> DataFrame:
        value_cols = [name for name in df.columns if name not in keys]
        salted = (
            df.withColumn("_hash", key_hash)
            .join(broadcast(hot_keys), "_hash", "left")
            .withColumn("_piece", salt)
        )
        # Struct equality is null-safe for the fields, and the leading integer key speeds up sorting.
        keyed = salted.select(
            expr("_hash ^ _piece").alias("_slot"),
            struct(*keys).alias("_key"),
            *value_cols,
        )
        return repartition_by_size(
            keyed, ["_slot", "_key"], total_matches or 0, _ROWS_PER_JOIN_TASK, wide=True
        )

    salt_count = coalesce("_pieces", lit(1))
    salted_rows = salt_and_repartition(
        rows, pmod(F.hash(*get_hashable_keys(rows, rows.columns)), salt_count)
    )
    replicated_table = salt_and_repartition(
        table, explode(sequence(lit(0), salt_count - 1))
    )
    return (
        salted_rows.join(replicated_table, ["_slot", "_key"])
        .select("_key.*", "*")
        .drop("_slot", "_key")
    )
