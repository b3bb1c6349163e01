"""Row numbers, running totals and lag values for groups that are too large for one task.

A window function sorts each group in a single task. These functions produce the same results by splitting
each group into contiguous blocks and exchanging only per-block summaries between tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from closebook.scaling.frames import repartition_if_large
from closebook.scaling.joins import lookup_join
from closebook.scaling.scratch import materialize


def with_row_number(
    df: DataFrame, by: Sequence[str], order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add `output_col` with the 1-based row number within each `by` group, sorted by `order`.

    Range partitioning on both the group and sort keys distributes a large group evenly. The range bounds
    are sampled, so the partition assignment is materialized before anything is derived from it.
    """
    partitioned = materialize(
        df.repartitionByRange(*by, *order)
        .sortWithinPartitions(*by, *order)
        .withColumns(
            {"_piece": spark_partition_id(), "_position": monotonically_increasing_id()}
        )
    )
    stats = partitioned.groupBy(*by, "_piece").agg(
        count("*").alias("rows"), F.max("_position").alias("last")
    )
    last_row_number = F.sum("rows").over(Window.partitionBy(*by).orderBy("_piece"))
    offsets = stats.select(
        *by, "_piece", (last_row_number - col("last")).alias("_shift")
    )
    row_number = col("_position") + col("_shift")
    return lookup_join(partitioned, offsets, [*by, "_piece"], "inner").select(
        *df.columns, row_number.alias(output_col)
    )


def id_blocks(id_col: str) -> list[Column]:
    """Return nested block keys for a unique bigint: up to 2^20 ids per fine block, 2^22 fine blocks per coarse one."""
    return [shiftright(id_col, 42), shiftright(id_col, 20)]


def with_previous(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    blocks: Sequence[Column | str],
    columns: Sequence[str],
) -> DataFrame:
    """Add `previous`, a struct of `columns` from the preceding row in the `by` group, or null for the first row.

    `blocks` must split each group into nested ranges of consecutive rows, from coarse to fine. The lag is computed
    within the finest block first, and only each block's first and last rows are carried to the next coarser level.
    """
    current = struct(*columns)
    is_boundary = col("_at_an_end")
    rows = df.withColumns({"previous": lit(None), "_at_an_end": lit(True)})
    for depth in reversed(range(len(blocks) + 1)):
        interior_key = when(~is_boundary, xxhash64(*blocks))
        rows = repartition_if_large(
            rows.withColumn("_block", struct(*blocks[:depth], interior_key)),
            [*by, "_block"],
        )
        window = Window.partitionBy(*by, "_block").orderBy(*order)
        lag = F.lag(current).over(window)
        lead = F.lead(current).over(window)
        rows = rows.withColumns(
            {
                "previous": coalesce("previous", lag),
                "_at_an_end": is_boundary & (lag.isNull() | lead.isNull()),
            }
        )
    return rows.drop("_at_an_end", "_block")


def block_offsets(
    df: DataFrame, by: Sequence[str], blocks: Sequence[str], value_col: str
) -> DataFrame:
    """Sum `value_col` per group and finest block as `block_total`, with the total of preceding blocks as `offset`.

    `blocks` names columns that split each group into nested contiguous ranges, from coarse to fine. Each
    window partition holds only the direct children of one block.
    """
    *parent_cols, child_col = blocks
    totals = df.groupBy(*by, *blocks).agg(F.sum(value_col).alias("block_total"))
    running_total = F.sum("block_total").over(
        Window.partitionBy(*by, *parent_cols).orderBy(child_col)
    )
    offsets = totals.withColumn("offset", running_total - col("block_total"))
    if not parent_cols:
        return offsets
    parent_offsets = block_offsets(totals, by, parent_cols, "block_total").select(
        *by, *parent_cols, col("offset").alias("_outer")
    )
    joined = lookup_join(offsets, parent_offsets, [*by, *parent_cols], "inner")
    return joined.withColumn("offset", col("offset") + col("_outer")).drop("_outer")


def with_running_total(
    df: DataFrame,
    offsets: DataFrame,
    order: Sequence[Column | str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add `output_col` with the running total of the non-null `value_col`, including this row and ties in `order`.

    `offsets` comes from `block_offsets`. Rows whose block was filtered out of it are dropped, so a
    caller that needs only some blocks avoids sorting the others.
    """
    block_keys = [column for column in offsets.columns if column in df.columns]
    running_total = F.sum(value_col).over(
        Window.partitionBy(*block_keys).orderBy(*order)
    )
    joined = lookup_join(df, offsets, block_keys, "inner")
    return joined.withColumn(output_col, col("offset") + running_total).drop(
        "offset", "block_total"
    )
