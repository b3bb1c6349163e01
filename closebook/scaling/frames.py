"""DataFrame helpers that control how a query plan is executed."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial, reduce
from math import ceil
from typing import TypeVar
from urllib.parse import unquote

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from closebook.filesystem import SharedPath

T = TypeVar("T")

# About a million ledger rows. Below this, an extra pass costs more than it saves. Affects performance only.
LARGE_BYTES = 16 * 2**20
# Rows expand to roughly 20x their on-disk size during an aggregation or sort.
_STORED_BYTES_PER_TASK = 4 * 2**20
_MOST_STRETCH = 10
_FILES_MEASURED = 50


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name. All must have the same columns."""
    return reduce(DataFrame.unionByName, dfs)


def combine_single_rows(*dfs: DataFrame) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row. Spark computes the inputs in parallel."""
    unioned = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
    return unioned.selectExpr(
        *(f"any_value(`{name}`, true) AS `{name}`" for name in unioned.columns)
    )


def with_pushdown_barrier(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Block predicate pushdown on `columns` so they are evaluated once per row. The columns move to the end.

    Catalyst pushes a filter below a projection by inlining each column's expression, so an expensive
    parse is repeated for every predicate on its result. It does not push filters through a generator.
    """
    column_list = ", ".join(f"`{name}`" for name in columns)
    return df.selectExpr(
        f"* EXCEPT ({column_list})", f"inline(array(struct({column_list})))"
    )


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan of a few small files across all cores for expensive per-row work. Large scans are unchanged."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    is_small_scan = (
        len(df.inputFiles()) < num_cores and df.rdd.getNumPartitions() <= num_cores
    )
    return df.repartition(num_cores) if is_small_scan else df


def repartition_by_size(
    df: DataFrame,
    keys: Sequence[str],
    size: int,
    size_per_task: int,
    wide: bool = False,
) -> DataFrame:
    """Repartition by `keys`, scaling the partition count with the total `size` to limit the size of each partition.

    Above the shuffle bypass merge threshold, each map task buffers all of its output. For `wide` rows that uses more
    memory than larger partitions do, so the count stays at the threshold until partitions grow `_MOST_STRETCH`-fold.
    """
    sc = df.sparkSession.sparkContext
    num_partitions = size // size_per_task + 1
    if wide:
        threshold = int(
            sc.getConf().get("spark.shuffle.sort.bypassMergeThreshold", "200")
        )
        num_partitions = (
            threshold
            if threshold < num_partitions <= threshold * _MOST_STRETCH
            else num_partitions
        )
    return df.repartition(max(num_partitions, sc.defaultParallelism), *keys)


def stored_bytes(df: DataFrame) -> int:
    """Return the total size of the DataFrame's input files in bytes, estimated from a sample if there are many."""
    files = sorted(df.inputFiles())
    sampled_files = files[:: len(files) // _FILES_MEASURED + 1]
    sizes = (SharedPath(df.sparkSession, unquote(uri)).size() for uri in sampled_files)
    return sum(sizes) * len(files) // max(len(sampled_files), 1)


def is_large(df: DataFrame, share: float = 1) -> bool:
    """Return whether the DataFrame's input size, scaled by the fraction `share`, exceeds `LARGE_BYTES`."""
    return stored_bytes(df) * share > LARGE_BYTES


def repartition_if_large(
    df: DataFrame, keys: Sequence[str], share: float = 1, wide: bool = False
) -> DataFrame:
    """Repartition a large stored table before a high-cardinality aggregation. The keys must not be heavily skewed.

    Spark would otherwise run the partial aggregation in the scan tasks, each holding its entire input in memory.
    `share` is the fraction of stored rows remaining in `df`. See `repartition_by_size` for `wide`.
    """
    size = ceil(stored_bytes(df) * share)
    return (
        repartition_by_size(df, keys, size, _STORED_BYTES_PER_TASK, wide)
        if size > LARGE_BYTES
        else df
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in argument order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
