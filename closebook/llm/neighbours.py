"""Approximate maximum inner product search (MIPS) using learned partitions.

Each vector is stored in the partition that the routers predict as most probable. A query probes several of its most
probable partitions, whose vectors are reranked by exact score. The number of probes is calibrated to the target
recall by running a brute-force search over all rows for a sample of the queries.

At search time, the partitions are concatenated and split into equal-sized buckets (the `shelf` column). Small
partitions share a bucket, which receives each query only once, and a large partition spans many buckets.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    exists,
    explode,
    floor,
    forall,
    greatest,
    inline,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from closebook.llm.arrays import (
    list_array,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)
from closebook.llm.fitting import (
    compute_on_executor,
    compute_per_group,
    hash_sample,
    uniform_hash,
)
from closebook.llm.frames import materialize_with_cleanup
from closebook.llm.reranking import MATCHES_SCHEMA, vectors_to_matrix, rerank
from closebook.llm.router import SAMPLE_ROWS_PER_PART, Router, RouterTree, fit_router
from closebook.scaling.joins import lookup_join
from closebook.scaling.scratch import materialize

# Approximate limit on the number of partition probabilities that a task holds in memory at once.
_MAX_PROBABILITIES_PER_BATCH = 1 << 20
# Oversample by this many rows so that a small sample does not end up empty by chance.
_EXTRA_SAMPLES = 100
# The bucket size is reduced when there would be too few buckets to keep the cluster busy.
_BUCKETS_PER_CORE = 3


class VectorIndex(NamedTuple):
    """The indexed `rows` (`id`, `vector`, `part`), row counts per partition, and routers (None for an empty index)."""

    rows: DataFrame
    dimension: int
    sizes: np.ndarray
    routers: RouterTree | None


def _filter_valid_vectors(
    vectors: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    """Return the rows with a non-null id and a finite, non-zero vector.

    Vectors keep their element type until they are scored, as it is often half the size of a double.
    """
    df = vectors.select(
        col(id_column).cast("bigint").alias("id"), col(vector_column).alias("vector")
    )
    is_finite = forall("vector", lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    return df.filter(
        col("id").isNotNull() & is_finite & exists("vector", lambda x: x != 0)
    )


def _deduplicate_vectors(df: DataFrame, dimension: int) -> DataFrame:
    return (
        df.filter(size("vector") == dimension)
        .groupBy("id")
        .agg(F.max("vector").alias("vector"))
    )


def _route_vectors(
    route_fn: Callable[[np.ndarray], pa.Array], return_type: str, num_classes: int
) -> Column:
    """Apply `route_fn` to the `vector` column, in batches sized for `num_classes` probabilities per vector."""
    batch_size = math.ceil(_MAX_PROBABILITIES_PER_BATCH / num_classes)

    @arrow_udf(return_type)
    def route_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in batches:
            for start in range(0, len(vectors), batch_size):
                yield route_fn(vectors_to_matrix(vectors.slice(start, batch_size)))

    return route_udf("vector")


def _assign_partitions(router: Router | RouterTree, vectors: np.ndarray) -> pa.Array:
    return pa.array(router.homes(vectors), pa.int32())


def _fit_router_params(parts: int, seed: int, sample: pa.Table) -> tuple:
    return tuple(fit_router(vectors_to_matrix(sample["vector"]), parts, seed))


def _fit_routers(
    df: DataFrame, row_count: int, parts: int, sample_rows: int, seed: int
) -> RouterTree:
    """Fit a router tree with the fewest regions that can hold `parts` partitions, using one task per region."""
    max_classes = max(sample_rows // SAMPLE_ROWS_PER_PART, 1)
    num_regions = min(math.ceil(parts / max_classes), max_classes)
    candidates = df.withColumn("draw", uniform_hash("id", f"fit {seed}") * row_count)
    top_sample = (
        candidates.filter(col("draw") < sample_rows + _EXTRA_SAMPLES)
        .orderBy("draw", "id")
        .limit(sample_rows)
    )
    top_router = Router(
        *compute_on_executor(top_sample, partial(_fit_router_params, num_regions, seed))
    )
    candidates = candidates.filter(
        col("draw") < num_regions * sample_rows + _EXTRA_SAMPLES
    )
    candidates = candidates.withColumn(
        "region",
        _route_vectors(partial(_assign_partitions, top_router), "int", num_regions),
    )
    sample_rank = row_number().over(Window.partitionBy("region").orderBy("draw", "id"))
    samples = candidates.withColumn("turn", sample_rank).filter(
        col("turn") <= sample_rows
    )
    params = compute_per_group(
        samples,
        "region",
        partial(_fit_router_params, math.ceil(parts / num_regions), seed),
    )
    return RouterTree(
        top_router.among(sorted(params)),
        [Router(*params[region]) for region in sorted(params)],
    )


def build_index(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    parts: int | None = None,
    sample_rows: int = 10_000,
    seed: int = 0,
) -> VectorIndex:
    """Index all valid rows into about `parts` partitions, by default the square root of the row count.

    Each router is fitted on a hash sample of at most `sample_rows` rows and has at most one class per 32 of them, so
    the two levels hold at most (`sample_rows` / 32) ** 2 partitions. This bounds the data collected and broadcast.

    A row is dropped if its id is null, or if its vector is null, is zero, contains a null or non-finite value, or
    does not have the most common length. Rows are deduplicated by id, keeping the greatest vector. Other columns
    are ignored.
    """
    spark = vectors.sparkSession
    valid_vectors = _filter_valid_vectors(vectors, id_column, vector_column)
    most_common = (
        valid_vectors.groupBy(size("vector").alias("length"))
        .count()
        .orderBy(desc("count"), "length")
        .first()
    )
    if most_common is None:
        return VectorIndex(
            valid_vectors.withColumn("part", lit(0)), 0, np.zeros(0, np.int64), None
        )
    deduplicated = _deduplicate_vectors(valid_vectors, most_common.length)
    row_count = deduplicated.count()
    routers = _fit_routers(
        deduplicated, row_count, parts or math.isqrt(row_count), sample_rows, seed
    )
    partition_id = _route_vectors(
        partial(_assign_partitions, routers), "int", max(routers.parts_per_region)
    )
    indexed = materialize_with_cleanup(
        spark, lambda: deduplicated.withColumn("part", partition_id)
    )
    counts = dict(indexed.groupBy("part").count().collect())
    sizes = np.array(
        [counts.get(part, 0) for part in range(sum(routers.parts_per_region))]
    )
    return VectorIndex(indexed, most_common.length, sizes, routers)


def _select_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return matches.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= k
    )


def _recall_by_probes(index: VectorIndex, queries: pa.Table, k: int) -> np.ndarray:
    """Return recall@k for each number of probed partitions, starting from one."""

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from rerank(queries, pa.Table.from_batches([batch]), k).to_batches()

    ground_truth = _select_top_k(
        index.rows.mapInArrow(brute_force_search, MATCHES_SCHEMA), k
    ).toArrow()
    if not len(ground_truth):
        return np.ones(len(index.sizes))
    probe_rank = np.argsort(
        index.routers.ranking(vectors_to_matrix(queries["vector"])), axis=1
    )
    query_idx = np.searchsorted(
        queries["id"].to_numpy(), ground_truth["query_id"].to_numpy()
    )
    return np.bincount(
        probe_rank[query_idx, ground_truth["part"].to_numpy()],
        minlength=len(index.sizes),
    ).cumsum() / len(ground_truth)


def _assign_buckets(index: VectorIndex, shelf_rows: int) -> DataFrame:
    """Hash each indexed row to one of the buckets that its partition spans."""
    layout = {
        "part": np.arange(len(index.sizes)),
        "start": lengths_to_offsets(index.sizes)[:-1],
        "size": index.sizes,
    }
    with_layout = index.rows.join(
        broadcast(index.rows.sparkSession.createDataFrame(pa.table(layout))), "part"
    )
    position = col("start") + pmod(xxhash64("id"), greatest("size", lit(1)))
    return with_layout.select(
        "id", "vector", "part", floor(position / shelf_rows).alias("shelf")
    )


def _plan_probes(
    routers: RouterTree,
    sizes: np.ndarray,
    shelf_rows: int,
    probes: int,
    k: int,
    queries: np.ndarray,
) -> pa.ListArray:
    """For each query, list the buckets to search (`shelf`) and the partitions to probe in each (`parts`).

    Partitions beyond `probes` are added as needed until the query has more than `k` candidate rows.
    """
    ranking = routers.ranking(queries)
    offsets = lengths_to_offsets(sizes)
    preceding_rows = sizes[ranking].cumsum(axis=1) - sizes[ranking]
    is_probed = np.zeros(ranking.shape, bool)
    np.put_along_axis(
        is_probed,
        ranking,
        (np.arange(len(sizes)) < probes) | (preceding_rows <= k),
        axis=1,
    )
    query_idx, part = np.nonzero(is_probed & (sizes > 0))
    first_bucket = offsets[part] // shelf_rows
    spans = (offsets[part + 1] - 1) // shelf_rows - first_bucket + 1
    query_idx = np.repeat(query_idx, spans)
    part = np.repeat(part, spans)
    bucket = concat_ranges(first_bucket, spans)
    runs = run_offsets(query_idx << 32 | bucket)
    bucket_probes = pa.StructArray.from_arrays(
        [bucket[runs[:-1]], list_array(runs, part.astype(np.int32))], ["shelf", "parts"]
    )
    return list_array(
        lengths_to_offsets(np.bincount(query_idx[runs[:-1]], minlength=len(queries))),
        bucket_probes,
    )


def _search_buckets(
    bucketed_queries: DataFrame, bucketed_vectors: DataFrame, k: int, block_rows: int
) -> DataFrame:
    """Search each bucket with its queries in blocks of about `block_rows`, skipping buckets without queries."""
    block_counts = materialize(
        bucketed_queries.groupBy("shelf").agg(
            ceil(count("*") / block_rows).alias("blocks")
        )
    )

    def group_by_block(df: DataFrame, block: Column) -> GroupedData:
        with_block = lookup_join(df, block_counts, ["shelf"], "inner").withColumn(
            "block", block
        )
        return with_block.drop("blocks").groupBy("shelf", "block")

    query_groups = group_by_block(bucketed_queries, pmod(xxhash64("id"), "blocks"))
    vector_groups = group_by_block(
        bucketed_vectors, explode(sequence(lit(0), col("blocks") - 1))
    )
    return query_groups.cogroup(vector_groups).applyInArrow(
        lambda queries, rows: rerank(queries, rows, k), MATCHES_SCHEMA
    )


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    recall: float = 0.96,
    calibration_queries: int = 256,
    block_rows: int = 8192,
) -> DataFrame:
    """Find the approximate `k` nearest neighbours of each query.

    Returns `query_id`, `rank`, `vec_id`, `score`, `probes` and `measured_recall`.

    The score is the exact inner product in double precision, and ties go to the smaller id. The row with the query's
    own id is excluded; if fewer than `k` others exist, all are returned. Queries that `build_index` would drop
    return no rows, and neither does a search of an empty index. Recall is measured on at most `calibration_queries`
    queries. A task compares up to about `block_rows` queries with as many vectors, regardless of partition skew.
    """
    spark = queries.sparkSession
    if index.routers is None:
        schema = "query_id bigint, rank int, vec_id bigint, score double, probes int, measured_recall double"
        return spark.createDataFrame([], schema)
    valid_queries = _deduplicate_vectors(
        _filter_valid_vectors(queries, id_column, vector_column), index.dimension
    )
    num_parts = len(index.sizes)
    calibration_sample = (
        hash_sample(valid_queries, "id", calibration_queries, "calibrate")
        .toArrow()
        .sort_by("id")
    )
    recalls = _recall_by_probes(index, calibration_sample, k)
    probes = min(int(np.searchsorted(recalls, recall)) + 1, num_parts)

    min_buckets = _BUCKETS_PER_CORE * spark.sparkContext.defaultParallelism
    bucket_rows = min(block_rows, math.ceil(index.sizes.sum() / min_buckets))
    route_fn = partial(_plan_probes, index.routers, index.sizes, bucket_rows, probes, k)
    probe_plan = _route_vectors(
        route_fn, "array<struct<shelf: bigint, parts: array<int>>>", num_parts
    )
    routed = materialize_with_cleanup(
        spark, lambda: valid_queries.withColumn("visits", probe_plan)
    )
    matches = _search_buckets(
        routed.select("id", "vector", inline("visits")),
        _assign_buckets(index, bucket_rows),
        k,
        block_rows,
    )
    nearest = _select_top_k(matches.drop("part"), k).select(
        "query_id", "rank", "vec_id", "score"
    )
    return nearest.withColumns(
        {"probes": lit(probes), "measured_recall": lit(float(recalls[probes - 1]))}
    )
