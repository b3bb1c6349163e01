"""Exact inner product reranking of a block of indexed vectors against a block of queries."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from closebook.llm.arrays import concat_ranges, run_offsets

MATCHES_SCHEMA = "query_id bigint, vec_id bigint, score double, part int"

_QUERY_BATCH_SIZE = 256


class _VectorBatch(NamedTuple):
    ids: np.ndarray
    values: np.ndarray


def vectors_to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty array of equal-length vectors to a float64 matrix with one row per vector."""
    combined = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return combined.flatten().cast(pa.float64()).to_numpy().reshape(len(combined), -1)


def _to_vector_batch(table: pa.Table) -> _VectorBatch:
    return _VectorBatch(table["id"].to_numpy(), vectors_to_matrix(table["vector"]))


def _iter_partition_probes(
    queries: pa.Table, sorted_parts: np.ndarray
) -> Iterator[tuple[np.ndarray, slice]]:
    """For each partition, yield the indices of the queries that probe it and the slice of its rows."""
    if "parts" not in queries.column_names:
        yield np.arange(len(queries)), slice(0, len(sorted_parts))
        return
    probes = queries["parts"].combine_chunks()
    query_idx = probes.value_parent_indices().to_numpy()
    probed_parts = probes.flatten().to_numpy()
    for start, end in pairwise(run_offsets(sorted_parts)):
        yield query_idx[probed_parts == sorted_parts[start]], slice(start, end)


def _select_candidates(
    queries: _VectorBatch,
    points: _VectorBatch,
    partition_probes: Iterator[tuple[np.ndarray, slice]],
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and point indices of the pairs that may be in each query's top `k`.

    Rounding error in a matrix product varies by position, so scores are compared with a tolerance.
    """
    tolerance = 1e-12 * np.abs(queries.values).sum(axis=1) * np.abs(points.values).max()
    top_scores = np.full((len(queries.ids), k), -np.inf)
    candidates = []
    for query_rows, part_slice in partition_probes:
        ids_differ = queries.ids[query_rows, None] != points.ids[part_slice]
        approx_scores = np.where(
            ids_differ,
            queries.values[query_rows] @ points.values[part_slice].T,
            -np.inf,
        )
        top_scores[query_rows] = np.partition(
            np.hstack((top_scores[query_rows], approx_scores)), -k, axis=1
        )[:, -k:]
        query_idx, point_idx = np.nonzero(
            ids_differ
            & ~(
                approx_scores < top_scores[query_rows, :1] - tolerance[query_rows, None]
            )
        )
        candidates.append(
            (
                query_rows[query_idx],
                part_slice.start + point_idx,
                approx_scores[query_idx, point_idx],
            )
        )
    query_idx, point_idx, approx_scores = map(np.concatenate, zip(*candidates))
    is_candidate = ~(approx_scores < top_scores[query_idx, 0] - tolerance[query_idx])
    return query_idx[is_candidate], point_idx[is_candidate]


def _compute_inner_products(
    queries: _VectorBatch,
    query_idx: np.ndarray,
    points: _VectorBatch,
    point_idx: np.ndarray,
) -> np.ndarray:
    """Compute inner products, summing in component order so that identical vectors get identical scores."""
    scores = np.zeros(len(query_idx))
    for query_values, point_values in zip(queries.values.T, points.values.T):
        scores += query_values[query_idx] * point_values[point_idx]
    return scores


def rerank(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """Return each query's top `k` rows as `MATCHES_SCHEMA`, excluding its own id and breaking ties by smaller id.

    Both tables have `id` and `vector` columns. If `queries` has a `parts` column, each query is scored only against
    the rows whose `part` it lists.
    """
    matches = [(np.zeros(0, np.int64), np.zeros(0, np.intp), np.zeros(0))]
    if len(queries) and len(rows):
        rows = rows.sort_by("part")
        points = _to_vector_batch(rows)
        parts = rows["part"].to_numpy()
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            query_slice = queries.slice(start, _QUERY_BATCH_SIZE)
            query_batch = _to_vector_batch(query_slice)
            query_idx, point_idx = _select_candidates(
                query_batch, points, _iter_partition_probes(query_slice, parts), k
            )
            scores = _compute_inner_products(query_batch, query_idx, points, point_idx)
            counts = np.bincount(query_idx)
            top_k = np.lexsort((points.ids[point_idx], -scores, query_idx))[
                concat_ranges(np.zeros_like(counts), counts) < k
            ]
            matches.append(
                (query_batch.ids[query_idx[top_k]], point_idx[top_k], scores[top_k])
            )
    query_id, point_idx, score = map(np.concatenate, zip(*matches))
    return pa.table(
        {
            "query_id": query_id,
            "vec_id": rows["id"].take(point_idx),
            "score": score,
            "part": rows["part"].take(point_idx),
        }
    )
