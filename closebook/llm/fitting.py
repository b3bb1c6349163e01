"""Helpers for fitting small models on bounded samples of a large table."""

import pickle
from collections.abc import Callable, Hashable
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

T = TypeVar("T")


def uniform_hash(key: str, salt: str) -> Column:
    """Hash the `key` column to a deterministic value in [0, 1)."""
    return shiftrightunsigned(xxhash64(lit(salt), key), 11) / 2.0**53


def hash_sample(df: DataFrame, unique_key: str, size: int, salt: str) -> DataFrame:
    """Sample the `size` rows with the lowest key hashes.

    Rows are counted first, so that a pre-filter passes only about twice that many to the sort.
    """
    key_hash = uniform_hash(unique_key, salt)
    return (
        df.filter(key_hash * df.count() < 2 * size + 100)
        .orderBy(key_hash, unique_key)
        .limit(size)
    )


def compute_on_executor(df: DataFrame, func: Callable[[pa.Table], T]) -> T:
    """Apply `func` to `df` on an executor and collect only the result. `df` must fit in a single task."""

    def compute_and_pickle(table: pa.Table) -> pa.Table:
        return pa.table({"result": [pickle.dumps(func(table))]})

    results = df.groupBy().applyInArrow(compute_and_pickle, "result binary").collect()
    return pickle.loads(results[0].result) if results else func(df.limit(0).toArrow())


def compute_per_group(
    df: DataFrame, key: str, func: Callable[[pa.Table], T]
) -> dict[Hashable, T]:
    """Apply `func` to each group in parallel, as in `compute_on_executor`. The number of groups must be bounded."""

    def compute_and_pickle(table: pa.Table) -> pa.Table:
        return pa.table(
            {"result": [pickle.dumps((table[key][0].as_py(), func(table)))]}
        )

    return dict(
        pickle.loads(row.result)
        for row in df.groupBy(key)
        .applyInArrow(compute_and_pickle, "result binary")
        .collect()
    )
