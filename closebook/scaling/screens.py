"""Bloom filters that avoid shuffling rows that a join or aggregation cannot affect.

Each filter is stored as a table of 64-bit words. It can return false positives, so the exact join or aggregation
is still required. The number of words is bounded, so every filter is safe to broadcast. The false positive rate
rises beyond a few million keys, but there are never false negatives.
"""

from collections.abc import Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    col,
    count,
    expr,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)

from closebook.scaling.frames import repartition_if_large, is_large, stored_bytes
from closebook.scaling.scratch import materialize

Keys = Sequence[Column | str]

_WORD_BITS = 19
_HASH_BITS = 40
# Hashes are compared one range at a time. With at least this many ranges, an offset within a range fits in an int.
_LEAST_RANGES = 2 ** (_HASH_BITS - 31)
_STORED_BYTES_PER_RANGE = 16 * 2**20
_BATCHES_PER_SORT = 100
# A key is hot if it exceeds this row count within one group of batches sorted together.
_HOT_ROWS_PER_SORT = 1000


def get_hashable_keys(rows: DataFrame, keys: Sequence[str]) -> list[str]:
    """Return the key columns whose equal values hash equally. Filtering on fewer keys only adds false positives."""
    return [
        name
        for name, dtype in rows.dtypes
        if name in keys and "map<" not in dtype and "collate" not in dtype
    ]


def _with_hash(rows: DataFrame, keys: Keys) -> DataFrame:
    return rows.withColumn(
        "_hash", shiftrightunsigned(xxhash64(*keys), 64 - _HASH_BITS)
    )


def _word() -> Column:
    return shiftright("_hash", _HASH_BITS - _WORD_BITS)


def _bits() -> Column:
    """Return the mask of the three bits that a hash sets in its word."""
    return expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
    )


def _build_bloom_filter(hashed: DataFrame, *also: Column) -> DataFrame:
    return hashed.groupBy(_word().alias("_word")).agg(
        bit_or(_bits()).alias("_bits"), *also
    )


def _hash_range_width(*tables: DataFrame) -> int:
    """Return the number of hash values per range, so that larger tables get more ranges rather than larger ones."""
    return 2**_HASH_BITS // max(
        sum(map(stored_bytes, tables)) // _STORED_BYTES_PER_RANGE, _LEAST_RANGES
    )


def _group_hashes_by_range(rows: DataFrame, keys: Keys, width: int) -> GroupedData:
    """Group the key hashes by range, encoded as lists of `offsets` from the range `start`.

    A hash aggregation would keep an entry for nearly every row a task reads. Here a task holds only a few batches
    at a time and shuffles four bytes per row. A list contains each hash at most twice, so hot keys are reduced before
    the shuffle. Their hashes are also emitted in a separate list flagged as `hot`.
    """

    def to_offset_batch(hashes: np.ndarray, is_hot: bool) -> pa.RecordBatch:
        range_ids, offsets = np.divmod(hashes, width)
        ranges, start_indices = np.unique(range_ids, return_index=True)
        offset_lists = pa.ListArray.from_arrays(
            np.append(start_indices, len(offsets)), offsets.astype(np.int32)
        )
        return pa.record_batch(
            {
                "start": ranges * width,
                "offsets": offset_lists,
                "hot": np.full(len(ranges), is_hot),
            }
        )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while hash_arrays := [
            batch["_hash"].to_numpy() for batch in islice(batches, _BATCHES_PER_SORT)
        ]:
            unique_hashes, counts = np.unique(
                np.concatenate(hash_arrays), return_counts=True
            )
            yield to_offset_batch(
                np.repeat(unique_hashes, np.minimum(counts, 2)), is_hot=False
            )
            if counts.max() > _HOT_ROWS_PER_SORT:
                yield to_offset_batch(
                    unique_hashes[counts > _HOT_ROWS_PER_SORT], is_hot=True
                )

    hashes = _with_hash(rows, keys).select("_hash")
    return hashes.mapInArrow(
        encode_batches, "start bigint, offsets array<int>, hot boolean"
    ).groupBy("start")


def build_duplicate_key_filter(rows: DataFrame, keys: Keys) -> DataFrame:
    """Build a Bloom filter of the keys that occur more than once. Only key hashes are shuffled.

    Each word also has `_hot_bits` for its hot keys, if any, and `_share`, the estimated fraction of rows with its keys.
    """
    width = _hash_range_width(rows)

    def find_duplicates(range_key: tuple[pa.Scalar], group: pa.Table) -> pa.Table:
        offsets, counts = np.unique(
            pc.list_flatten(group["offsets"]), return_counts=True
        )
        duplicate_offsets = offsets[counts > 1].astype(np.int64)
        is_hot = np.isin(
            duplicate_offsets, pc.list_flatten(group["offsets"].filter(group["hot"]))
        )
        row_fractions = counts[counts > 1] / counts.sum() * width / 2**_HASH_BITS
        return pa.table(
            {
                "_hash": duplicate_offsets + range_key[0].as_py(),
                "_hot": is_hot,
                "_share": row_fractions,
            }
        )

    duplicates = _group_hashes_by_range(rows, keys, width).applyInArrow(
        find_duplicates, "_hash bigint, _hot boolean, _share double"
    )
    hot_bits = bit_or(when(col("_hot"), _bits()))
    return materialize(
        _build_bloom_filter(
            duplicates, hot_bits.alias("_hot_bits"), F.sum("_share").alias("_share")
        )
    )


def build_shared_key_filter(left: DataFrame, right: DataFrame, keys: Keys) -> DataFrame:
    """Build a Bloom filter of the keys present in both DataFrames. The key types must match."""

    def intersect_hashes(
        range_key: tuple[pa.Scalar], left_group: pa.Table, right_group: pa.Table
    ) -> pa.Table:
        offsets = np.intersect1d(
            *(pc.list_flatten(group["offsets"]) for group in (left_group, right_group))
        )
        return pa.table({"_hash": offsets.astype(np.int64) + range_key[0].as_py()})

    width = _hash_range_width(left, right)
    ranges = _group_hashes_by_range(left, keys, width).cogroup(
        _group_hashes_by_range(right, keys, width)
    )
    return materialize(
        _build_bloom_filter(ranges.applyInArrow(intersect_hashes, "_hash bigint"))
    )


def build_frequent_key_filter(rows: DataFrame, keys: Keys, threshold: int) -> DataFrame:
    """Build a Bloom filter of keys with more than `threshold` rows. Tasks keep one count per word, not per key."""
    word_counts = _with_hash(rows, keys).groupBy(_word().alias("_word")).count()
    return word_counts.filter(col("count") > threshold).selectExpr(
        "_word", "~0L AS _bits"
    )


def split(
    rows: DataFrame, bloom_filter: DataFrame, keys: Keys
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into Bloom filter matches and non-matches. Each scans `rows`, which must not change in between."""
    probed = _with_hash(rows, keys).join(
        broadcast(bloom_filter), _word() == col("_word"), "left"
    )
    is_match = col("_bits").bitwiseAND(_bits()).eqNullSafe(_bits())
    return tuple(
        probed.filter(condition).drop("_hash", *bloom_filter.columns)
        for condition in (is_match, ~is_match)
    )


def split_duplicate_candidates(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[list[DataFrame], DataFrame]:
    """Return the possible duplicates, as DataFrames with disjoint keys, and the rows whose keys are definitely unique.

    Each candidate DataFrame can be aggregated by key with bounded task size. Large ones are repartitioned for this,
    except for rows with hot keys, which are better reduced by map-side partial aggregation.
    """
    bloom_filter = build_duplicate_key_filter(rows, keys)
    candidates, unique_rows = split(rows, bloom_filter, keys)
    false_positive_rate = (bit_count("_bits") / 64) ** 3 / 2**_WORD_BITS
    hit_rate, hot_word_count = bloom_filter.agg(
        F.sum(col("_share") + false_positive_rate), count("_hot_bits")
    ).first()
    candidate_fraction = min(hit_rate or 0, 1)
    if not (hot_word_count and is_large(rows, candidate_fraction)):
        return [
            repartition_if_large(candidates, keys, candidate_fraction, wide=True)
        ], unique_rows
    hot_rows, other_rows = split(
        candidates,
        bloom_filter.selectExpr("_word", "_hot_bits AS _bits").dropna(),
        keys,
    )
    return [
        repartition_if_large(other_rows, keys, candidate_fraction, wide=True),
        hot_rows,
    ], unique_rows


def split_match_candidates(
    rows: DataFrame, table: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into those whose keys may be in `table` and those definitely absent. Matching is null-safe."""
    cast_keys = [
        col(key).try_cast(rows.schema[key].dataType)
        for key in get_hashable_keys(rows, keys)
    ]
    return split(rows, _build_bloom_filter(_with_hash(table, cast_keys)), cast_keys)


def prefilter_for_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter out most rows that an inner join with `table` would drop. Small inputs are returned unchanged."""
    return split_match_candidates(rows, table, keys)[0] if is_large(rows) else rows
