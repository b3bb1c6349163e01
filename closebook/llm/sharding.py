"""Stable assignment of records to weighted shards using rendezvous hashing.

Each shard computes a score from the record's key, and the record goes to the highest-scoring shard. Scores are
independent of the other shards, so adding a shard only moves records into it, and retiring one only moves its own
records. The logarithmic score from Schindelhauer and Schomaker, "Weighted Distributed Hash Tables" (2005), makes
each shard's share of the records proportional to its weight.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    col,
    lit,
    log,
    shiftrightunsigned,
    struct,
    to_json,
    transform,
    xxhash64,
)

from closebook.scaling.ordering import with_row_number


def shard_for_key(key: Column, weights: Sequence[float], seed: int = 0) -> Column:
    """Return the index in `weights` of the shard that owns `key`. A weight of 0 retires a shard.

    Keys are hashed as strings, so widening the key type does not change assignments. Null is treated as a regular key.
    """
    if not any(weights) or not all(0 <= weight < math.inf for weight in weights):
        raise ValueError(
            "shard weights must be finite and not negative, and one must be positive"
        )

    def score_shard(weight: Column, shard: Column) -> Column:
        uniform = (
            shiftrightunsigned(xxhash64(lit(seed), key.cast("string"), shard), 12) + 0.5
        ) / 2.0**52
        return struct((weight / -log(uniform)).alias("score"), shard.alias("shard"))

    return array_max(
        transform(lit([float(weight) for weight in weights]), score_shard)
    )["shard"]


def assign_shards(
    records: DataFrame, key_column: str, weights: Sequence[float], seed: int = 0
) -> DataFrame:
    """Add `shard` and `slot`, the record's contiguous zero-based index within its shard.

    Slots are ordered by a hash of the key, giving each shard a pseudorandom but deterministic read order. Numbering
    is distributed across multiple tasks per shard. Records with the same key, including null, share a shard but get
    distinct slots. Existing `shard` and `slot` columns are replaced and all others pass through. Empty input
    produces empty output.
    """
    key = col(key_column)
    sharded_df = records.select(
        struct("*").alias("record"),
        shard_for_key(key, weights, seed).alias("shard"),
        xxhash64(key.cast("string"), lit(seed)).alias("draw"),
        xxhash64(to_json(struct("*"))).alias("tie_break"),
    )
    ranked_df = with_row_number(sharded_df, ["shard"], ["draw", "tie_break"], "rank")
    passthrough_columns = [
        col("record")[name].alias(name)
        for name in records.drop("shard", "slot").columns
    ]
    return ranked_df.select(
        *passthrough_columns, "shard", (col("rank") - 1).alias("slot")
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write `assign_shards` output to a new directory, partitioned by shard, with consecutive slots in each file."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
