"""Tests for rendezvous hashing: weighted distribution, stability and slot assignment."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from closebook.llm.sharding import assign_shards, shard_for_key, write_shards
from tests.llm.corpus import create_documents_df
from tests.support.tables import sort_rows, collect_sorted_rows

NUM_KEYS = 40_000


def collect_shard_assignments(spark, *layouts):
    columns = [
        shard_for_key(col("id"), weights).alias(f"layout_{n}")
        for n, weights in enumerate(layouts)
    ]
    return collect_sorted_rows(spark.range(NUM_KEYS).select(*columns))


def test_shard_sizes_are_proportional_to_weights(spark):
    counts = Counter(collect_shard_assignments(spark, [1, 0, 2.5, 6.5]))
    assert [counts[shard,] / NUM_KEYS for shard in range(4)] == pytest.approx(
        [0.1, 0, 0.25, 0.65], abs=0.01
    )


def test_adding_or_removing_shard_moves_only_its_records(spark):
    rows = collect_shard_assignments(spark, [1] * 7, [1] * 8, [1, 1, 1, 0, 1, 1, 1])
    destinations = [after_add for shard, after_add, _ in rows if after_add != shard]
    assert set(destinations) == {7}
    assert len(destinations) / NUM_KEYS == pytest.approx(1 / 8, abs=0.01)
    assert all(
        (shard == 3) == (after_remove != shard) for shard, _, after_remove in rows
    )


def test_slots_are_contiguous_and_independent_of_partitioning(
    spark, as_on_a_cluster, tmp_path
):
    rows = [
        *((n, "text") for n in range(300)),
        (None, None),
        (None, ""),
        (7, "text"),
        (7, "long " * 100_000),
    ]
    docs = create_documents_df(spark, rows).withColumn("slot", lit("replaced"))
    sharded_df = assign_shards(docs, "doc_id", [1, 1, 3])
    actual = collect_sorted_rows(sharded_df, "doc_id", "text", "shard", "slot", "rank")
    assert [(*row[:2], row[4]) for row in actual] == sort_rows(
        (*row, "extra") for row in rows
    )
    shard_sizes = Counter(row[2] for row in actual)
    assert sorted(row[2:4] for row in actual) == [
        (shard, slot) for shard in range(3) for slot in range(shard_sizes[shard])
    ]

    write_shards(
        assign_shards(docs.repartition(5), "doc_id", [1, 1, 3]),
        str(tmp_path / "shards"),
    )
    assert (
        collect_sorted_rows(
            spark.read.parquet(str(tmp_path / "shards")),
            "doc_id",
            "text",
            "shard",
            "slot",
            "rank",
        )
        == actual
    )


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(create_documents_df(spark, []), "doc_id", [1]).isEmpty()


@pytest.mark.parametrize("weights", [[], [0, 0], [1, -1], [1, float("nan")]])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError):
        shard_for_key(lit(1), weights)
