"""Test that the distributed primitives match a single global sort and spread hot keys across tasks."""

from collections import Counter, defaultdict
from itertools import accumulate
from random import Random
from statistics import median_low
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor

from closebook.filesystem import SharedPath
from closebook.scaling.frames import run_concurrently
from closebook.scaling.graphs import connected_components, resolve_roots
from closebook.scaling.joins import lookup_join
from closebook.scaling.medians import median_and_deviation
from closebook.scaling.ordering import (
    block_offsets,
    with_row_number,
    with_previous,
    with_running_total,
)
from closebook.scaling.scratch import materialize, create_scratch_folder, scratch_scope
from tests.support.tables import create_df, sort_rows, collect_sorted_rows

SCHEMA = {"key": "string", "id": "bigint", "value": "bigint"}


@pytest.fixture(scope="module")
def groups():
    """Return rows grouped by key and ordered by ID. One hot key holds about half the rows, and one key is null."""
    rng, rows_by_key = Random(0), defaultdict(list)
    for row_id in range(600):
        key = rng.choice(["hot"] * 12 + [None, *"abcdefghijk"])
        rows_by_key[key].append((key, row_id, rng.randrange(30)))
    return {**rows_by_key, "alone": [("alone", 600, 5)]}


@pytest.fixture
def skewed(spark, groups):
    return create_df(spark, SCHEMA, [row for rows in groups.values() for row in rows])


def test_row_numbers_are_consecutive_across_partitions(skewed, groups, as_on_a_cluster):
    result = with_row_number(skewed, ["key"], [desc("value"), "id"], "rank")
    sorted_groups = (
        sorted(rows, key=lambda row: (-row[2], row[1])) for rows in groups.values()
    )
    assert collect_sorted_rows(result) == sort_rows(
        (*row, rank) for rows in sorted_groups for rank, row in enumerate(rows, 1)
    )
    assert len(result.inputFiles()) > 2


@pytest.mark.parametrize("block_sizes", [[25], [200, 50, 5]])
def test_previous_rows_are_found_across_blocks(skewed, groups, block_sizes):
    result = with_previous(
        skewed,
        ["key"],
        ["id"],
        [floor(col("id") / size) for size in block_sizes],
        ["id"],
    )
    pairs_by_group = (zip(rows, [None, *rows]) for rows in groups.values())
    expected = sort_rows(
        (row[1], previous and (previous[1],))
        for pairs in pairs_by_group
        for row, previous in pairs
    )
    assert collect_sorted_rows(result, "id", "previous") == expected


def test_running_totals_accumulate_across_nested_blocks(skewed, groups):
    blocks_df = skewed.selectExpr("*", "id div 100 AS coarse", "id div 10 AS fine")
    offsets = block_offsets(blocks_df, ["key"], ["coarse", "fine"], "value")
    totals = (
        zip([row[1] for row in rows], accumulate(row[2] for row in rows))
        for rows in groups.values()
    )
    expected = sort_rows(pair for pairs in totals for pair in pairs)
    assert (
        collect_sorted_rows(
            with_running_total(blocks_df, offsets, ["id"], "value", "so_far"),
            "id",
            "so_far",
        )
        == expected
    )


@pytest.mark.parametrize("small_group_rows", [0, 100, 1000])
def test_medians_are_independent_of_group_size_threshold(
    skewed, groups, as_on_a_cluster, small_group_rows
):
    expected = []
    for key, rows in groups.items():
        median = median_low(row[2] for row in rows)
        expected.append(
            (key, len(rows), median, median_low(abs(row[2] - median) for row in rows))
        )
    assert collect_sorted_rows(
        median_and_deviation(skewed, ["key"], "value", "id", small_group_rows)
    ) == sort_rows(expected)


def test_filter_on_deviation_does_not_repeat_sorts(skewed, plan_of):
    medians = median_and_deviation(skewed, ["key"], "value", "id").filter(
        "median_deviation > 0"
    )
    assert plan_of(medians).count("sort_array") == 2


def test_resolve_roots_follows_deep_chains_and_detects_cycles(spark):
    chain = [(node, node + 1) for node in range(70)]
    cycles = [(100, 100), (101, 102), (102, 103), (103, 101), (104, 101)]
    roots = resolve_roots(
        create_df(spark, {"node": "int", "parent": "int"}, chain + cycles)
    )
    assert collect_sorted_rows(roots) == [
        (*edge, 70, 70 - edge[0]) for edge in chain
    ] + [(*edge, None, None) for edge in cycles]


def test_connected_components_of_long_path_and_star_graph(spark):
    path = Random(0).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((150, leaf) for leaf in range(100, 200)),
        (500, 500),
    ]
    components = connected_components(create_df(spark, {"a": "int", "b": "int"}, edges))
    assert Counter(component for _, component in collect_sorted_rows(components)) == {
        0: 40,
        100: 100,
    }


def test_lookup_join_allows_skew_optimization_between_aggregations(
    spark, as_on_a_cluster, plan_of
):
    df = spark.range(0, 60_000, 1, 12).selectExpr(
        "IF(id % 10 > 0, 0, id) AS key", "sha1(string(id)) AS filler"
    )
    joined = (
        lookup_join(df, df.groupBy("key").count(), ["key"])
        .groupBy("key")
        .agg(F.max("filler"), F.max("count"))
    )
    assert len(joined.collect()) == 6000
    assert "skew=true" in plan_of(joined)


def test_scratch_folder_is_under_shared_checkpoint_dir(spark):
    assert spark.conf.get(
        "spark.checkpoint.dir", spark.sparkContext.getCheckpointDir()
    ) in create_scratch_folder(spark)


def test_scratch_scope_deletes_only_its_own_files(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        (scoped_df,) = run_concurrently(spark, lambda: materialize(spark.range(3)))
        assert scoped_df.count() == 3
    assert [
        SharedPath(spark, df.inputFiles()[0]).exists()
        for df in (unscoped_df, scoped_df)
    ] == [True, False]


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=context))
