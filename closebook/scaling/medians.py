"""Exact medians and median absolute deviations for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    element_at,
    floor,
    sort_array,
    transform,
)

from closebook.scaling.frames import (
    with_pushdown_barrier,
    repartition_if_large,
    is_large,
)
from closebook.scaling.joins import lookup_join
from closebook.scaling.ordering import with_row_number
from closebook.scaling.scratch import materialize, materialize_with_metric
from closebook.scaling.screens import (
    build_frequent_key_filter,
    get_hashable_keys,
    split,
)

# Groups up to this size are sorted as a single array. The threshold does not affect the result.
SMALL_GROUP_ROWS = 50_000


def _median_rank(row_count: Column) -> Column:
    return floor((row_count + 1) / 2)


def _lower_median(values: Column) -> Column:
    return element_at(sort_array(values), _median_rank(col("group_rows")).cast("int"))


def _medians_from_arrays(
    df: DataFrame, by: Sequence[str], value_col: str, also: Sequence[Column]
) -> DataFrame:
    grouped = repartition_if_large(df, by).groupBy(*by)
    groups = grouped.agg(
        count("*").alias("group_rows"), *also, collect_list(value_col).alias("values")
    )
    deviations = transform("values", lambda x: F.abs(x - col("median")))
    medians = with_pushdown_barrier(
        groups.withColumn("median", _lower_median(col("values"))), ["median"]
    )
    stats = medians.withColumn("median_deviation", _lower_median(deviations)).drop(
        "values"
    )
    return with_pushdown_barrier(stats, ["median_deviation"])


def _medians_from_ranks(
    df: DataFrame, sizes: DataFrame, by: Sequence[str], value_col: str, id_col: str
) -> DataFrame:
    def with_median(groups: DataFrame, measure: Column, output_col: str) -> DataFrame:
        ranked = with_row_number(
            lookup_join(df, groups, by, "inner").withColumn(output_col, measure),
            by,
            [output_col, id_col],
            "_rank",
        )
        median_rows = ranked.filter(col("_rank") == _median_rank(col("group_rows")))
        return materialize(median_rows.select(*groups.columns, output_col))

    medians = with_median(sizes, col(value_col), "median")
    return with_median(
        medians, F.abs(col(value_col) - col("median")), "median_deviation"
    )


def median_and_deviation(
    df: DataFrame,
    by: Sequence[str],
    value_col: str,
    id_col: str,
    small_group_rows: int = SMALL_GROUP_ROWS,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Compute `group_rows`, `median` and `median_deviation` (MAD) of the non-null `value_col` for each group.

    Both statistics use the lower median for even counts. Groups are counted first: small ones are sorted as arrays
    and large ones are ranked across the cluster, with the unique `id_col` as tie-breaker. `df` is scanned several
    times, so materialize it first. Additional aliased aggregates in `also` are included in the result.
    """
    hash_keys = get_hashable_keys(df, by)
    candidates = (
        split(
            df, build_frequent_key_filter(df, hash_keys, small_group_rows), hash_keys
        )[0]
        if is_large(df)
        else df
    )
    sizes = candidates.groupBy(*by).agg(count("*").alias("group_rows"), *also)
    large_groups, large_count = materialize_with_metric(
        sizes.filter(col("group_rows") > small_group_rows), count("*")
    )
    if not large_count:
        return _medians_from_arrays(df, by, value_col, also)
    small_group_stats = _medians_from_arrays(
        lookup_join(df, large_groups, by, "left_anti"), by, value_col, also
    )
    return small_group_stats.unionByName(
        _medians_from_ranks(df, large_groups, by, value_col, id_col)
    )
