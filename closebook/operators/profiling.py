"""Approximate profiling of large ledgers using fixed-size, mergeable sketches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    count,
    count_if,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    substring,
    when,
    xxhash64,
)

from closebook.operators.facts import drop_null_periods
from closebook.scaling.joins import lookup_join
from closebook.scaling.scratch import materialize_with_metric
from closebook.schemas import MONEY

# Maps the name of each distinct count to its key columns.
_DISTINCT_COUNTS = {
    "documents": ("document_no",),
    "cost_centers": ("cost_center",),
    "accounts": ("account",),
    "pairs": ("cost_center", "account"),
}
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Amounts below this have at most 15 digits, so they round-trip through a double without precision loss.
_MAX_EXACT_DOUBLE_AMOUNT = 1e13


def _sketch_key(columns: tuple[str, ...]) -> Column:
    """Hash the columns to a numeric key, since the sketch would ignore an empty string."""
    return when(concat(*columns).isNotNull(), xxhash64(*columns))


def estimate_distinct_counts(
    parsed_ledger: DataFrame, sketch_bits: int = 14
) -> DataFrame:
    """Return exact `raw_rows` and approximate distinct counts of the parsed ledger per period, year and `all`.

    A single scan builds HyperLogLog sketches per period, which are merged for the yearly and overall rollups.
    The standard error is about 0.8% with the default size.
    """
    monthly = parsed_ledger.groupBy("period").agg(
        count("*").alias("raw_rows"),
        *(
            hll_sketch_agg(_sketch_key(columns), sketch_bits).alias(name)
            for name, columns in _DISTINCT_COUNTS.items()
        ),
    )
    spans = array_compact(array("period", substring("period", 1, 4), lit("all")))
    return (
        monthly.withColumn("span", explode(spans))
        .groupBy("span")
        .agg(
            F.sum("raw_rows").alias("raw_rows"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in _DISTINCT_COUNTS
            ),
        )
    )


def estimate_size_quantiles(actuals: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Return the exact count and maximum and approximate quantiles of absolute amounts per period and group.

    Each estimate is an observed value with a relative rank error of at most 1 / `accuracy`. The sketch stores
    doubles, so if an estimate is large enough to lose precision, a second scan recovers the exact amount.
    """
    group_keys = ["period", "pnl_group"]
    abs_amounts = (
        drop_null_periods(actuals)
        .select(*group_keys, F.abs("amount").alias("size"))
        .dropna(subset="size")
    )
    as_double = col("size").cast("double")
    quantiles = percentile_approx(as_double, list(_QUANTILES.values()), accuracy)
    estimates, imprecise_count = materialize_with_metric(
        abs_amounts.groupBy(*group_keys).agg(
            count("*").alias("lines"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
            F.max("size").alias("max_size"),
        ),
        count_if(greatest(*_QUANTILES) >= _MAX_EXACT_DOUBLE_AMOUNT),
    )
    if not imprecise_count:
        return estimates.withColumns(
            {name: col(name).cast(MONEY) for name in _QUANTILES}
        )
    exact_amounts = (
        F.min(when(as_double == col(name), col("size"))).alias(name)
        for name in _QUANTILES
    )
    return (
        lookup_join(abs_amounts, estimates, group_keys)
        .groupBy(*group_keys, "lines")
        .agg(*exact_amounts, F.max("size").alias("max_size"))
    )
