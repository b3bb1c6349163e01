"""Store performance: budget variance, year-over-year growth and head-office cost allocation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    count,
    count_if,
    desc,
    inline,
    lit,
    min_by,
    signum,
    struct,
    when,
)

from closebook.functions.measures import is_revenue
from closebook.functions.money import percent, prorate, total, whole_millions
from closebook.functions.periods import month_number, shift_period
from closebook.operators.facts import drop_null_periods
from closebook.operators.statements import BY_PERIOD, scenario_variance
from closebook.rules import COST_GROUPS, HEAD_OFFICE, UNASSIGNED
from closebook.scaling.joins import lookup_join
from closebook.scaling.ordering import with_row_number
from closebook.scaling.scratch import materialize
from closebook.schemas import MONEY_TOTAL


def store_variance(fact: DataFrame, by: Sequence[str] = BY_PERIOD) -> DataFrame:
    """Compare revenue with budget per cost center. UNASSIGNED is included so that totals match the ledger."""
    revenue = fact.filter(is_revenue() & col("cost_center").isNotNull())
    return scenario_variance(revenue, [*by, "cost_center"])


def traced_store_variance(variance: DataFrame, traced_lines: DataFrame) -> DataFrame:
    """Return monthly `store_variance` before and after moving unassigned revenue to the store on its document.

    `traced_lines` are the unassigned lines, mapped and signed, with their `suggested_cost_center`. The result
    shows which budget misses are due only to a blank cost center in the ledger. Adjustments net to 0 per period.
    """
    traced = (
        drop_null_periods(traced_lines)
        .filter(is_revenue())
        .dropna(subset="suggested_cost_center")
    )
    transfers_in = traced.selectExpr(
        "period", "suggested_cost_center AS cost_center", "amount AS moved"
    )
    transfers_out = traced.select("period", lit(UNASSIGNED), -col("amount"))
    return (
        variance.unionByName(
            transfers_in.union(transfers_out), allowMissingColumns=True
        )
        .groupBy("period", "cost_center")
        .agg(
            *(
                total(name).alias(name)
                for name in ("actual", "budget", "variance", "moved")
            )
        )
        .withColumn("traced_variance", col("variance") + col("moved"))
    )


def attach_store_names(df: DataFrame, dim_costcenter: DataFrame) -> DataFrame:
    """Add `store_name`, which is null for cost centers missing from the dimension."""
    return lookup_join(
        df, dim_costcenter.select("cost_center", "store_name"), ["cost_center"]
    )


def rank_stores(variance: DataFrame, by: Sequence[str] = BY_PERIOD) -> DataFrame:
    """Add `store_rank`, ordered by unrounded variance from worst to best, breaking ties by cost center."""
    ranked = with_row_number(variance, by, ["variance", "cost_center"], "store_rank")
    return ranked.withColumn("store_rank", col("store_rank").cast("int"))


def build_store_ranking(fact: DataFrame, dim_costcenter: DataFrame) -> DataFrame:
    """Rank each period's stores by revenue variance from worst to best and add their names."""
    ranking = attach_store_names(rank_stores(store_variance(fact)), dim_costcenter)
    return ranking.select(
        "period",
        "cost_center",
        "store_name",
        "actual",
        "budget",
        "variance",
        "store_rank",
    )


def _top_k(
    variance: DataFrame, k: int, by: Sequence[str], side: str, order_by: list[Column]
) -> DataFrame:
    """Return the top k rows per group. Spark limits before the shuffle, so each task sends at most k per group."""
    candidates = variance.select(
        *by, "cost_center", whole_millions(col("variance")).alias("var_m")
    )
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    ranked = candidates.select(
        *by, lit(side).alias("side"), rank.alias("side_rank"), "cost_center", "var_m"
    )
    return ranked.filter(col("side_rank") <= k)


def top_misses(
    variance: DataFrame, k: int = 3, by: Sequence[str] = BY_PERIOD
) -> DataFrame:
    """Return the k lowest variances in whole millions, lowest first. They may be positive if few stores miss budget."""
    return _top_k(variance, k, by, "miss", [asc("var_m"), asc("cost_center")])


def top_beats(
    variance: DataFrame, k: int = 3, by: Sequence[str] = BY_PERIOD
) -> DataFrame:
    """Return the k highest variances in whole millions, highest first."""
    return _top_k(variance, k, by, "beat", [desc("var_m"), desc("cost_center")])


def top_misses_and_beats(
    variance: DataFrame, k: int = 3, by: Sequence[str] = BY_PERIOD
) -> DataFrame:
    """Union the top misses and beats, labeled by `side`. They overlap when there are fewer than 2k stores."""
    return top_misses(variance, k, by).unionByName(top_beats(variance, k, by))


def miss_streaks(
    variance: DataFrame, close_period: str, min_months: int = 3
) -> DataFrame:
    """Find runs of consecutive months, through `close_period`, in which a store was below a positive budget.

    `variance` has one row per store and month, so each window partition is bounded by the number of months.
    """
    misses = variance.filter(
        (col("period") <= close_period) & (col("budget") > 0) & (col("variance") < 0)
    )
    row_number = F.row_number().over(
        Window.partitionBy("cost_center").orderBy("period")
    )
    streaks = misses.withColumn("streak", month_number(col("period")) - row_number)
    return (
        streaks.groupBy("cost_center", "streak")
        .agg(
            F.min("period").alias("first_period"),
            F.max("period").alias("last_period"),
            count("*").cast("int").alias("months"),
            total("variance").alias("shortfall"),
            min_by("period", struct("variance", "period")).alias("worst_period"),
            (F.max("period") == close_period).alias("ongoing"),
        )
        .filter(col("months") >= min_months)
        .drop("streak")
    )


def like_for_like_growth(
    actuals: DataFrame, stores: DataFrame, posted_periods: DataFrame
) -> DataFrame:
    """Compute year-over-year revenue growth per region and month, for all stores and for those trading in both months.

    A month is reported only if both it and the same month of the prior year appear in `posted_periods`.
    """
    next_year_period = shift_period(col("period"), 12).alias("period")
    periods = posted_periods.select("period").distinct()
    report_periods = periods.join(periods.select(next_year_period), "period")
    as_current_year = struct("period", lit(False).alias("is_prior"))
    as_prior_year = struct(next_year_period, lit(True).alias("is_prior"))
    yoy_revenue = (
        store_variance(drop_null_periods(actuals))
        .select(
            col("cost_center").alias("store_code"),
            "actual",
            inline(array(as_current_year, as_prior_year)),
        )
        .groupBy("period", "store_code")
        .agg(
            total("actual", ~col("is_prior")).alias("now"),
            total("actual", col("is_prior")).alias("prior"),
        )
    )
    enriched = yoy_revenue.join(stores.select("store_code", "region"), "store_code")
    is_comparable = (col("now") > 0) & (col("prior") > 0)
    region_totals = enriched.groupBy("period", "region").agg(
        total("now").alias("revenue"),
        total("prior").alias("prior_revenue"),
        count_if(is_comparable).alias("comparable_stores"),
        total("now", is_comparable).alias("comparable_revenue"),
        total("prior", is_comparable).alias("comparable_prior"),
    )

    def growth_pct(current: str, prior: str) -> Column:
        return percent(col(current) - col(prior), col(prior))

    return region_totals.join(report_periods, "period").withColumns(
        {
            "growth_pct": growth_pct("revenue", "prior_revenue"),
            "comparable_growth_pct": growth_pct(
                "comparable_revenue", "comparable_prior"
            ),
        }
    )


def allocate_head_office(actuals: DataFrame) -> DataFrame:
    """Allocate head-office costs pro rata by revenue and return each selling store's EBIT before and after.

    Uses the largest remainder method: shares are truncated to hundredths and the leftover hundredths go to the
    stores with the largest remainders, so a period's allocations sum exactly to its head-office costs.
    """
    totals = materialize(
        drop_null_periods(actuals)
        .groupBy("period", "cost_center")
        .agg(
            total("amount", is_revenue()).alias("revenue"),
            total("amount", col("pnl_group").isin(*COST_GROUPS)).alias("costs"),
        )
    )
    is_selling_store = ~col("cost_center").isin(HEAD_OFFICE, UNASSIGNED) & (
        col("revenue") > 0
    )
    cost_pools = totals.groupBy("period").agg(
        (total("costs", col("cost_center") == HEAD_OFFICE) * 100)
        .cast("decimal(32,0)")
        .alias("pool"),
        total("revenue", is_selling_store).alias("all_revenue"),
    )
    share, remainder = prorate(col("pool"), col("revenue"), col("all_revenue"))
    selling_stores = lookup_join(
        totals.filter(is_selling_store), cost_pools, ["period"], "inner"
    )
    shares = selling_stores.withColumns({"share": share, "lost": F.abs(remainder)})
    ranked = with_row_number(shares, ["period"], [desc("lost"), "cost_center"], "place")
    unallocated = ranked.groupBy("period").agg(
        (F.max("pool") - F.sum("share")).cast("bigint").alias("leftover")
    )
    adjustment = when(
        col("place") <= F.abs("leftover"), signum("leftover").cast("int")
    ).otherwise(0)
    return (
        lookup_join(ranked, unallocated, ["period"], "inner")
        .withColumn("ebit_before", col("revenue") - col("costs"))
        .withColumn("allocated", ((col("share") + adjustment) / 100).cast(MONEY_TOTAL))
        .withColumn("ebit_after", col("ebit_before") - col("allocated"))
        .select(
            "period", "cost_center", "revenue", "ebit_before", "allocated", "ebit_after"
        )
    )
