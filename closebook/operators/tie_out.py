"""Reconciliation of ledger revenue with point-of-sale revenue."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lead, lit, when

from closebook.functions.measures import is_actual, is_budget, is_revenue
from closebook.functions.money import coalesce_zero, total
from closebook.functions.periods import month_number
from closebook.operators.facts import drop_null_periods
from closebook.rules import TIE_OUT_TOLERANCE
from closebook.scaling.joins import lookup_join


def _join_ledger_and_driver_revenue(
    fact: DataFrame, sales: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Sum `ledger_revenue` and `driver_revenue` per key. Each is null if its source has no rows for the key."""
    ledger = fact.filter(is_actual() & is_revenue()).select(
        *keys, coalesce_zero("amount").alias("ledger_revenue")
    )
    drivers = sales.withColumnRenamed("store", "cost_center").select(
        *keys, coalesce_zero("revenue").alias("driver_revenue")
    )
    sums = [F.sum(name).alias(name) for name in ("ledger_revenue", "driver_revenue")]
    return (
        ledger.unionByName(drivers, allowMissingColumns=True).groupBy(*keys).agg(*sums)
    )


def _revenue_gap() -> Column:
    return col("ledger_revenue") - col("driver_revenue")


def find_common_periods(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the non-null periods present in both DataFrames."""
    return (
        drop_null_periods(left)
        .select("period")
        .distinct()
        .intersect(right.select("period").distinct())
    )


def revenue_tie_out(
    fact: DataFrame, sales: DataFrame, tolerance: float = TIE_OUT_TOLERANCE
) -> DataFrame:
    """Return ledger and driver revenue, their `gap` and a `status` for every period in either source."""
    status = (
        when(col("driver_revenue").isNull(), "ledger_only")
        .when(col("ledger_revenue").isNull(), "drivers_only")
        .when(F.abs(_revenue_gap()) < tolerance, "tied")
        .otherwise("untied")
    )
    return _join_ledger_and_driver_revenue(fact, sales, ["period"]).withColumns(
        {"gap": _revenue_gap(), "status": status}
    )


def store_tie_out(
    fact: DataFrame, sales: DataFrame, tolerance: float = TIE_OUT_TOLERANCE
) -> DataFrame:
    """Return reconciliation breaks per store and month. `timing` flags a gap that reverses in an adjacent month.

    Both sources are aggregated first, so each store's window partition has one row per month regardless of volume.
    """
    revenue = _join_ledger_and_driver_revenue(
        drop_null_periods(fact), sales, ["cost_center", "period"]
    )
    breaks = (
        revenue.withColumns(
            {name: coalesce_zero(name) for name in ("ledger_revenue", "driver_revenue")}
        )
        .withColumn("gap", _revenue_gap())
        .filter(F.abs("gap") >= tolerance)
    )
    month = month_number(col("period"))
    store_window = Window.partitionBy("cost_center").orderBy(month)

    def is_reversed_at(offset: int) -> Column:
        is_adjacent = lead(month, offset).over(store_window) == month + offset
        return is_adjacent & (lead("gap", offset).over(store_window) == -col("gap"))

    return breaks.withColumn(
        "timing", coalesce(is_reversed_at(-1) | is_reversed_at(1), lit(False))
    )


def budget_tie_out(
    fact: DataFrame, budget_sales: DataFrame, tolerance: float = TIE_OUT_TOLERANCE
) -> DataFrame:
    """Return the store-months where revenue on the budget sheet differs from planned sales revenue.

    The P&L statement uses the budget sheet while the bridge uses planned sales, so any gap is a part of the
    revenue variance that neither volume nor price explains.
    """
    sheet_revenue = fact.filter(is_budget() & is_revenue()).selectExpr(
        "cost_center", "period", "amount"
    )
    planned_revenue = budget_sales.selectExpr(
        "store AS cost_center", "period", "budget_revenue"
    )
    return (
        sheet_revenue.unionByName(planned_revenue, allowMissingColumns=True)
        .groupBy("cost_center", "period")
        .agg(
            total("amount").alias("sheet_revenue"),
            total("budget_revenue").alias("planned_revenue"),
        )
        .withColumn("gap", col("sheet_revenue") - col("planned_revenue"))
        .filter(F.abs("gap") >= tolerance)
    )


def release_decisions(fact: DataFrame, sales: DataFrame) -> DataFrame:
    """Return a `released` flag for each period with Actual rows, and the `reason` if it is not released."""
    actuals = (
        fact.filter(is_actual())
        .groupBy("period", "pnl_group", "scenario")
        .agg(total("amount").alias("amount"))
    )
    tie_out = lookup_join(
        actuals.select("period").distinct(), revenue_tie_out(actuals, sales), ["period"]
    )
    reason = (
        when(col("period").isNull(), "no_period")
        .when(col("status").isNull(), "no_revenue")
        .when(col("status") != "tied", col("status"))
    )
    return tie_out.select(
        "period", reason.isNull().alias("released"), reason.alias("reason")
    )
