"""Star schema queries for reporting: facts joined to their dimensions, with subtotals."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, grouping, isnull, lit, struct, when

from closebook.functions.measures import (
    ebit_contribution,
    is_revenue,
    sum_revenue_and_ebit,
)
from closebook.functions.money import coalesce_zero, total
from closebook.operators.dimensions import Warehouse, add_calendar, add_group_order
from closebook.operators.facts import aggregate_balances, drop_null_periods, remap_fact
from closebook.operators.statements import scenario_variance
from closebook.rules import UNKNOWN_REGION
from closebook.scaling.joins import lookup_join
from closebook.scaling.scratch import materialize

ROLLUP_FLAGS = {
    "period": "all_periods",
    "region": "all_regions",
    "format": "all_formats",
}


def build_star_view(warehouse: Warehouse) -> DataFrame:
    """Join each fact row to its account, store and calendar attributes, which are null for unmatched keys."""
    fact = warehouse.fact_pnl
    accounts = warehouse.dim_account.drop("pnl_group")
    stores = warehouse.dim_costcenter
    dates = warehouse.dim_date.drop("month")
    joined = lookup_join(
        lookup_join(lookup_join(fact, stores, ["cost_center"]), accounts, ["account"]),
        dates,
        ["period"],
    )
    return joined.select(
        *dict.fromkeys(fact.columns + accounts.columns + stores.columns + dates.columns)
    )


def with_region(
    df: DataFrame, dim_costcenter: DataFrame, join_key: str = "cost_center"
) -> DataFrame:
    """Add the `region` of the cost center in column `join_key`, defaulting to `UNKNOWN_REGION`."""
    regions = dim_costcenter.select(col("cost_center").alias(join_key), "region")
    return lookup_join(df, regions, [join_key]).fillna({"region": UNKNOWN_REGION})


def cube_measures(
    fact: DataFrame, dim_costcenter: DataFrame, flags: Mapping[str, str] = ROLLUP_FLAGS
) -> DataFrame:
    """Compute a cube of revenue and EBIT over columns of the fact table or the cost center dimension.

    `flags` maps each cube column to the name of its grouping flag, which is true where the column is rolled up
    and distinguishes a subtotal from a real null. Rows are pre-aggregated before the cube expands them.
    """
    fact_keys = [name for name in ("period", "account") if name in flags]
    enriched = lookup_join(
        aggregate_balances(fact, ["cost_center", *fact_keys]),
        dim_costcenter,
        ["cost_center"],
    )
    base_totals = enriched.groupBy(*flags).agg(
        F.sum("fact_rows").alias("fact_rows"), *sum_revenue_and_ebit()
    )
    measures = [name for name in base_totals.columns if name not in flags]
    cubed = base_totals.cube(*flags).agg(
        *((grouping(column) == 1).alias(flag) for column, flag in flags.items()),
        *(F.sum(name).alias(name) for name in measures),
    )
    return cubed.select(*flags.values(), *flags, *measures)


def regional_summary(fact: DataFrame, dim_costcenter: DataFrame) -> DataFrame:
    """Sum row counts and amounts by scenario, period, P&L group and region. Unknown stores have a null region."""
    enriched = lookup_join(
        aggregate_balances(fact, ["period", "cost_center"]),
        dim_costcenter,
        ["cost_center"],
    )
    return enriched.groupBy("scenario", "period", "pnl_group", "region").agg(
        F.sum("fact_rows").alias("fact_rows"), total("amount").alias("amount")
    )


def account_drilldown(
    fact: DataFrame, accounts: DataFrame, by: Sequence[str] = ("year", "quarter")
) -> DataFrame:
    """Aggregate the P&L by the calendar columns in `by` at three depths: group (1), sub-group (2) and account (3).

    `accounts` has one row per `account` with its `sub_group`: either the deduplicated chart or the account dimension.
    """
    hierarchy = ["pnl_group", "sub_group", "account"]
    measures = ["actual", "budget", "variance"]
    sub_group_lookup = accounts.select("account", struct("sub_group").alias("charted"))
    sub_group = when(col("charted").isNull(), col("account")).otherwise(
        col("charted.sub_group")
    )
    account_variance = add_calendar(
        scenario_variance(drop_null_periods(fact), ["period", "pnl_group", "account"])
    )
    enriched = lookup_join(account_variance, sub_group_lookup, ["account"]).withColumn(
        "sub_group", sub_group
    )
    levels = enriched.groupingSets(
        [[*by, *hierarchy[:depth]] for depth in (1, 2, 3)], *by, *hierarchy
    ).agg(
        (3 - grouping("sub_group") - grouping("account")).alias("depth"),
        *(total(name).alias(name) for name in measures),
    )
    return add_group_order(levels).select(
        *by, "depth", *hierarchy, "group_order", *measures
    )


def reconcile_model(warehouse: Warehouse) -> DataFrame:
    """Reconcile revenue and EBIT in the fact table with the same totals after joining all three dimensions.

    Cost centers are resolved before aggregation, because grouping by cost center barely reduces the row count.
    The fact is joined only to codes missing from the dimension, so a large dimension does not force a sort-merge join.
    """
    fact_codes = warehouse.fact_pnl.select("cost_center").distinct()
    unmatched = materialize(
        lookup_join(fact_codes, warehouse.dim_costcenter, ["cost_center"], "left_anti")
    )
    rows = lookup_join(
        warehouse.fact_pnl, unmatched.withColumn("unlisted", lit(True)), ["cost_center"]
    )
    rows = aggregate_balances(
        rows.withColumn("has_store", isnull("unlisted")),
        ["period", "has_store", "account"],
    )
    accounts = warehouse.dim_account.selectExpr(
        "account", "pnl_group AS model_group", "true AS has_account"
    )
    rows = lookup_join(rows, accounts, ["account"])
    rows = lookup_join(
        rows, warehouse.dim_date.selectExpr("period", "true AS has_date"), ["period"]
    )
    is_matched = expr("(has_account AND has_store AND has_date) IS TRUE")
    totals = rows.groupBy("period", "scenario").agg(
        total("amount", is_revenue()).alias("revenue_fact"),
        total("amount", is_matched & is_revenue("model_group")).alias("revenue_model"),
        total(ebit_contribution()).alias("ebit_fact"),
        total(ebit_contribution("model_group"), is_matched).alias("ebit_model"),
        F.sum(when(is_matched, 0).otherwise(col("fact_rows"))).alias("blank_rows"),
    )
    is_reconciled = expr(
        "revenue_fact = revenue_model AND ebit_fact = ebit_model AND blank_rows = 0"
    )
    return totals.withColumn("reconciled", is_reconciled)


def find_reclassifications(
    fact: DataFrame, old_chart: DataFrame, new_chart: DataFrame
) -> DataFrame:
    """Return the amounts that the new chart reclassifies to another P&L group, per period, scenario and account.

    The input fact may be mapped with either chart.
    """
    old_balances = remap_fact(
        aggregate_balances(fact, ["period", "account"]), old_chart
    ).withColumns(
        {"old_group": col("pnl_group"), "old_amount": coalesce_zero("amount")}
    )
    reclassified = remap_fact(old_balances, new_chart).filter(
        col("pnl_group") != col("old_group")
    )
    ebit_change = coalesce_zero(ebit_contribution()) - coalesce_zero(
        ebit_contribution("old_group", "old_amount")
    )
    return reclassified.select(
        "period",
        "scenario",
        "account",
        "old_group",
        col("pnl_group").alias("new_group"),
        "fact_rows",
        "old_amount",
        coalesce_zero("amount").alias("new_amount"),
        ebit_change.alias("ebit_change"),
    )
