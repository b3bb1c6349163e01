"""Readers for the prepared DataFrames shared across plans."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from closebook.operators.bridge import sales_bridge
from closebook.operators.cleaning import parse_budget_cells, clean_ledger
from closebook.operators.dimensions import build_dim_costcenter
from closebook.operators.facts import (
    build_actual_fact,
    build_fact,
    filter_ledger_by_groups,
    filter_ledger_by_periods,
    map_accounts,
    dedup_chart,
    filter_fact,
)
from closebook.rules import ACTUAL
from closebook.sources.inputs import read_input, read_inputs
from closebook.sources.store import TableStore, open_store
from closebook.sources.warehouse import FACT_TABLE, write_fact

NameFilter = Sequence[str] | None


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the ledger lines."""
    return clean_ledger(read_input(spark, data_dir, "gl_raw"))


def read_ledger_and_chart(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the raw ledger and the chart of accounts."""
    return read_inputs(spark, data_dir, "gl_raw", "chart_of_accounts")


def read_mapped_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the ledger lines and map them to P&L groups. Amounts keep their source sign."""
    ledger, chart = read_ledger_and_chart(spark, data_dir)
    return map_accounts(clean_ledger(ledger), chart)


def read_budget_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the budget and unpivot it to one row per monthly cell."""
    return parse_budget_cells(read_input(spark, data_dir, "budget_wide"))


def _filter_ledger(
    ledger: DataFrame, chart: DataFrame, periods: NameFilter, groups: NameFilter
) -> DataFrame:
    filtered = filter_ledger_by_periods(ledger, periods) if periods else ledger
    return filter_ledger_by_groups(filtered, chart, groups) if groups else filtered


def _read_stored_fact(
    spark: SparkSession, warehouse_dir: str, periods: NameFilter, groups: NameFilter
) -> DataFrame:
    fact = filter_fact(TableStore(spark, warehouse_dir).read(FACT_TABLE), groups=groups)
    return fact.filter(col("period").isin(list(periods))) if periods else fact


def read_actuals(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    periods: NameFilter = None,
    groups: NameFilter = None,
) -> DataFrame:
    """Read only the Actual rows of the fact table. See `read_fact` for the options."""
    if warehouse_dir:
        return filter_fact(
            _read_stored_fact(spark, warehouse_dir, periods, groups), scenario=ACTUAL
        )
    ledger, chart = read_ledger_and_chart(spark, data_dir)
    return build_actual_fact(_filter_ledger(ledger, chart, periods, groups), chart)


def read_fact(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    periods: NameFilter = None,
    groups: NameFilter = None,
) -> DataFrame:
    """Read the fact table from `warehouse_dir` or build it from the inputs, optionally filtered by period and P&L group."""
    if warehouse_dir:
        return _read_stored_fact(spark, warehouse_dir, periods, groups)
    ledger, budget, chart = read_inputs(
        spark, data_dir, "gl_raw", "budget_wide", "chart_of_accounts"
    )
    cells = (
        parse_budget_cells(budget).filter(col("period").isin(list(periods)))
        if periods
        else parse_budget_cells(budget)
    )
    return filter_fact(
        build_fact(_filter_ledger(ledger, chart, periods, groups), cells, chart),
        groups=groups,
    )


def read_materialized_fact(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Read the fact table from `warehouse_dir`, or build it and materialize it in a scratch directory."""
    fact = read_fact(spark, data_dir, warehouse_dir)
    return fact if warehouse_dir else write_fact(fact, open_store(spark))


def read_cost_centers(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Read the cost center dimension from `warehouse_dir`, or build it from the store master."""
    if warehouse_dir:
        return TableStore(spark, warehouse_dir).read("dim_costcenter")
    return build_dim_costcenter(read_input(spark, data_dir, "store_master"))


def read_accounts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return one row per account with its groups, covering at least every account in the chart."""
    if warehouse_dir:
        return TableStore(spark, warehouse_dir).read("dim_account")
    return dedup_chart(read_input(spark, data_dir, "chart_of_accounts"))


def read_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the sales drivers and compute volume and price effects per store, period and category."""
    return sales_bridge(
        *read_inputs(spark, data_dir, "actual_drivers", "budget_drivers")
    )
