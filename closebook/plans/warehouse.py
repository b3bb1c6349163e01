"""Plans that build, load and restate the warehouse tables."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from closebook.functions.periods import year_of
from closebook.jobs import load
from closebook.operators import dimensions, load_audit, star
from closebook.operators.cleaning import parse_budget_cells
from closebook.operators.facts import filter_fact
from closebook.operators.quality import QualityCheckError
from closebook.plans._inputs import (
    read_budget_cells,
    read_cost_centers,
    read_fact,
    read_ledger_and_chart,
    read_lines,
    read_materialized_fact,
)
from closebook.rules import ACTUAL, CLOSE_PERIOD, REVENUE, UNMAPPED
from closebook.schemas import to_ddl
from closebook.sources.inputs import read_inputs
from closebook.sources.store import open_store

log = logging.getLogger(__name__)


def ledger_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated ledger with parsed dates and amounts and normalized accounts and cost centers."""
    return read_lines(spark, data_dir).select(
        "line_id",
        "document_no",
        "posting_day",
        "period",
        "cost_center",
        "account",
        "amount",
        "memo",
        "entered_at",
    )


def budget_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the budget sheet from one column per month to one row per month."""
    return read_budget_cells(spark, data_dir)


def pnl_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table from ledger lines and budget cells, mapped to P&L groups and with revenue positive."""
    return read_fact(spark, data_dir)


def dim_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the account dimension, with a labeled row for each referenced account missing from the chart."""
    ledger, budget, chart = read_inputs(
        spark, data_dir, "gl_raw", "budget_wide", "chart_of_accounts"
    )
    return dimensions.build_dim_account(
        chart, dimensions.get_distinct_accounts(ledger, parse_budget_cells(budget))
    )


def dim_costcenter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cost center dimension: stores, head office and a placeholder for unassigned postings."""
    return read_cost_centers(spark, data_dir)


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension: year, month and quarter for every period that has a posting or a budget."""
    ledger, budget = read_inputs(spark, data_dir, "gl_raw", "budget_wide")
    return dimensions.build_dim_date(
        dimensions.get_distinct_periods(ledger, parse_budget_cells(budget))
    )


def star_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize the fact table by joining it to all three dimensions."""
    ledger, budget, chart, stores = read_inputs(spark, data_dir, *load.WAREHOUSE_INPUTS)
    return star.build_star_view(
        dimensions.build_warehouse(ledger, parse_budget_cells(budget), chart, stores)
    )


def warehouse_slice(
    spark: SparkSession,
    data_dir: str,
    period: str | None = None,
    year: int | None = year_of(CLOSE_PERIOD),
    scenario: str | None = ACTUAL,
    groups: tuple[str, ...] | None = (REVENUE, UNMAPPED),
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Filter the stored fact table, by default to the close year's actual revenue and unmapped postings."""
    return filter_fact(
        read_materialized_fact(spark, data_dir, warehouse_dir),
        period,
        year,
        scenario,
        groups,
    )


def warehouse_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: str = CLOSE_PERIOD,
) -> DataFrame:
    """Write the star schema and return its control totals, or no rows if the latest ledger period is not `period`."""
    try:
        return load.load_warehouse(data_dir, open_store(spark, output_dir), period)
    except QualityCheckError as exc:
        log.error("load refused: %s", exc)
        return spark.createDataFrame([], to_ddl(load.CHECKPOINT))


def warehouse_build_from_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: str = CLOSE_PERIOD,
) -> DataFrame:
    """Write the star schema using only delivered CSV extracts and workbooks, and return a summary by region."""
    csv_files, workbook_files = read_inputs(
        spark, data_dir, "csv_files", "workbook_files"
    )
    warehouse = load.load_warehouse_from_files(
        csv_files, workbook_files, open_store(spark, output_dir), period
    )
    return star.regional_summary(warehouse.fact_pnl, warehouse.dim_costcenter)


def fact_incremental_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: str = CLOSE_PERIOD,
) -> DataFrame:
    """Load lines entered since the start of `period` into the fact table and return monthly totals before and after."""
    ledger, chart = read_ledger_and_chart(spark, data_dir)
    store = open_store(spark, output_dir)
    entered_before_period = col("entered_at") < lit(f"{period}-01").cast(
        "timestamp_ntz"
    )
    if load.LINES_TABLE not in store:
        load.load_increment(ledger.filter(entered_before_period), chart, store)
    load.load_increment(ledger.filter(~entered_before_period), chart, store)
    return load_audit.compute_increment_impact(
        store.read(load.LINES_TABLE), entered_before_period
    )


def chart_restatement(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Remap the fact table using the latest submitted chart and return the reclassifications and their EBIT impact."""
    chart, workbook_files = read_inputs(
        spark, data_dir, "chart_of_accounts", "workbook_files"
    )
    fact = read_materialized_fact(spark, data_dir, warehouse_dir)
    return load.restate_chart(
        fact, chart, workbook_files, open_store(spark, output_dir)
    )
