"""Data quality checks, reconciliations and audit trails for the fact table."""

from pyspark.sql import DataFrame, SparkSession

from closebook.functions.periods import periods_of_year, year_of
from closebook.jobs.load import WAREHOUSE_INPUTS
from closebook.jobs.release import release_periods
from closebook.operators import load_audit, tie_out
from closebook.operators.cleaning import (
    parse_budget_cells,
    clean_ledger,
    normalize_accounts,
    parse_posting_dates,
)
from closebook.operators.dimensions import get_ledger_periods
from closebook.operators.facts import (
    build_budget_fact,
    build_fact,
    filter_ledger_by_periods,
    map_accounts,
    filter_fact,
)
from closebook.operators.quality import check_latest_period, run_warehouse_checks
from closebook.operators.star import reconcile_model
from closebook.plans._inputs import (
    read_actuals,
    read_cost_centers,
    read_fact,
    read_ledger_and_chart,
    read_materialized_fact,
)
from closebook.rules import CLOSE_PERIOD, REVENUE
from closebook.scaling.frames import with_pushdown_barrier
from closebook.sources.inputs import read_input, read_inputs
from closebook.sources.store import open_store
from closebook.sources.warehouse import write_warehouse


def quality_gate(
    spark: SparkSession,
    data_dir: str,
    period: str = CLOSE_PERIOD,
    control_total: int | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Run the six quality checks on the materialized fact table and report whether it can be published."""
    ledger, sales = read_inputs(spark, data_dir, "gl_raw", "actual_drivers")
    control = ledger if control_total is None else control_total
    return run_warehouse_checks(
        read_materialized_fact(spark, data_dir, warehouse_dir),
        control,
        sales,
        year_of(period),
    )


def close_period_check(
    spark: SparkSession, data_dir: str, period: str = CLOSE_PERIOD
) -> DataFrame:
    """Check that the latest ledger period is the close period, as a cheap test of whether a load would be rejected."""
    return check_latest_period(
        get_ledger_periods(read_input(spark, data_dir, "gl_raw")), period
    )


def bi_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that revenue and EBIT are unchanged after joining the fact table to its dimensions."""
    ledger, budget, chart, stores = read_inputs(spark, data_dir, *WAREHOUSE_INPUTS)
    fact = build_fact(ledger, parse_budget_cells(budget), chart)
    return reconcile_model(write_warehouse(fact, chart, stores, open_store(spark)))


def period_release(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Publish the months whose revenue ties out, hold back the rest, and return each month's release status."""
    fact = read_materialized_fact(spark, data_dir, warehouse_dir)
    return release_periods(
        fact,
        read_input(spark, data_dir, "actual_drivers"),
        open_store(spark, output_dir),
    )


def revenue_tie_out(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Reconcile monthly ledger and point-of-sale (POS) revenue, including months present in only one source."""
    revenue = read_actuals(spark, data_dir, warehouse_dir, groups=[REVENUE])
    return tie_out.revenue_tie_out(
        revenue, read_input(spark, data_dir, "actual_drivers")
    )


def store_tie_out(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Find the stores and months where ledger and POS revenue differ, and flag timing differences."""
    revenue = read_actuals(spark, data_dir, warehouse_dir, groups=[REVENUE])
    return tie_out.store_tie_out(revenue, read_input(spark, data_dir, "actual_drivers"))


def common_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the months with both ledger revenue and POS totals; the quality gate reconciles only these."""
    ledger, chart = read_ledger_and_chart(spark, data_dir)
    postings = parse_posting_dates(
        normalize_accounts(ledger.select("posting_date", "account_name").distinct())
    )
    revenue = filter_fact(
        map_accounts(with_pushdown_barrier(postings, ["period"]), chart),
        groups=[REVENUE],
    )
    return tie_out.find_common_periods(
        revenue, read_input(spark, data_dir, "actual_drivers")
    )


def budget_tie_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the stores and months where budget sheet revenue does not match the planned units and prices."""
    budget, chart, planned_sales = read_inputs(
        spark, data_dir, "budget_wide", "chart_of_accounts", "budget_drivers"
    )
    return tie_out.budget_tie_out(
        build_budget_fact(parse_budget_cells(budget), chart), planned_sales
    )


def chart_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts mapped to more than one group in the chart of accounts, with the amounts affected."""
    ledger, budget, chart = read_inputs(
        spark, data_dir, "gl_raw", "budget_wide", "chart_of_accounts"
    )
    return load_audit.chart_conflicts(ledger, parse_budget_cells(budget), chart)


def load_profile(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute the control totals that a load would report, without writing any output."""
    return load_audit.compute_load_profile(read_fact(spark, data_dir, warehouse_dir))


def dedup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ledger rows before and after deduplication."""
    return load_audit.dedup_audit(read_input(spark, data_dir, "gl_raw"))


def duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each ledger row removed by deduplication, with the corresponding retained line."""
    return load_audit.find_removed_duplicates(read_input(spark, data_dir, "gl_raw"))


def ledger_exceptions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: str = CLOSE_PERIOD,
) -> DataFrame:
    """Write an exception report of ledger lines whose date, amount, account or cost center needs correcting."""
    exceptions = load_audit.find_ledger_exceptions(
        *read_ledger_and_chart(spark, data_dir), period
    )
    return open_store(spark, output_dir).write("ledger_exceptions", exceptions)


def unmapped_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ledger accounts not mapped to a P&L group, with their posted amounts."""
    return load_audit.unmapped_report(*read_ledger_and_chart(spark, data_dir))


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cost centers and accounts in the fact table that are missing from master data."""
    chart = read_input(spark, data_dir, "chart_of_accounts")
    return load_audit.find_orphan_keys(
        read_fact(spark, data_dir), chart, read_cost_centers(spark, data_dir)
    )


def budget_completeness(
    spark: SparkSession, data_dir: str, period: str = CLOSE_PERIOD
) -> DataFrame:
    """Find missing budget months per cost center and account in the year of `period`."""
    ledger, budget = read_inputs(spark, data_dir, "gl_raw", "budget_wide")
    lines = clean_ledger(
        filter_ledger_by_periods(ledger, periods_of_year(year_of(period)))
    )
    return load_audit.budget_completeness(
        lines, parse_budget_cells(budget), year_of(period)
    )


def ledger_to_fact_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly row counts and amounts from the raw ledger to the fact table to detect data loss."""
    return load_audit.ledger_to_fact_trail(*read_ledger_and_chart(spark, data_dir))
