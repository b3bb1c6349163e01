"""Actual vs. budget analysis: statements, store rankings, the price/volume bridge and the month-end close."""

import logging

from pyspark.sql import DataFrame, SparkSession

from closebook.functions.periods import subtract_months, periods_of_year, year_of
from closebook.jobs import close, pack
from closebook.jobs.load import load_warehouse
from closebook.jobs.restate import restate_close
from closebook.operators import bridge, star, statements, stores
from closebook.operators.dimensions import get_ledger_periods
from closebook.operators.facts import drop_null_periods, map_and_sign
from closebook.operators.payloads import (
    build_payloads,
    build_regional_payloads,
    flatten_payloads,
)
from closebook.operators.postings import trace_unassigned
from closebook.operators.quality import QualityCheckError
from closebook.operators.report import build_variance_report
from closebook.plans._inputs import (
    read_accounts,
    read_actuals,
    read_cost_centers,
    read_effects,
    read_fact,
    read_ledger_and_chart,
    read_materialized_fact,
)
from closebook.rules import ACTUAL, CLOSE_PERIOD, COGS, REVENUE, UNMAPPED
from closebook.scaling.frames import run_concurrently
from closebook.scaling.scratch import materialize
from closebook.schemas import to_ddl
from closebook.sources.inputs import read_inputs
from closebook.sources.payloads import write_payloads
from closebook.sources.store import open_store
from closebook.sources.warehouse import read_warehouse

log = logging.getLogger(__name__)

_PACK_FIGURES = (
    "revenue_actual",
    "revenue_budget",
    "revenue_var",
    "revenue_var_pct",
    "margin_actual_pct",
    "margin_budget_pct",
    "ebit_actual",
    "ebit_budget",
    "ebit_var",
)


def _read_store_variance(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    return stores.store_variance(
        drop_null_periods(read_fact(spark, data_dir, warehouse_dir, groups=[REVENUE]))
    )


def month_end_close(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: str = CLOSE_PERIOD,
) -> DataFrame:
    """Run or resume the close and return a one-row summary, or an empty DataFrame if the load is rejected."""
    try:
        return close.run_close(data_dir, open_store(spark, output_dir), period)
    except QualityCheckError as exc:
        log.error("load refused: %s", exc)
        return spark.createDataFrame([], to_ddl(close.CLOSE_SUMMARY))


def restated_close(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: str = CLOSE_PERIOD,
) -> DataFrame:
    """Rerun the close with all corrections into the `restated` subdirectory and return the impact by correction type."""
    return restate_close(
        data_dir, open_store(spark, output_dir and f"{output_dir}/restated"), period
    )


def report_pack(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: str = CLOSE_PERIOD,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Write eight management reports from an existing or newly loaded warehouse and return their control totals."""
    warehouse_store = open_store(spark, warehouse_dir)
    if not warehouse_dir:
        try:
            load_warehouse(data_dir, warehouse_store, period)
        except QualityCheckError as exc:
            log.error("load refused: %s", exc)
            return spark.createDataFrame([], to_ddl(pack.CONTROL_TOTALS))
    fact_filter = pack.FactFilter(
        year=year_of(period), scenario=ACTUAL, groups=(REVENUE, UNMAPPED)
    )
    return pack.write_report_pack(
        read_warehouse(warehouse_store),
        open_store(spark, output_dir),
        period,
        fact_filter,
    )


def variance_analysis(
    spark: SparkSession,
    data_dir: str,
    period: str = CLOSE_PERIOD,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Build the variance report for `period` in millions: P&L statement, headline KPIs, store ranking and bridge."""
    store = open_store(spark)
    fact, cost_centers, sales = run_concurrently(
        spark,
        lambda: read_materialized_fact(spark, data_dir, warehouse_dir),
        lambda: store.write(
            "dim_costcenter", read_cost_centers(spark, data_dir, warehouse_dir)
        ),
        lambda: read_inputs(spark, data_dir, *close.SALES_INPUTS),
    )
    return store.write(
        close.VARIANCE_REPORT, build_variance_report(fact, cost_centers, *sales, period)
    )


def variance_payloads(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Export each month's rounded headline KPIs as JSON commentary payloads and read them back."""
    payloads = build_payloads(
        drop_null_periods(read_materialized_fact(spark, data_dir, warehouse_dir)),
        read_effects(spark, data_dir),
    )
    return flatten_payloads(write_payloads(payloads, open_store(spark)))


def regional_payloads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Export JSON commentary payloads for each region and month and read them back."""
    fact = read_fact(spark, data_dir, warehouse_dir)
    cost_centers = read_cost_centers(spark, data_dir, warehouse_dir)
    payloads = build_regional_payloads(
        fact, read_effects(spark, data_dir), cost_centers
    )
    return flatten_payloads(
        write_payloads(payloads, open_store(spark, output_dir), "regional_payloads")
    )


def pnl_statement(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return monthly actual, budget and variance for the seven P&L lines."""
    return statements.pnl_statement(
        drop_null_periods(read_fact(spark, data_dir, warehouse_dir))
    )


def headline_kpis(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compare monthly revenue, gross margin and EBIT with budget."""
    return statements.headline_kpis(
        drop_null_periods(read_fact(spark, data_dir, warehouse_dir))
    )


def account_variance(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compare actuals with budget at the finest grain: month, cost center and account."""
    return statements.scenario_variance(
        read_fact(spark, data_dir, warehouse_dir), statements.FINEST_GRAIN
    )


def account_drilldown(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Roll up the quarterly P&L by group, sub-group and account."""
    fact = read_fact(spark, data_dir, warehouse_dir)
    return star.account_drilldown(fact, read_accounts(spark, data_dir, warehouse_dir))


def measures_rollup(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Cube revenue and EBIT by month, region and store format, including all subtotals."""
    fact = read_fact(spark, data_dir, warehouse_dir)
    return star.cube_measures(fact, read_cost_centers(spark, data_dir, warehouse_dir))


def ytd_and_outlook(
    spark: SparkSession,
    data_dir: str,
    period: str = CLOSE_PERIOD,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Compute year-to-date variance and full-year outlook per cost center and group for each month up to `period`."""
    year_fact = read_fact(
        spark, data_dir, warehouse_dir, periods_of_year(year_of(period))
    )
    return statements.ytd_and_outlook(year_fact, period)


def ebit_walk(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Bridge monthly budget EBIT to actual EBIT by volume effect, price effect and cost group."""
    fact = read_fact(spark, data_dir, warehouse_dir)
    return statements.ebit_walk(
        fact, bridge.bridge_summary(read_effects(spark, data_dir))
    )


def gross_profit_bridge(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Split each store's monthly gross profit variance into sales and margin effects."""
    revenue_and_cogs = drop_null_periods(
        read_fact(spark, data_dir, warehouse_dir, groups=[REVENUE, COGS])
    )
    return statements.gross_profit_bridge(revenue_and_cogs, ["period", "cost_center"])


def account_flux(
    spark: SparkSession,
    data_dir: str,
    period: str = CLOSE_PERIOD,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Compute each account's month-over-month and year-over-year change for `period`."""
    periods = [period, subtract_months(period, 1), subtract_months(period, 12)]
    return statements.account_flux(
        read_actuals(spark, data_dir, warehouse_dir, periods), *periods
    )


def store_headline_pack(
    spark: SparkSession,
    data_dir: str,
    period: str = CLOSE_PERIOD,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Return each cost center's headline KPIs for `period` as display strings, with amounts in millions."""
    period_fact = read_fact(spark, data_dir, warehouse_dir, [period]).dropna(
        subset="cost_center"
    )
    totals = statements.headline_totals(period_fact, ["cost_center"])
    return statements.format_figures(totals, _PACK_FIGURES, ["cost_center"])


def store_variance_ranking(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rank all stores by revenue variance within each month, worst first, and include store names."""
    revenue = drop_null_periods(
        read_fact(spark, data_dir, warehouse_dir, groups=[REVENUE])
    )
    return stores.build_store_ranking(
        revenue, read_cost_centers(spark, data_dir, warehouse_dir)
    )


def traced_store_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute store revenue variance after attributing unassigned revenue to the store on the same document."""
    ledger, chart = read_ledger_and_chart(spark, data_dir)
    return stores.traced_store_variance(
        _read_store_variance(spark, data_dir),
        map_and_sign(trace_unassigned(ledger), chart),
    )


def top_misses_and_beats(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the three stores furthest below and the three furthest above their revenue budget, per month."""
    return stores.top_misses_and_beats(
        materialize(_read_store_variance(spark, data_dir, warehouse_dir))
    )


def miss_streaks(
    spark: SparkSession,
    data_dir: str,
    period: str = CLOSE_PERIOD,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Find stores that missed their revenue budget for three or more consecutive months."""
    return stores.miss_streaks(
        _read_store_variance(spark, data_dir, warehouse_dir), period
    )


def like_for_like_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year revenue growth per region, with and without store openings and closures."""
    ledger, store_master = read_inputs(spark, data_dir, "gl_raw", "store_master")
    return stores.like_for_like_growth(
        read_actuals(spark, data_dir, groups=[REVENUE]),
        store_master,
        get_ledger_periods(ledger),
    )


def hq_cost_allocation(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute each store's monthly EBIT before and after allocating head-office costs."""
    return stores.allocate_head_office(read_actuals(spark, data_dir, warehouse_dir))


def bridge_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the volume and price effects on revenue per store, month and category."""
    return read_effects(spark, data_dir)


def bridge_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bridge monthly budget revenue to actual revenue, in total and by category."""
    return bridge.bridge_by_category(read_effects(spark, data_dir))


def bridge_with_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each store's volume effect into pure volume and category mix effects."""
    return bridge.bridge_with_mix(read_effects(spark, data_dir))
