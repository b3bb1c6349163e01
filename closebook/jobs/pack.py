"""Build the management reporting pack using only the stored warehouse."""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, lit, spark_partition_id

from closebook.functions.money import total
from closebook.operators import star, statements, stores
from closebook.operators.dimensions import Warehouse
from closebook.operators.facts import aggregate_balances, drop_null_periods, filter_fact
from closebook.rules import ACTUAL, BUDGET
from closebook.scaling.frames import repartition_if_large, run_concurrently, union_all
from closebook.scaling.scratch import materialize
from closebook.schemas import MONEY_TOTAL, Schema
from closebook.sources.store import TableStore

CONTROL_TOTALS: Schema = {
    "report": "string",
    "period": "string",
    "report_rows": "bigint",
    "actual_total": MONEY_TOTAL,
    "budget_total": MONEY_TOTAL,
}


class FactFilter(NamedTuple):
    """Filters for the pack's row-level fact report. A field set to None applies no filter."""

    period: str | None = None
    year: int | None = None
    scenario: str | None = None
    groups: Sequence[str] | None = None


class _ReportSpec(NamedTuple):
    """A report's rows and the SQL expressions used to compute its control totals."""

    rows: DataFrame
    actual: str = "actual"
    budget: str = "budget"
    period: str = "period"


def _aggregate_partial_balances(fact: DataFrame) -> DataFrame:
    """Pre-aggregate balances per input partition, so that a skewed account stays distributed across tasks."""
    keys = ["period", "cost_center", "account", "piece"]
    return aggregate_balances(
        repartition_if_large(fact.withColumn("piece", spark_partition_id()), keys), keys
    ).drop("piece")


def _build_reports(
    warehouse: Warehouse, close_period: str, fact_filter: FactFilter
) -> dict[str, _ReportSpec]:
    fact, accounts, cost_centers, _ = warehouse
    # No summary report needs a finer grain, so aggregate the fact table once and reuse the result.
    balances = materialize(_aggregate_partial_balances(fact))
    by_store = repartition_if_large(balances, ["cost_center", "pnl_group"])
    by_month = repartition_if_large(balances, ["cost_center", "period"])
    return {
        "pnl_statement": _ReportSpec(
            statements.pnl_statement(drop_null_periods(balances))
        ),
        "account_variance": _ReportSpec(
            statements.scenario_variance(by_store, statements.FINEST_GRAIN)
        ),
        "store_variance_ranking": _ReportSpec(
            stores.build_store_ranking(drop_null_periods(by_month), cost_centers)
        ),
        "account_drilldown": _ReportSpec(
            star.account_drilldown(balances, accounts), period="year || '-' || quarter"
        ),
        "headline_kpis": _ReportSpec(
            statements.headline_kpis(drop_null_periods(balances)),
            "ebit_actual",
            "ebit_budget",
        ),
        "measures_rollup": _ReportSpec(
            star.cube_measures(by_month, cost_centers), "ebit_actual", "ebit_budget"
        ),
        "ytd_and_outlook": _ReportSpec(
            statements.ytd_and_outlook(by_store, close_period),
            "ytd_actual",
            "ytd_budget",
        ),
        "warehouse_slice": _ReportSpec(
            filter_fact(fact, *fact_filter),
            *(
                f"if(scenario = '{scenario}', amount, NULL)"
                for scenario in (ACTUAL, BUDGET)
            ),
        ),
    }


def write_report_pack(
    warehouse: Warehouse, store: TableStore, close_period: str, fact_filter: FactFilter
) -> DataFrame:
    """Overwrite all reports in one commit, and return per-period row counts and totals for the written tables."""

    def compute_control_totals(name: str, report: _ReportSpec) -> DataFrame:
        grouped = store.read(name).groupBy(
            lit(name).alias("report"), expr(report.period).alias("period")
        )
        return grouped.agg(
            count("*").alias("report_rows"),
            total(expr(report.actual)).alias("actual_total"),
            total(expr(report.budget)).alias("budget_total"),
        )

    reports = _build_reports(warehouse, close_period, fact_filter)
    with store.transaction():
        run_concurrently(
            store.spark,
            *(
                partial(store.write, name, report.rows)
                for name, report in reports.items()
            ),
        )
    return union_all(
        *(compute_control_totals(name, report) for name, report in reports.items())
    )
