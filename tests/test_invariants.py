"""Test accounting identities that must hold across reports regardless of input data quality."""

import pytest

from closebook.operators.cleaning import dedup_ledger
from closebook.operators.facts import build_actual_fact
from closebook.plans.catalog import PLANS
from closebook.sources.inputs import read_inputs
from tests.support.tables import collect_sorted_rows


@pytest.fixture(scope="module")
def report(spark, messy_dir):
    return lambda name: PLANS[name](spark, messy_dir)


def test_fact_is_unaffected_by_repartitioning_and_duplicate_inputs(spark, messy_dir):
    ledger, chart = read_inputs(spark, messy_dir, "gl_raw", "chart_of_accounts")
    duplicated_ledger = ledger.unionByName(dedup_ledger(ledger)).repartition(7)
    assert collect_sorted_rows(
        build_actual_fact(duplicated_ledger, chart.union(chart))
    ) == collect_sorted_rows(build_actual_fact(ledger, chart))


def test_fact_row_counts_and_amounts_reconcile_to_ledger(report):
    is_balanced = "fact_rows = raw_rows - duplicate_rows AND fact_amount = raw_amount - duplicate_amount + sign_adjustment"
    assert set(
        collect_sorted_rows(report("ledger_to_fact_trail").selectExpr(is_balanced))
    ) == {(True,)}


def test_ebit_walk_ends_at_actual_ebit(report):
    final_totals = collect_sorted_rows(
        report("ebit_walk").filter("step_no = 9"), "period", "running_total"
    )
    assert final_totals and set(final_totals) <= set(
        collect_sorted_rows(report("headline_kpis"), "period", "ebit_actual")
    )


def test_allocations_sum_to_hq_costs_in_periods_with_store_revenue(report):
    actuals = report("pnl_fact").filter("scenario = 'Actual'")
    revenue = actuals.filter(
        "pnl_group = 'Revenue' AND cost_center NOT IN ('HQ', 'UNASSIGNED')"
    )
    stores_with_revenue = (
        revenue.groupBy("period", "cost_center")
        .sum("amount")
        .filter("`sum(amount)` > 0")
    )
    hq_costs = actuals.filter(
        "cost_center = 'HQ' AND pnl_group IN ('COGS', 'Store Opex', 'G&A', 'D&A', 'UNMAPPED')"
    )
    cost_pools = (
        hq_costs.join(stores_with_revenue, "period", "left_semi")
        .groupBy("period")
        .sum("amount")
    )
    assert collect_sorted_rows(
        report("hq_cost_allocation").groupBy("period").sum("allocated")
    ) == collect_sorted_rows(cost_pools)
