"""Operator tests on a small month-end close with hand-calculated expected values."""

from datetime import datetime

import pytest

from closebook import schemas
from closebook.operators import (
    bridge,
    dimensions,
    facts,
    quality,
    statements,
    stores,
    tie_out,
)
from closebook.operators.cleaning import parse_budget_cells, clean_ledger
from closebook.operators.payloads import build_payloads
from closebook.scaling.scratch import materialize
from closebook.sources.inputs import read_input
from tests.support import small_books
from tests.support.tables import create_df, collect_sorted_rows

MILLION = 1_000_000


@pytest.fixture(scope="module")
def table(spark, small_dir):
    return lambda name: read_input(spark, small_dir, name)


@pytest.fixture(scope="module")
def fact(table):
    budget_cells_df = parse_budget_cells(table("budget_wide"))
    return materialize(
        facts.build_fact(table("gl_raw"), budget_cells_df, table("chart_of_accounts"))
    )


@pytest.fixture(scope="module")
def september(fact):
    return facts.filter_fact(fact, "2026-09")


@pytest.fixture(scope="module")
def effects(table):
    return bridge.sales_bridge(table("actual_drivers"), table("budget_drivers"))


def test_removes_only_exact_duplicates(table):
    assert collect_sorted_rows(clean_ledger(table("gl_raw")), "line_id") == [
        (n,) for n in (1, 3, 4, 6, 7, 8, 9, 10, 11)
    ]


def test_deduplication_key_includes_extra_ledger_columns(spark):
    rows = [
        (*row, branch) for row, branch in zip(small_books.LEDGER, ["north", "south"])
    ]
    assert (
        clean_ledger(
            create_df(spark, {**schemas.RAW_LEDGER, "branch": "string"}, rows)
        ).count()
        == 2
    )


def test_filter_fact(fact):
    counts = [
        facts.filter_fact(fact, **filters).count()
        for filters in (
            {},
            {"scenario": "Budget"},
            {"year": 2025},
            {"period": "2026-08", "groups": ["Revenue"]},
        )
    ]
    assert counts == [57, 48, 0, 3]


def test_pnl_statement(september):
    assert collect_sorted_rows(statements.pnl_statement(september, by=[])) == [
        (1, "Revenue", 3100 * MILLION, 3300 * MILLION, -200 * MILLION),
        (2, "COGS", 1700 * MILLION, 1650 * MILLION, 50 * MILLION),
        (3, "Store Opex", 600 * MILLION, 500 * MILLION, 100 * MILLION),
        (4, "G&A", None, None, None),
        (5, "UNMAPPED", 50 * MILLION, 0, 50 * MILLION),
        (6, "D&A", None, None, None),
        (7, "Below EBIT", 70 * MILLION, 0, 70 * MILLION),
    ]


def test_revenue_variance_gross_margin_and_ebit(september):
    def approx_pct(percentage):
        return pytest.approx(percentage, abs=0.05)

    assert collect_sorted_rows(statements.revenue_variance(september)) == [
        ("2026-09", 3100 * MILLION, 3300 * MILLION, -200 * MILLION, approx_pct(-6.1))
    ]
    assert collect_sorted_rows(statements.gross_margin(september)) == [
        ("2026-09", approx_pct(45.2), 50.0, approx_pct(-4.8))
    ]
    assert collect_sorted_rows(statements.ebit(september)) == [
        ("2026-09", 750 * MILLION, 1150 * MILLION, -400 * MILLION, approx_pct(-34.8))
    ]


def test_unassigned_revenue_is_ranked_like_a_store(september):
    ranking_df = stores.rank_stores(stores.store_variance(september))
    expected = [
        (1, "ST-01", -500 * MILLION),
        (2, "UNASSIGNED", 100 * MILLION),
        (3, "ST-02", 200 * MILLION),
    ]
    assert (
        collect_sorted_rows(ranking_df, "store_rank", "cost_center", "variance")
        == expected
    )


def test_unmapped_account_gets_dimension_row(table, fact):
    dim_account_df = dimensions.build_dim_account(table("chart_of_accounts"), fact)
    assert ("Card Fees", "UNMAPPED", "Card Fees", 5, 6) in collect_sorted_rows(
        dim_account_df
    )
    assert dimensions.find_missing_keys(fact, dim_account_df, "account").isEmpty()


def test_bridge_attributes_unsold_items_to_volume_and_unbudgeted_items_to_price(
    effects,
):
    assert collect_sorted_rows(
        effects, "store", "category", "volume_effect", "price_effect"
    ) == [
        ("ST-01", "Beverage", -300 * MILLION, 0),
        ("ST-01", "Food", -200 * MILLION, 0),
        ("ST-02", "Food", 0, 200 * MILLION),
        ("ST-03", "Food", 0, 100 * MILLION),
    ]
    assert collect_sorted_rows(bridge.bridge_summary(effects)) == [
        ("2026-09", 3300 * MILLION, -500 * MILLION, 300 * MILLION, 3100 * MILLION, 0)
    ]


def test_build_payloads(september, effects):
    misses = [("ST-01", -500), ("UNASSIGNED", 100)]
    beats = [("ST-02", 200), ("UNASSIGNED", 100)]
    assert collect_sorted_rows(build_payloads(september, effects, k=2)) == [
        (
            "2026-09",
            (3100, 3300, -200, -6.1),
            (45.2, 50.0),
            (750, 1150, -400, -34.8),
            (-500, 300),
            misses,
            beats,
        )
    ]


def test_tie_out_ignores_periods_present_in_only_one_source(table, fact):
    assert collect_sorted_rows(
        tie_out.find_common_periods(fact, table("actual_drivers"))
    ) == [("2026-09",)]
    quality.enforce_checks(quality.check_tie_out(fact, table("actual_drivers")))


def test_control_total(fact):
    assert [
        quality.check_row_count(fact, total).first().passed for total in (57, 58)
    ] == [True, False]


def test_every_warehouse_check_fails_on_invalid_data(spark, table, fact):
    # Synthetic rows that each violate one rule.
    invalid_rows = [
        ("2026-09", "ST-01", "Sales Food", "Revenue", 1, "Actual"),
        (None, "ST-01", "Rent", "Store Opex", 1, "Actual"),
        ("2026-01", "ST-09", "Rent", None, 1, "Budget"),
        ("2026-01", None, "Rent", "Store Opex", 1, "Budget"),
    ]
    invalid_fact_df = fact.union(create_df(spark, schemas.FACT, invalid_rows))
    report_df = materialize(
        quality.run_warehouse_checks(
            invalid_fact_df, table("gl_raw"), table("actual_drivers"), 2026
        )
    )
    expected = [(1, 1, 0), (2, 11, 9), (3, 1, 0), (4, 1, 0), (5, 1, 0), (6, 1, 0)]
    assert (
        collect_sorted_rows(report_df, "check_no", "observed", "expected") == expected
    )
    assert set(collect_sorted_rows(report_df, "passed", "gate_open")) == {
        (False, False)
    }
    with pytest.raises(
        quality.QualityCheckError, match="revenue_tie_out.*cost_center_not_null"
    ):
        quality.enforce_checks(report_df)


def test_swapped_day_and_month_fails_latest_period_check(spark):
    swapped_date_row = (
        12,
        "D9",
        "9/10/2026",
        "HQ",
        "Rent",
        "1",
        None,
        datetime(2026, 9, 10),
    )
    lines_df = clean_ledger(
        create_df(spark, schemas.RAW_LEDGER, [*small_books.LEDGER, swapped_date_row])
    )
    assert collect_sorted_rows(quality.check_latest_period(lines_df, "2026-09")) == [
        ("latest_period", "2026-10", "2026-09", False)
    ]
