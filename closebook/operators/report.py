"""The close report in millions, as a long-format table of section, item, measure and value."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, inline, lit, struct, when

from closebook.functions.money import MILLION, divide_half_even, whole_millions
from closebook.operators.bridge import BRIDGE_STEPS, bridge_by_category, sales_bridge
from closebook.operators.facts import filter_fact
from closebook.operators.statements import (
    headline_totals,
    pnl_statement,
    round_headlines,
)
from closebook.operators.stores import attach_store_names, rank_stores, store_variance
from closebook.scaling.frames import run_concurrently, union_all

_VALUE_TYPE = "decimal(38,1)"

# Rows of the headline section, as (item, measure, source column in the `round_headlines` output).
_HEADLINES = (
    ("revenue", "actual", "revenue_actual_m"),
    ("revenue", "budget", "revenue_budget_m"),
    ("revenue", "variance", "revenue_var_m"),
    ("revenue", "variance_pct", "revenue_var_pct"),
    ("gross_margin", "actual_pct", "margin_actual_pct"),
    ("gross_margin", "budget_pct", "margin_budget_pct"),
    ("ebit", "actual", "ebit_actual_m"),
    ("ebit", "budget", "ebit_budget_m"),
    ("ebit", "variance", "ebit_var_m"),
)


def _figure_struct(item: Column, measure: str, value: Column) -> Column:
    return struct(
        item.alias("item"),
        lit(measure).alias("measure"),
        value.cast(_VALUE_TYPE).alias("value"),
    )


def _figures_in_millions(item: Column, measures: Sequence[str]) -> list[Column]:
    return [
        _figure_struct(item, measure, whole_millions(col(measure)))
        for measure in measures
    ]


def _build_section(
    df: DataFrame,
    section: Column,
    figures: Sequence[Column],
    item_order: str = "NULL",
    store_name: str = "NULL",
) -> DataFrame:
    return df.select(
        section.alias("section"),
        inline(array(*figures)),
        expr(f"int({item_order}) AS item_order"),
        expr(f"string({store_name}) AS store_name"),
    )


def _build_statement_section(fact: DataFrame) -> DataFrame:
    figures = _figures_in_millions(col("pnl_group"), ["actual", "budget", "variance"])
    return _build_section(
        pnl_statement(fact), lit("statement"), figures, item_order="line_order"
    )


def _build_headline_section(fact: DataFrame) -> DataFrame:
    figures = [
        _figure_struct(lit(item), measure, col(column))
        for item, measure, column in _HEADLINES
    ]
    return _build_section(
        round_headlines(headline_totals(fact)), lit("headline"), figures
    )


def _build_store_section(fact: DataFrame, dim_costcenter: DataFrame) -> DataFrame:
    ranking = attach_store_names(rank_stores(store_variance(fact)), dim_costcenter)
    figures = _figures_in_millions(col("cost_center"), ["variance"])
    return _build_section(
        ranking,
        lit("stores"),
        figures,
        item_order="store_rank",
        store_name="store_name",
    )


def _build_bridge_section(effects: DataFrame) -> DataFrame:
    section = when(col("is_total"), "bridge").otherwise("categories")
    item = when(col("is_total"), "total").otherwise(col("category"))
    residual = _figure_struct(
        item, "residual", divide_half_even(col("residual"), lit(MILLION), 1)
    )
    rows = _build_section(
        bridge_by_category(effects),
        section,
        [*_figures_in_millions(item, BRIDGE_STEPS), residual],
    )
    return rows.filter("section = 'bridge' OR measure != 'residual'")


def build_variance_report(
    fact: DataFrame,
    dim_costcenter: DataFrame,
    actual_sales: DataFrame,
    budget_sales: DataFrame,
    period: str,
) -> DataFrame:
    """Build the P&L statement, headline figures, store ranking and price/volume bridge for one period.

    Rounding is applied last, so a variance may differ by 1 from rounded actual minus rounded budget.
    """
    fact, actual_sales, budget_sales = (
        filter_fact(df, period) for df in (fact, actual_sales, budget_sales)
    )
    sections = run_concurrently(
        fact.sparkSession,
        lambda: _build_statement_section(fact),
        lambda: _build_headline_section(fact),
        lambda: _build_store_section(fact, dim_costcenter),
        lambda: _build_bridge_section(sales_bridge(actual_sales, budget_sales)),
    )
    return union_all(*sections)
