"""The P&L statement and its headline figures.

Operators take grouping columns in `by`, so a single job covers every period, store or region.
Variance is actual minus budget on every line, including costs.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bool_or,
    col,
    collect_list,
    explode,
    expr,
    lit,
    map_from_entries,
    posexplode,
    struct,
    try_element_at,
    when,
)

from closebook.functions.measures import (
    is_actual,
    is_budget,
    sum_by_scenario,
    sum_revenue_and_ebit,
)
from closebook.functions.money import (
    divide_half_even,
    format_millions,
    format_percent,
    coalesce_zero,
    percent,
    rounded_percent,
    total,
    whole_millions,
)
from closebook.functions.periods import periods_of_year, year_of
from closebook.operators.facts import aggregate_balances, filter_fact
from closebook.rules import COGS, COST_GROUPS, STATEMENT_LINES
from closebook.scaling.joins import lookup_join

BY_PERIOD = ("period",)
FINEST_GRAIN = ("period", "cost_center", "account", "pnl_group")

HEADLINE_AMOUNTS = (
    "revenue_actual",
    "revenue_budget",
    "revenue_var",
    "ebit_actual",
    "ebit_budget",
    "ebit_var",
)

# Numerator and denominator of each headline percentage, so that it can be rounded from exact values.
HEADLINE_RATIOS = {
    "revenue_var_pct": ("revenue_var", "revenue_budget"),
    "margin_actual_pct": ("gross_profit_actual", "revenue_actual"),
    "margin_budget_pct": ("gross_profit_budget", "revenue_budget"),
    "ebit_var_pct": ("ebit_var", "ebit_budget"),
}

_REVENUE_KPIS = ("revenue_actual", "revenue_budget", "revenue_var", "revenue_var_pct")
_MARGIN_KPIS = ("margin_actual_pct", "margin_budget_pct", "margin_gap_pts")
_EBIT_KPIS = ("ebit_actual", "ebit_budget", "ebit_var", "ebit_var_pct")


def scenario_variance(fact: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute `actual`, `budget` and `variance` per key. Conditional sums need one shuffle; a pivot needs two."""
    sums = fact.groupBy(*keys).agg(
        total("amount", is_actual()).alias("actual"),
        total("amount", is_budget()).alias("budget"),
    )
    return sums.withColumn("variance", col("actual") - col("budget"))


def pnl_statement(
    fact: DataFrame,
    by: Sequence[str] = BY_PERIOD,
    lines: Sequence[str] = STATEMENT_LINES,
) -> DataFrame:
    """Return one row per statement line for each `by` group. Lines with no fact rows have null amounts, not 0."""
    line_entry = struct("pnl_group", struct("actual", "budget", "variance"))
    # The collected list holds at most one entry per statement line.
    line_entries = collect_list(when(col("pnl_group").isin(*lines), line_entry))
    statements = (
        scenario_variance(fact, [*by, "pnl_group"])
        .groupBy(*by)
        .agg(map_from_entries(line_entries).alias("found"))
    )
    return (
        statements.select(
            *by, "found", posexplode(lit(list(lines))).alias("index", "pnl_group")
        )
        .withColumn("figures", try_element_at("found", "pnl_group"))
        .select(*by, (col("index") + 1).alias("line_order"), "pnl_group", "figures.*")
    )


def headline_totals(fact: DataFrame, by: Sequence[str] = BY_PERIOD) -> DataFrame:
    """Compute the unrounded totals for all headline figures. A missing P&L group or scenario counts as 0."""
    cogs = when(col("pnl_group") == COGS, col("amount"))
    sums = (
        aggregate_balances(fact, by)
        .groupBy(*by)
        .agg(*sum_revenue_and_ebit(), *sum_by_scenario("cogs", cogs))
    )
    return sums.selectExpr(
        "*",
        "revenue_actual - revenue_budget AS revenue_var",
        "ebit_actual - ebit_budget AS ebit_var",
        "revenue_actual - cogs_actual AS gross_profit_actual",
        "revenue_budget - cogs_budget AS gross_profit_budget",
    )


def _ratio_operands(name: str) -> tuple[Column, Column]:
    numerator, denominator = HEADLINE_RATIOS[name]
    return col(numerator), col(denominator)


def headline_kpis(fact: DataFrame, by: Sequence[str] = BY_PERIOD) -> DataFrame:
    """Compare revenue, gross margin and EBIT with budget, without rounding. A zero denominator gives null."""
    return (
        headline_totals(fact, by)
        .withColumns(
            {name: percent(*_ratio_operands(name)) for name in HEADLINE_RATIOS}
        )
        .withColumn(
            "margin_gap_pts", col("margin_actual_pct") - col("margin_budget_pct")
        )
        .select(*by, *_REVENUE_KPIS, *_MARGIN_KPIS, *_EBIT_KPIS)
    )


def revenue_variance(fact: DataFrame, by: Sequence[str] = BY_PERIOD) -> DataFrame:
    """Return actual and budget revenue, with the variance as an amount and as a percentage of budget."""
    return headline_kpis(fact, by).select(*by, *_REVENUE_KPIS)


def gross_margin(fact: DataFrame, by: Sequence[str] = BY_PERIOD) -> DataFrame:
    """Return revenue less COGS as a percentage of revenue per scenario, and the gap in percentage points."""
    return headline_kpis(fact, by).select(*by, *_MARGIN_KPIS)


def ebit(fact: DataFrame, by: Sequence[str] = BY_PERIOD) -> DataFrame:
    """Compare EBIT with budget. The percentage divides by the signed budget, so a budgeted loss flips its sign."""
    return headline_kpis(fact, by).select(*by, *_EBIT_KPIS)


def round_headlines(totals: DataFrame, by: Sequence[str] = BY_PERIOD) -> DataFrame:
    """Round `headline_totals` for reporting: amounts to whole millions (`_m`), percentages to one decimal."""
    return totals.select(
        *by,
        *(whole_millions(col(name)).alias(f"{name}_m") for name in HEADLINE_AMOUNTS),
        *(
            rounded_percent(*_ratio_operands(name)).alias(name)
            for name in HEADLINE_RATIOS
        ),
    )


def format_figures(
    totals: DataFrame, figures: Sequence[str], by: Sequence[str] = BY_PERIOD
) -> DataFrame:
    """Format the given figures from `headline_totals` as display strings. Variances always include a sign."""

    def format_figure(name: str) -> Column:
        show_plus = "_var" in name
        if name in HEADLINE_RATIOS:
            return format_percent(*_ratio_operands(name), show_plus)
        return format_millions(col(name), show_plus)

    return totals.select(*by, *(format_figure(name).alias(name) for name in figures))


def gross_profit_bridge(fact: DataFrame, by: Sequence[str] = BY_PERIOD) -> DataFrame:
    """Split the gross profit variance into `sales_effect` and `margin_effect`.

    The sales effect is the revenue variance at the budgeted margin, or 0 if there is no budgeted revenue.
    The margin effect is the remainder, caused by COGS deviating from its budgeted share of revenue.
    """
    sales_effect_numerator = col("revenue_var") * col("gross_profit_budget")
    return (
        headline_totals(fact, by)
        .withColumn(
            "sales_effect",
            coalesce_zero(
                divide_half_even(sales_effect_numerator, col("revenue_budget"), 2)
            ),
        )
        .withColumn(
            "margin_effect",
            expr("gross_profit_actual - gross_profit_budget - sales_effect"),
        )
        .select(
            *by,
            "gross_profit_budget",
            "sales_effect",
            "margin_effect",
            "gross_profit_actual",
        )
    )


def account_flux(
    actuals: DataFrame, period: str, last_month: str, last_year: str
) -> DataFrame:
    """Compute the month-over-month and year-over-year change in each account's actuals for `period`.

    Flux analysis needs no budget, so it also covers unbudgeted accounts.
    """
    months = {"amount": period, "last_month": last_month, "last_year": last_year}
    flux = (
        actuals.filter(col("period").isin(*months.values()))
        .groupBy("account", "pnl_group")
        .agg(
            *(
                total("amount", col("period") == month).alias(name)
                for name, month in months.items()
            )
        )
    )
    baselines = {"month_pct": "last_month", "year_pct": "last_year"}
    return flux.withColumns(
        {
            name: percent(col("amount") - col(base), F.abs(base))
            for name, base in baselines.items()
        }
    )


def ytd_and_outlook(
    fact: DataFrame, close_period: str, by: Sequence[str] = ("cost_center", "pnl_group")
) -> DataFrame:
    """Compute year-to-date variance and full-year outlook for each month from January through `close_period`.

    The outlook is year-to-date actuals plus the budget for the remaining months.
    """
    year = year_of(close_period)
    monthly = scenario_variance(filter_fact(fact, year=year), [*by, "period"])
    yearly = monthly.groupBy(*by).agg(
        collect_list(struct("period", "actual", "budget")).alias("twelve_months"),
        total("budget").alias("year_budget"),
    )

    def sum_ytd(scenario: str) -> Column:
        ytd_months = F.filter(
            "twelve_months", lambda month: month["period"] <= col("period")
        )
        return aggregate(
            ytd_months, coalesce_zero(lit(0)), lambda acc, month: acc + month[scenario]
        )

    closed_periods = [
        period for period in periods_of_year(year) if period <= close_period
    ]
    return (
        yearly.withColumn("period", explode(lit(closed_periods)))
        .withColumns({"ytd_actual": sum_ytd("actual"), "ytd_budget": sum_ytd("budget")})
        .withColumn("ytd_variance", col("ytd_actual") - col("ytd_budget"))
        .withColumn("outlook", col("year_budget") + col("ytd_variance"))
        .select(
            *by,
            "period",
            "ytd_actual",
            "ytd_budget",
            "ytd_variance",
            "year_budget",
            "outlook",
        )
    )


def ebit_walk(
    fact: DataFrame, bridge: DataFrame, by: Sequence[str] = BY_PERIOD
) -> DataFrame:
    """Build the waterfall from budget EBIT to actual EBIT for each `by` group with rows in both scenarios.

    `bridge` is the `bridge_summary` for the same `by`. Overspending is a negative step.
    """
    cost_saving = when(is_budget(), col("amount")).when(is_actual(), -col("amount"))
    sums = (
        aggregate_balances(fact, by)
        .groupBy(*by)
        .agg(
            *sum_revenue_and_ebit(),
            *(
                total(cost_saving, col("pnl_group") == group).alias(group)
                for group in COST_GROUPS
            ),
            (bool_or(is_actual()) & bool_or(is_budget())).alias("comparable"),
        )
    )
    volume = coalesce_zero("volume_effect")
    price = coalesce_zero("price_effect")
    amounts = {
        "Budget EBIT": col("ebit_budget"),
        "Volume": volume,
        "Price": price,
        "Other revenue": col("revenue_actual") - col("revenue_budget") - volume - price,
        **{group: col(group) for group in COST_GROUPS},
    }
    steps = [
        struct(
            lit(step).alias("step"),
            amount.alias("amount"),
            running_total.alias("running_total"),
        )
        for (step, amount), running_total in zip(
            amounts.items(), accumulate(amounts.values())
        )
    ]
    return (
        lookup_join(sums.filter("comparable"), bridge, by)
        .select(*by, posexplode(array(*steps)).alias("index", "walked"))
        .select(*by, (col("index") + 1).alias("step_no"), "walked.*")
    )
