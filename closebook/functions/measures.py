"""P&L measures over rows with the fact table's `pnl_group`, `scenario` and `amount` columns."""

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from closebook.functions.money import total
from closebook.rules import ACTUAL, BUDGET, COST_GROUPS, REVENUE


def is_actual() -> Column:
    """Return whether the row belongs to the actual (ledger) scenario."""
    return col("scenario") == ACTUAL


def is_budget() -> Column:
    """Return whether the row belongs to the budget scenario."""
    return col("scenario") == BUDGET


def is_revenue(group_col: str = "pnl_group") -> Column:
    """Return whether the P&L group in `group_col` is revenue."""
    return col(group_col) == REVENUE


def ebit_contribution(
    group_col: str = "pnl_group", amount_col: str = "amount"
) -> Column:
    """Return a signed amount's contribution to EBIT, or null for groups excluded from EBIT."""
    return when(is_revenue(group_col), col(amount_col)).when(
        col(group_col).isin(*COST_GROUPS), -col(amount_col)
    )


def sum_by_scenario(prefix: str, amount: Column) -> list[Column]:
    """Return aggregate expressions that sum `amount` as `<prefix>_actual` and `<prefix>_budget`."""
    return [
        total(amount, is_actual()).alias(f"{prefix}_actual"),
        total(amount, is_budget()).alias(f"{prefix}_budget"),
    ]


def sum_revenue_and_ebit() -> list[Column]:
    """Return aggregate expressions for `revenue_actual`, `revenue_budget`, `ebit_actual` and `ebit_budget`."""
    revenue = when(is_revenue(), col("amount"))
    return [
        *sum_by_scenario("revenue", revenue),
        *sum_by_scenario("ebit", ebit_contribution()),
    ]
