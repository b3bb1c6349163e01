"""Build the P&L fact table by mapping ledger lines and budget cells to P&L groups and normalizing signs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    lit,
    row_number,
    when,
)

from closebook.functions.periods import in_year, parse_date, date_to_period
from closebook.operators.cleaning import (
    parse_ledger,
    dedup_ledger_hashing_memos,
    normalize_accounts,
)
from closebook.rules import ACTUAL, BUDGET, CREDIT_GROUPS, UNMAPPED
from closebook.scaling.frames import union_all
from closebook.scaling.joins import lookup_join
from closebook.schemas import FACT, conform_to_schema


def dedup_chart(chart: DataFrame) -> DataFrame:
    """Deduplicate the manually maintained chart of accounts by `account`, so joins cannot double-count amounts.

    Keeps the first row by `pnl_order`, `pnl_group` and `sub_group`, ascending with nulls last.
    """
    attributes = ("pnl_order", "pnl_group", "sub_group")
    account_window = Window.partitionBy("account").orderBy(
        *(asc_nulls_last(name) for name in attributes)
    )
    normalized = normalize_accounts(chart.filter(col("account_name").isNotNull()))
    deduped = normalized.withColumn("choice", row_number().over(account_window)).filter(
        col("choice") == 1
    )
    return deduped.select("account", *attributes)


def map_accounts(df: DataFrame, chart: DataFrame) -> DataFrame:
    """Add `pnl_group`, `sub_group` and `in_chart`. Accounts without a group default to UNMAPPED."""
    account_groups = dedup_chart(chart).select(
        "account", "pnl_group", "sub_group", lit(True).alias("in_chart")
    )
    return lookup_join(df, account_groups, ["account"]).withColumns(
        {
            "pnl_group": coalesce("pnl_group", lit(UNMAPPED)),
            "sub_group": coalesce("sub_group", "account"),
            "in_chart": col("in_chart").isNotNull(),
        }
    )


def apply_sign_convention(
    df: DataFrame, credit_groups: Sequence[str] = CREDIT_GROUPS
) -> DataFrame:
    """Negate amounts in the credit groups, so that revenue and costs are positive and refunds are negative."""
    amount = col("amount")
    return df.withColumn(
        "amount", when(col("pnl_group").isin(*credit_groups), -amount).otherwise(amount)
    )


def map_and_sign(df: DataFrame, chart: DataFrame) -> DataFrame:
    """Map cleaned ledger lines or budget cells to P&L groups and apply the sign convention."""
    return apply_sign_convention(map_accounts(df, chart))


def to_fact(df: DataFrame, scenario: str) -> DataFrame:
    """Add `scenario` to mapped and signed rows and conform them to the fact schema."""
    return conform_to_schema(df.withColumn("scenario", lit(scenario)), FACT)


def union_scenarios(*facts: DataFrame) -> DataFrame:
    """Union the facts of several scenarios. Duplicates are kept because the fact table has no unique key."""
    return union_all(*facts)


def build_actual_fact(ledger: DataFrame, chart: DataFrame) -> DataFrame:
    """Deduplicate and parse the raw ledger, then build one Actual fact row per line."""
    return to_fact(
        map_and_sign(parse_ledger(dedup_ledger_hashing_memos(ledger)), chart), ACTUAL
    )


def build_budget_fact(cells: DataFrame, chart: DataFrame) -> DataFrame:
    """Build one Budget fact row per budget cell."""
    return to_fact(map_and_sign(cells, chart), BUDGET)


def build_fact(ledger: DataFrame, cells: DataFrame, chart: DataFrame) -> DataFrame:
    """Build the full fact table from the raw ledger and the budget cells."""
    return union_scenarios(
        build_actual_fact(ledger, chart), build_budget_fact(cells, chart)
    )


def remap_fact(fact: DataFrame, chart: DataFrame) -> DataFrame:
    """Remap the fact table to another chart of accounts.

    Reapplying the sign convention restores the source sign, so the source data is not needed.
    """
    source_signed = apply_sign_convention(fact).drop("pnl_group")
    return map_and_sign(source_signed, chart).select(*fact.columns)


def filter_fact(
    fact: DataFrame,
    period: str | None = None,
    year: int | None = None,
    scenario: str | None = None,
    groups: Sequence[str] | None = None,
) -> DataFrame:
    """Return rows matching all given filters. On the stored fact table, each is pushed down to the scan."""
    if period is not None:
        fact = fact.filter(col("period") == period)
    if year is not None:
        fact = fact.filter(in_year(col("period"), year))
    if scenario is not None:
        fact = fact.filter(col("scenario") == scenario)
    if groups is not None:
        fact = fact.filter(col("pnl_group").isin(list(groups)))
    return fact


def filter_ledger_by_periods(ledger: DataFrame, periods: Sequence[str]) -> DataFrame:
    """Return the raw ledger rows posted in the given periods.

    Duplicates share a posting date, so this filter is safe to apply before deduplication.
    """
    return ledger.filter(
        date_to_period(parse_date(col("posting_date"))).isin(list(periods))
    )


def filter_ledger_by_groups(
    ledger: DataFrame, chart: DataFrame, groups: Sequence[str]
) -> DataFrame:
    """Return the raw ledger rows in the given P&L groups. Like `filter_ledger_by_periods`, reduces shuffle size."""
    return filter_fact(
        map_accounts(normalize_accounts(ledger), chart), groups=groups
    ).select(*ledger.columns)


def drop_null_periods(df: DataFrame) -> DataFrame:
    """Drop rows with a null period."""
    return df.filter(col("period").isNotNull())


def aggregate_balances(fact: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum amounts by `keys`, P&L group and scenario, with the row count in `fact_rows`.

    Every measure gives the same result on the balances as on the fact table, so reports pre-aggregate
    and join their dimensions to the much smaller output. Balances can be rolled up again to a coarser grain.
    """
    row_count = F.sum("fact_rows") if "fact_rows" in fact.columns else count("*")
    return fact.groupBy(*keys, "pnl_group", "scenario").agg(
        F.sum("amount").alias("amount"), row_count.alias("fact_rows")
    )
