"""Build the account, cost center and date dimensions of the star schema."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    element_at,
    lit,
    substring,
)

from closebook.functions.periods import MONTH_NAMES
from closebook.functions.text import position_in
from closebook.operators.cleaning import normalize_accounts, parse_posting_dates
from closebook.operators.facts import build_fact, drop_null_periods, dedup_chart
from closebook.rules import GROUP_DISPLAY_ORDER, UNMAPPED
from closebook.scaling.frames import with_pushdown_barrier
from closebook.scaling.ordering import with_row_number
from closebook.scaling.scratch import materialize
from closebook.schemas import DIM_ACCOUNT, DIM_COSTCENTER, DIM_DATE, conform_to_schema

# Non-store cost centers that appear in postings.
_OTHER_COST_CENTERS = """
    VALUES ('HQ', 'Head Office', 'HQ', 'HQ', NULL),
           ('UNASSIGNED', 'Unassigned', 'Unknown', 'Unknown', NULL)
    AS other(cost_center, store_name, region, format, open_date)
"""


class Warehouse(NamedTuple):
    """The four tables of the star schema."""

    fact_pnl: DataFrame
    dim_account: DataFrame
    dim_costcenter: DataFrame
    dim_date: DataFrame


def find_missing_keys(fact: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Return the distinct non-null values of `key` in the fact table that are missing from the dimension."""
    return fact.select(key).dropna().distinct().join(dimension, key, "left_anti")


def add_group_order(
    df: DataFrame, order: Sequence[str] = GROUP_DISPLAY_ORDER
) -> DataFrame:
    """Add `group_order`, the sort key for P&L groups in reports. It is null for groups not in `order`."""
    return df.withColumn("group_order", position_in(col("pnl_group"), order))


def build_dim_account(chart: DataFrame, fact: DataFrame) -> DataFrame:
    """Build the account dimension from the chart, adding an UNMAPPED row for each fact `account` missing from it.

    Added rows are numbered by name after the chart's highest `pnl_order`, so every report line has a label.
    """
    mapped = dedup_chart(chart)
    unmapped = find_missing_keys(fact, mapped, "account").withColumn(
        "pnl_group", lit(UNMAPPED)
    )
    max_order = coalesce(chart.agg(F.max("pnl_order")).scalar(), lit(0))
    inferred_members = with_row_number(
        unmapped, ["pnl_group"], ["account"], "position"
    ).select(
        "account",
        "pnl_group",
        col("account").alias("sub_group"),
        (max_order + col("position")).alias("pnl_order"),
    )
    return conform_to_schema(
        add_group_order(mapped.unionByName(inferred_members)), DIM_ACCOUNT
    )


def build_dim_costcenter(stores: DataFrame) -> DataFrame:
    """Build the cost center dimension from the store master, adding head office and unassigned rows if missing."""
    store_rows = conform_to_schema(
        stores.withColumnRenamed("store_code", "cost_center"), DIM_COSTCENTER
    )
    default_rows = conform_to_schema(
        stores.sparkSession.sql(_OTHER_COST_CENTERS), DIM_COSTCENTER
    )
    overrides = store_rows.join(default_rows, "cost_center", "left_semi")
    return store_rows.unionByName(
        default_rows.join(overrides, "cost_center", "left_anti")
    )


def add_calendar(df: DataFrame) -> DataFrame:
    """Add `year`, `month`, `month_name` and `quarter`, derived from `period`."""
    month = substring("period", 6, 2).cast("int")
    return df.withColumns(
        {
            "year": substring("period", 1, 4).cast("int"),
            "month": month,
            "month_name": element_at(lit(list(MONTH_NAMES)), month),
            "quarter": concat(lit("Q"), ceil(month / 3).cast("string")),
        }
    )


def build_dim_date(fact: DataFrame) -> DataFrame:
    """Build the date dimension with one row per `period` in the fact table. Gaps between months are not filled."""
    return conform_to_schema(
        add_calendar(drop_null_periods(fact).select("period").distinct()), DIM_DATE
    )


def get_distinct_accounts(ledger: DataFrame, budget_cells: DataFrame) -> DataFrame:
    """Return the fact table's `account` values without building it. Each distinct raw name is normalized once."""
    accounts = normalize_accounts(ledger.select("account_name").distinct())
    return (
        with_pushdown_barrier(accounts, ["account"])
        .select("account")
        .union(budget_cells.select("account"))
    )


def get_ledger_periods(ledger: DataFrame) -> DataFrame:
    """Return the raw ledger's `period` values without cleaning it. Each distinct raw date is parsed once."""
    return with_pushdown_barrier(
        parse_posting_dates(ledger.select("posting_date").distinct()), ["period"]
    ).select("period")


def get_distinct_periods(ledger: DataFrame, budget_cells: DataFrame) -> DataFrame:
    """Return the fact table's `period` values without building it."""
    return get_ledger_periods(ledger).union(budget_cells.select("period"))


def build_warehouse(
    ledger: DataFrame, budget_cells: DataFrame, chart: DataFrame, stores: DataFrame
) -> Warehouse:
    """Build the star schema directly from the sources, for reports that do not persist the fact table."""
    return Warehouse(
        fact_pnl=build_fact(ledger, budget_cells, chart),
        dim_account=materialize(
            build_dim_account(chart, get_distinct_accounts(ledger, budget_cells))
        ),
        dim_costcenter=build_dim_costcenter(stores),
        dim_date=materialize(
            build_dim_date(get_distinct_periods(ledger, budget_cells))
        ),
    )
