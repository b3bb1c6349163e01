"""Audit reports for the ledger load: removed duplicates, unparseable values and unmapped keys."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_get,
    bit_or,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    size,
    struct,
    when,
)

from closebook.functions.measures import is_actual, is_budget, is_revenue
from closebook.functions.money import total
from closebook.functions.periods import month_bit, periods_of_year
from closebook.operators.cleaning import (
    get_dedup_columns,
    parse_ledger,
    count_duplicates,
    dedup_ledger,
    normalize_accounts,
)
from closebook.operators.facts import (
    apply_sign_convention,
    aggregate_balances,
    build_fact,
    map_accounts,
    dedup_chart,
    filter_fact,
)
from closebook.operators.statements import scenario_variance
from closebook.rules import UNASSIGNED, UNMAPPED
from closebook.scaling.frames import is_large, combine_single_rows
from closebook.scaling.joins import lookup_join, partitioned_lookup_join
from closebook.scaling.scratch import materialize
from closebook.scaling.screens import prefilter_for_join


def dedup_audit(ledger: DataFrame, id_column: str = "line_id") -> DataFrame:
    """Return one row with the ledger's row counts before and after deduplication, and the difference."""
    row_counts = count_duplicates(ledger, id_column).agg(
        coalesce(F.sum("copies"), lit(0)).alias("rows_before"),
        count("*").alias("rows_after"),
    )
    return row_counts.withColumn("rows_removed", col("rows_before") - col("rows_after"))


def find_removed_duplicates(ledger: DataFrame) -> DataFrame:
    """Return each row removed by deduplication, with the ID of the line that was kept."""
    duplicate_groups = materialize(
        count_duplicates(ledger)
        .filter(col("copies") > 1)
        .withColumnRenamed("line_id", "kept_line_id")
    )
    dedup_columns = get_dedup_columns(ledger)
    if is_large(ledger):
        duplicate_rows = partitioned_lookup_join(
            prefilter_for_join(ledger, duplicate_groups, dedup_columns),
            duplicate_groups,
            dedup_columns,
            "copies",
        )
    else:
        duplicate_rows = lookup_join(ledger, duplicate_groups, dedup_columns, "inner")
    removed = parse_ledger(duplicate_rows.filter(col("line_id") != col("kept_line_id")))
    return removed.select(
        "line_id",
        "kept_line_id",
        "copies",
        "period",
        "cost_center",
        "account",
        "amount",
    )


def find_ledger_exceptions(
    ledger: DataFrame, chart: DataFrame, close_period: str
) -> DataFrame:
    """Return one row per cleaned line and failed validation rule, with the offending field's raw value."""
    has_account = coalesce(col("account") != "", lit(False))
    rules = {
        "bad_date": (col("posting_day").isNull(), "posting_date"),
        "after_close": (col("period") > close_period, "posting_date"),
        "bad_amount": (col("amount").isNull(), "amount_vnd"),
        "no_account": (~has_account, "account_name"),
        "unmapped_account": (
            has_account & (col("pnl_group") == UNMAPPED),
            "account_name",
        ),
        "no_cost_center": (col("cost_center") == UNASSIGNED, "raw_cost_center"),
    }
    violations = [
        when(
            condition,
            struct(lit(reason).alias("reason"), col(field).alias("raw_value")),
        )
        for reason, (condition, field) in rules.items()
    ]
    lines = map_accounts(parse_ledger(ledger), chart)
    flagged = lines.select("*", inline(array(*violations))).filter(
        col("reason").isNotNull()
    )
    return dedup_ledger(flagged, screened=False).select(
        "line_id", "reason", "document_no", "raw_value", "amount"
    )


def unmapped_report(ledger: DataFrame, chart: DataFrame) -> DataFrame:
    """Summarize the lines, amount, cost centers and period range of each account without a P&L group."""
    lines = map_accounts(parse_ledger(ledger), chart)
    return (
        dedup_ledger(lines.filter(col("pnl_group") == UNMAPPED), screened=False)
        .groupBy("account")
        .agg(
            count("*").alias("lines"),
            total("amount").alias("amount"),
            count_distinct("cost_center").alias("cost_centers"),
            F.min("period").alias("first_period"),
            F.max("period").alias("last_period"),
            bool_or("in_chart").alias("in_chart"),
        )
    )


def chart_conflicts(ledger: DataFrame, cells: DataFrame, chart: DataFrame) -> DataFrame:
    """Find accounts mapped to multiple groups, with the group used, each overruled group and the affected amounts."""
    mappings = normalize_accounts(chart).select(
        "account", coalesce("pnl_group", lit(UNMAPPED)).alias("overruled")
    )
    conflicts = map_accounts(mappings.distinct(), chart).filter(
        col("overruled") != col("pnl_group")
    )
    affected_lines = lookup_join(
        normalize_accounts(ledger), conflicts, ["account"], "left_semi"
    ).drop("account")
    account_totals = scenario_variance(
        build_fact(affected_lines, cells, chart), ["account"]
    )
    return (
        lookup_join(conflicts, account_totals, ["account"])
        .fillna(0)
        .selectExpr(
            "account", "pnl_group", "overruled AS overruled_group", "actual", "budget"
        )
    )


def find_orphan_keys(
    fact: DataFrame, chart: DataFrame, dim_costcenter: DataFrame
) -> DataFrame:
    """Find fact table cost centers and accounts missing from master data, with their row counts and amounts."""
    master_keys = dedup_chart(chart).selectExpr(
        "'account' AS dimension", "account AS key_value"
    )
    master_keys = master_keys.union(
        dim_costcenter.selectExpr("'cost_center'", "cost_center")
    )
    fact_keys = fact.unpivot(
        ["scenario", "amount"], ["cost_center", "account"], "dimension", "key_value"
    )
    key_totals = (
        fact_keys.dropna(subset="key_value")
        .groupBy("dimension", "key_value")
        .agg(
            count_if(is_actual()).alias("actual_rows"),
            count_if(is_budget()).alias("budget_rows"),
            total("amount", is_actual()).alias("actual"),
            total("amount", is_budget()).alias("budget"),
        )
    )
    joined = lookup_join(
        key_totals,
        master_keys.withColumn("listed", lit(True)),
        ["dimension", "key_value"],
    )
    return joined.filter(col("listed").isNull()).drop("listed")


def budget_completeness(lines: DataFrame, cells: DataFrame, year: int) -> DataFrame:
    """Report missing budget months for each cost center and account with a budget or postings in the year."""
    group_keys = ["cost_center", "account"]
    budgeted = cells.select(*group_keys, "period", "amount", lit(True).alias("is_cell"))
    posted = lines.select(*group_keys, "period", "amount", lit(False).alias("is_cell"))
    is_cell = col("is_cell")
    month_mask = month_bit("period")
    coverage = (
        filter_fact(budgeted.union(posted), year=year)
        .dropna(subset=group_keys)
        .groupBy(*group_keys)
        .agg(
            bit_or(when(is_cell, month_mask).otherwise(0)).alias("present"),
            bit_or(
                when(is_cell & col("amount").isNotNull(), month_mask).otherwise(0)
            ).alias("filled"),
            count_if(~is_cell).alias("actual_lines"),
        )
    )
    missing = F.filter(
        lit(periods_of_year(year)), lambda _, index: bit_get("filled", index) == 0
    )
    status = when(col("present") == 0, "unbudgeted").when(
        bit_count("filled") == 12, "complete"
    )
    return coverage.select(
        *group_keys,
        bit_count("present").alias("months_present"),
        bit_count("filled").alias("months_filled"),
        missing.alias("missing_periods"),
        "actual_lines",
        status.otherwise("incomplete").alias("status"),
    )


def ledger_to_fact_trail(ledger: DataFrame, chart: DataFrame) -> DataFrame:
    """Reconcile row counts and amounts per period through each step from the raw ledger to the fact table."""
    deduped = map_accounts(parse_ledger(count_duplicates(ledger)), chart).withColumn(
        "source_amount", col("amount")
    )
    source_amount = col("source_amount")
    duplicate_count = col("copies") - 1
    return (
        apply_sign_convention(deduped)
        .groupBy("period")
        .agg(
            F.sum("copies").alias("raw_rows"),
            total(source_amount * col("copies")).alias("raw_amount"),
            F.sum(duplicate_count).alias("duplicate_rows"),
            total(source_amount * duplicate_count, duplicate_count > 0).alias(
                "duplicate_amount"
            ),
            count_if(source_amount.isNull()).alias("null_amount_rows"),
            total(source_amount * -2, is_revenue()).alias("sign_adjustment"),
            count("*").alias("fact_rows"),
            total("amount").alias("fact_amount"),
        )
    )


def compute_load_profile(fact: DataFrame) -> DataFrame:
    """Return one row of exact control totals. Distinct counts and the latest period cover Actual rows only.

    Multiple distinct counts in one aggregation expand its input rows, so they are computed on the balances.
    """

    def count_rows(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("fact_rows"))), lit(0))

    period, account = (when(is_actual(), col(key)) for key in ("period", "account"))
    control_totals = aggregate_balances(fact, ["period", "account"]).agg(
        count_rows(is_actual()).alias("actual_rows"),
        count_rows(is_budget()).alias("budget_rows"),
        count_rows(is_actual() & (col("pnl_group") == UNMAPPED)).alias("unmapped_rows"),
        size(collect_set(period)).cast("bigint").alias("periods"),
        count_distinct(account).alias("accounts"),
        F.max(period).alias("latest_period"),
        total("amount", is_actual()).alias("actual_total"),
        total("amount", is_budget()).alias("budget_total"),
    )
    return combine_single_rows(
        control_totals,
        fact.filter(is_actual()).agg(
            count_distinct("cost_center").alias("cost_centers")
        ),
    )


def compute_increment_impact(lines: DataFrame, is_preexisting: Column) -> DataFrame:
    """Compare row counts and amounts per period and group before and after an incremental load.

    `is_preexisting` selects the stored `lines` that were loaded before the increment.
    """
    totals = lines.groupBy("period", "pnl_group").agg(
        count_if(is_preexisting).alias("rows_before"),
        total("amount", is_preexisting).alias("amount_before"),
        count("*").alias("rows_after"),
        total("amount").alias("amount_after"),
    )
    has_new_lines = bool_or(col("rows_after") > col("rows_before")).over(
        Window.partitionBy("period")
    )
    return totals.withColumn("period_touched", has_new_lines)
