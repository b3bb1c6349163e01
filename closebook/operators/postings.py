"""Reports on cleaned ledger lines that flag postings for an accountant to review.

They are advisory and never modify the fact table. Amounts keep the source sign unless stated otherwise.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    lag,
    last,
    last_day,
    lead,
    lit,
    make_date,
    nullif,
    sort_array,
    struct,
    when,
)

from closebook.functions.measures import is_revenue
from closebook.functions.money import total, divide_truncated
from closebook.functions.periods import (
    month_number,
    period_from_month_number,
    date_to_period,
)
from closebook.functions.text import cost_center_key
from closebook.operators.cleaning import (
    clean_ledger,
    parse_ledger,
    dedup_ledger,
    normalize_cost_centers,
)
from closebook.operators.facts import drop_null_periods
from closebook.rules import UNASSIGNED
from closebook.scaling.joins import lookup_join
from closebook.scaling.medians import median_and_deviation
from closebook.scaling.ordering import (
    block_offsets,
    id_blocks,
    with_previous,
    with_running_total,
)
from closebook.scaling.scratch import materialize
from closebook.scaling.screens import (
    prefilter_for_join,
    build_duplicate_key_filter,
    split,
)
from closebook.schemas import MONEY


def trace_unassigned(ledger: DataFrame) -> DataFrame:
    """Suggest a cost center for each cleaned line that lacks one, based on other lines in the same document."""
    unassigned = materialize(
        clean_ledger(ledger.filter(cost_center_key(col("cost_center")) == UNASSIGNED))
    )
    document_cost_centers = normalize_cost_centers(
        ledger.select("document_no", "cost_center").dropna()
    ).distinct()
    documents = (
        lookup_join(
            document_cost_centers,
            unassigned.select("document_no").distinct(),
            ["document_no"],
            "left_semi",
        )
        .withColumn("candidate", nullif("cost_center", lit(UNASSIGNED)))
        .groupBy("document_no")
        .agg(
            count("candidate").alias("candidates"),
            F.min("candidate").alias("candidate"),
        )
    )
    candidate_count = coalesce("candidates", lit(0))
    return lookup_join(unassigned, documents, ["document_no"]).select(
        "line_id",
        "document_no",
        "period",
        "account",
        "amount",
        candidate_count.alias("candidates"),
        when(candidate_count == 0, "untraced")
        .when(candidate_count == 1, "traced")
        .otherwise("ambiguous")
        .alias("status"),
        when(candidate_count == 1, col("candidate")).alias("suggested_cost_center"),
    )


def find_swapped_dates(ledger: DataFrame, entry_lag_days: int = 7) -> DataFrame:
    """Find lines whose slash-separated posting date fits the entry lag only if day and month are swapped."""

    def is_within_entry_lag(date_column: str) -> Column:
        return datediff(col("entered_at").cast("date"), date_column).between(
            0, entry_lag_days
        )

    year = F.year("posting_day")
    month = F.month("posting_day")
    day = F.day("posting_day")
    candidates = (
        parse_ledger(ledger.filter(col("posting_date").contains("/")))
        .withColumn("swapped_day", make_date(year, when(day <= 12, day), month))
        .filter(
            is_within_entry_lag("swapped_day") & ~is_within_entry_lag("posting_day")
        )
    )
    return (
        dedup_ledger(candidates, screened=False)
        .withColumn("swapped_period", date_to_period(col("swapped_day")))
        .select(
            "line_id",
            "posting_day",
            "swapped_day",
            "period",
            "swapped_period",
            "entered_at",
            "amount",
        )
    )


def double_postings(lines: DataFrame, within_days: int = 7) -> DataFrame:
    """Find lines with the same cost center, account and amount as a line posted up to `within_days` earlier.

    Most charges are unique, so a hash-based prefilter excludes them before sorting.
    """
    charge_keys = ["cost_center", "account", "amount"]
    valid_lines = lines.dropna(subset=["account", "posting_day"]).filter(
        col("amount") != 0
    )
    charges = materialize(
        valid_lines.select(*charge_keys, "posting_day", "line_id", "document_no")
    )
    candidates, _ = split(
        charges, build_duplicate_key_filter(charges, charge_keys), charge_keys
    )
    lagged = with_previous(
        materialize(candidates),
        by=charge_keys,
        order=["posting_day", "line_id"],
        blocks=["posting_day", *id_blocks("line_id")],
        columns=["line_id", "posting_day", "document_no"],
    )
    same_document = col("document_no") == col("previous.document_no")
    return lagged.select(
        "line_id",
        col("previous.line_id").alias("previous_line_id"),
        *charge_keys,
        "posting_day",
        datediff("posting_day", "previous.posting_day").alias("days_apart"),
        coalesce(same_document, lit(False)).alias("same_document"),
    ).filter(col("days_apart") <= within_days)


def match_reversals(mapped_lines: DataFrame, within_days: int = 60) -> DataFrame:
    """Match each non-revenue credit to the latest offsetting debit posted up to `within_days` earlier, if any.

    Lines are first aggregated to one row per charge and day to avoid a line-level self-join.
    """
    charge_keys = ["cost_center", "account", "size"]
    costs = materialize(
        mapped_lines.filter(~is_revenue() & (col("amount") != 0))
        .select("line_id", "cost_center", "account", "amount", "posting_day")
        .dropna()
    ).withColumn("size", F.abs("amount"))
    credits = costs.filter(col("amount") < 0)
    reversed_charges = lookup_join(
        costs, credits.select(*charge_keys).distinct(), charge_keys, "left_semi"
    )
    daily_charges = reversed_charges.groupBy(*charge_keys, "posting_day").agg(
        F.max(when(col("amount") > 0, col("line_id"))).alias("line_id")
    )
    debit = when(col("line_id").isNotNull(), struct("posting_day", "line_id"))
    latest_debit = last(debit, ignorenulls=True).over(
        Window.partitionBy(*charge_keys).orderBy("posting_day")
    )
    debit_in_lookback = when(
        datediff("posting_day", "latest.posting_day") <= within_days, col("latest")
    )
    originals = daily_charges.withColumn("latest", latest_debit).select(
        *charge_keys, "posting_day", debit_in_lookback.alias("original")
    )
    period = date_to_period(col("posting_day"))
    original_period = date_to_period(col("original.posting_day"))
    return lookup_join(credits, originals, [*charge_keys, "posting_day"]).select(
        "line_id",
        "cost_center",
        "account",
        "amount",
        period.alias("period"),
        col("original.line_id").alias("original_line_id"),
        original_period.alias("original_period"),
        datediff("posting_day", "original.posting_day").alias("days_apart"),
        (period != original_period).alias("crosses_period"),
    )


def missing_accruals(actuals: DataFrame) -> DataFrame:
    """Find costs posted in three consecutive months but not the next, while the cost center was still active.

    The proposed accrual is the median of the three monthly totals, in the fact table's sign convention. Lines
    are aggregated by month first, so each window partition is bounded by the number of months.
    """
    monthly = materialize(
        drop_null_periods(actuals)
        .groupBy("cost_center", "account", "pnl_group", "period")
        .agg(total("amount").alias("amount"))
    )
    month = col("month")
    account_window = Window.partitionBy("cost_center", "account").orderBy(month)
    has_three_consecutive_months = lag(month, 2).over(account_window) == month - 2
    has_next_month = lead(month).over(account_window).eqNullSafe(month + 1)
    last_three_amounts = array(
        "amount",
        lag("amount", 1).over(account_window),
        lag("amount", 2).over(account_window),
    )
    gaps = (
        monthly.filter(~is_revenue() & col("account").isNotNull())
        .withColumn("month", month_number(col("period")))
        .withColumns(
            {
                "lapsed": has_three_consecutive_months & ~has_next_month,
                "last_three": last_three_amounts,
            }
        )
        .filter("lapsed")
        .select(
            "cost_center",
            "account",
            period_from_month_number(month + 1).alias("period"),
            "pnl_group",
            sort_array("last_three")[1].alias("proposed_amount"),
        )
    )
    join_keys = ["cost_center", "period"]
    return lookup_join(
        gaps, monthly.select(*join_keys).distinct(), join_keys, "left_semi"
    )


def late_posting_impact(signed_lines: DataFrame, lock_day: int = 6) -> DataFrame:
    """Return the signed amount at period lock and the amount entered afterwards, per period and group.

    A period locks at the start of `lock_day` in the following month.
    """
    lock_date = date_add(last_day("posting_day"), lock_day)
    lines = drop_null_periods(signed_lines).withColumn(
        "days_late", datediff(col("entered_at").cast("date"), lock_date)
    )
    is_late = col("days_late") >= 0
    return lines.groupBy("period", "pnl_group").agg(
        count("*").alias("lines"),
        count_if(is_late).alias("late_lines"),
        total("amount", ~is_late).alias("amount_at_lock"),
        total("amount", is_late).alias("late_amount"),
        total("amount").alias("amount_now"),
        F.max(when(is_late, col("days_late"))).alias("max_days_late"),
    )


def posting_outliers(
    lines: DataFrame, deviations: int = 15, min_lines: int = 10
) -> DataFrame:
    """Find outliers per cost center and account using the median absolute deviation (MAD).

    A line is an outlier if its absolute amount is more than `deviations` MADs above the group median.
    """
    group_keys = ["cost_center", "account"]
    amounts = materialize(
        lines.select("line_id", *group_keys, "amount").dropna()
    ).withColumn("size", F.abs("amount"))

    def is_outlier(column: str) -> Column:
        return col(column) - col("median") > col("median_deviation") * deviations

    group_stats = median_and_deviation(
        amounts, group_keys, "size", "line_id", also=[F.max("size").alias("largest")]
    )
    # Only groups whose maximum is an outlier need to be joined back to their lines.
    outlier_groups = group_stats.filter(
        (col("group_rows") >= min_lines)
        & (col("median_deviation") > 0)
        & is_outlier("largest")
    )
    return (
        lookup_join(
            prefilter_for_join(amounts, outlier_groups, group_keys),
            outlier_groups,
            group_keys,
            "inner",
        )
        .filter(is_outlier("size"))
        .select(
            "line_id",
            *group_keys,
            "amount",
            col("median").alias("median_size"),
            col("median_deviation").cast(MONEY).alias("median_deviation"),
            col("group_rows").alias("group_lines"),
        )
    )


def monetary_unit_sample(lines: DataFrame, num_points: int = 100) -> DataFrame:
    """Draw a deterministic sample of lines per period, weighted by absolute amount.

    Evenly spaced sampling points select lines along the running total of absolute amounts, ordered by
    `line_id`; `hits` counts the points per line. Only blocks that contain a sampling point are sorted.
    """
    output_columns = [
        "line_id",
        "period",
        "document_no",
        "cost_center",
        "account",
        "amount",
    ]
    blocks = dict(zip(["coarse_block", "fine_block"], id_blocks("line_id")))
    population = materialize(
        drop_null_periods(lines).filter(col("amount") != 0).select(*output_columns)
    ).withColumns({"size": F.abs("amount"), **blocks})

    def count_points_up_to(amount: Column) -> Column:
        return divide_truncated(
            amount * (2 * num_points) + col("period_total"), col("period_total") * 2
        )

    offsets = block_offsets(population, ["period"], list(blocks), "size")
    totals = offsets.groupBy("period").agg(total("block_total").alias("period_total"))
    sampled_blocks = lookup_join(offsets, totals, ["period"], "inner").filter(
        count_points_up_to(col("offset") + col("block_total"))
        > count_points_up_to(col("offset"))
    )
    running_totals = with_running_total(
        population,
        materialize(sampled_blocks),
        ["line_id"],
        "size",
        "cumulative_amount",
    )
    cumulative_amount = col("cumulative_amount")
    hits = count_points_up_to(cumulative_amount) - count_points_up_to(
        cumulative_amount - col("size")
    )
    return running_totals.select(
        *output_columns, cumulative_amount, hits.cast("int").alias("hits")
    ).filter(col("hits") > 0)
