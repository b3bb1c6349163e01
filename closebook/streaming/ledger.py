"""Micro-batch handlers for raw ledger rows. Each appends new lines to the stored fact table and skips duplicates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from closebook.functions.measures import sum_revenue_and_ebit
from closebook.functions.money import coalesce_zero, total
from closebook.jobs.load import load_increment
from closebook.operators.facts import drop_null_periods
from closebook.rules import UNASSIGNED, UNMAPPED
from closebook.scaling.scratch import materialize
from closebook.sources.partitions import by_month
from closebook.sources.store import TableStore
from closebook.streaming.runner import BatchHandler

RUNNING_VARIANCE = "running_variance"
DAILY_QUALITY = "daily_quality"

_VARIANCE_KEY = ("period", "cost_center")


def make_fact_loader(chart: DataFrame, store: TableStore) -> BatchHandler:
    """Return a handler that incrementally loads each batch into the Actual fact table."""

    def process_batch(batch_df: DataFrame) -> None:
        load_increment(batch_df, chart, store)

    return process_batch


def _accumulate_variance(rows: DataFrame) -> DataFrame:
    agg_exprs = []
    for measure in ("revenue", "ebit"):
        actual = total(f"{measure}_actual")
        budget = coalesce_zero(F.max(f"{measure}_budget"))
        agg_exprs += [
            actual.alias(f"{measure}_actual"),
            budget.alias(f"{measure}_budget"),
            (actual - budget).alias(f"{measure}_var"),
        ]
    return rows.groupBy(*_VARIANCE_KEY).agg(
        F.sum("lines").alias("lines"),
        *agg_exprs,
        F.max("last_entered_at").alias("last_entered_at"),
    )


def make_variance_tracker(
    budget: DataFrame, chart: DataFrame, store: TableStore
) -> BatchHandler:
    """Return a handler that upserts revenue and EBIT variance to `budget` per cost center and month with postings."""
    budget_totals = materialize(
        budget.groupBy(*_VARIANCE_KEY)
        .agg(*sum_revenue_and_ebit())
        .drop("revenue_actual", "ebit_actual")
    )

    def process_batch(batch_df: DataFrame) -> None:
        new_actuals = (
            drop_null_periods(load_increment(batch_df, chart, store))
            .groupBy(*_VARIANCE_KEY)
            .agg(
                count("*").alias("lines"),
                *sum_revenue_and_ebit(),
                F.max("entered_at").alias("last_entered_at"),
            )
            .drop("revenue_budget", "ebit_budget")
        )
        updates = materialize(
            _accumulate_variance(
                new_actuals.join(budget_totals, list(_VARIANCE_KEY), "left")
            )
        )
        store.upsert(
            RUNNING_VARIANCE, updates, _VARIANCE_KEY, "period", _accumulate_variance
        )

    return process_batch


def _accumulate_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("entry_day").agg(
        *(F.sum(name).alias(name) for name in rows.columns if name != "entry_day")
    )


def make_quality_monitor(chart: DataFrame, store: TableStore) -> BatchHandler:
    """Return a handler that upserts counts of duplicates and data quality failures per entry day."""
    entry_day = col("entered_at").cast("date")
    failure_conditions = {
        "bad_dates": col("posting_day").isNull(),
        "bad_amounts": col("amount").isNull(),
        "unmapped_lines": col("pnl_group") == UNMAPPED,
        "unassigned_lines": col("cost_center") == UNASSIGNED,
        "future_dated": col("posting_day") > entry_day,
    }

    def process_batch(batch_df: DataFrame) -> None:
        raw_counts = batch_df.groupBy(entry_day.alias("entry_day")).agg(
            count("*").alias("raw_rows")
        )
        loaded_counts = (
            load_increment(batch_df, chart, store)
            .groupBy(entry_day.alias("entry_day"))
            .agg(
                count("*").alias("lines"),
                *(
                    count_if(condition).alias(name)
                    for name, condition in failure_conditions.items()
                ),
            )
        )
        counts = raw_counts.join(loaded_counts, "entry_day", "left").fillna(0)
        updates = counts.selectExpr(
            "entry_day",
            "raw_rows",
            "raw_rows - lines AS duplicate_rows",
            *failure_conditions,
        )
        store.upsert(
            DAILY_QUALITY,
            materialize(updates),
            ["entry_day"],
            by_month("entry_day"),
            _accumulate_counts,
        )

    return process_batch
