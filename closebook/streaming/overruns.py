"""Micro-batch handler that alerts when a cost center's spend in a cost group exceeds its monthly budget.

Daily spend and its intraday peak are stored as state. They identify the day a budget was first exceeded, so
ledger lines are read only for days that receive new lines in a batch and days to which an alert moves.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, date_add, lit, min_by, struct, when

from closebook.functions.money import total
from closebook.jobs.load import LINES_TABLE, load_increment
from closebook.operators.facts import drop_null_periods, filter_fact
from closebook.rules import COST_GROUPS
from closebook.scaling.joins import lookup_join
from closebook.scaling.scratch import materialize
from closebook.scaling.screens import prefilter_for_join
from closebook.sources.store import TableStore, list_partitions
from closebook.streaming.runner import BatchHandler

OVERRUN_ALERTS = "overrun_alerts"
DAILY_SPEND = "daily_spend"

_ALERT_KEY = ["period", "cost_center", "pnl_group"]
_DAILY_SPEND_KEY = [*_ALERT_KEY, "entry_day"]


def _entry_day() -> Column:
    return col("entered_at").cast("date")


def _compute_intraday_spend(day_keys: DataFrame, store: TableStore) -> DataFrame:
    """Return `amount` and the running daily total `day_spend` per entry timestamp for each key in `day_keys`."""
    periods, first_day, last_day = day_keys.agg(
        collect_set("period"), F.min("entry_day"), F.max("entry_day")
    ).first()
    start, end = (
        day.cast("timestamp_ntz")
        for day in (lit(first_day), date_add(lit(last_day), 1))
    )
    lines = store.read(LINES_TABLE, periods).filter(
        (col("entered_at") >= start) & (col("entered_at") < end)
    )
    costs = filter_fact(lines, groups=COST_GROUPS).withColumn("entry_day", _entry_day())
    matched_costs = lookup_join(
        prefilter_for_join(costs, day_keys, _DAILY_SPEND_KEY),
        day_keys,
        _DAILY_SPEND_KEY,
        "inner",
    )
    spend_by_time = matched_costs.groupBy(*day_keys.columns, "entered_at").agg(
        total("amount").alias("amount")
    )
    return spend_by_time.withColumn(
        "day_spend",
        F.sum("amount").over(
            Window.partitionBy(*_DAILY_SPEND_KEY).orderBy("entered_at")
        ),
    )


def _compute_overrun_status(
    daily_spend: DataFrame, changed_days: DataFrame
) -> DataFrame:
    """Return `spend_now`, the first over-budget `entry_day` and the spend `before` that day for each changed key."""
    changed_keys = changed_days.groupBy(*_ALERT_KEY).agg(
        F.min("entry_day").alias("first_changed")
    )
    cumulative_spend = F.sum("spend").over(
        Window.partitionBy(*_ALERT_KEY).orderBy("entry_day")
    )
    spend_history = daily_spend.join(changed_keys, _ALERT_KEY).withColumn(
        "before", cumulative_spend - col("spend")
    )
    first_overrun = F.min(
        when(col("before") + col("peak") > col("budget"), struct("entry_day", "before"))
    )
    return spend_history.groupBy(*_ALERT_KEY, "budget", "first_changed").agg(
        total("spend").alias("spend_now"),
        *(first_overrun[name].alias(name) for name in ("entry_day", "before"))
    )


def _build_alerts(
    overrun_status: DataFrame, periods: list[str], store: TableStore
) -> DataFrame:
    """Build alerts, reusing timestamps before the first changed day and recomputing the rest from one day's lines."""
    is_unchanged = col("entry_day") < col("first_changed")
    intraday_spend = _compute_intraday_spend(
        overrun_status.filter(~is_unchanged).select(
            *_DAILY_SPEND_KEY, "budget", "before"
        ),
        store,
    )
    over_budget = intraday_spend.withColumn(
        "spend", col("before") + col("day_spend")
    ).filter("spend > budget")
    first_overruns = over_budget.groupBy(*_ALERT_KEY).agg(
        F.min("entered_at").alias("first_over_at"),
        min_by("spend", "entered_at").alias("spend_then"),
    )
    if OVERRUN_ALERTS in store:
        unchanged_alerts = store.read(OVERRUN_ALERTS, periods).join(
            overrun_status.filter(is_unchanged), _ALERT_KEY, "left_semi"
        )
        first_overruns = first_overruns.unionByName(
            unchanged_alerts.select(*first_overruns.columns)
        )
    return overrun_status.join(first_overruns, _ALERT_KEY, "left").selectExpr(
        *_ALERT_KEY,
        "budget",
        "first_over_at",
        "spend_then",
        "spend_now",
        "spend_now > budget AS still_over"
    )


def make_overrun_monitor(
    budget: DataFrame, chart: DataFrame, store: TableStore
) -> BatchHandler:
    """Return a handler that maintains one alert per month, cost center and cost group that has exceeded `budget`.

    A late-arriving line can move an alert earlier, and a late-arriving credit can delay or retract it.
    """
    budget_totals = (
        drop_null_periods(filter_fact(budget, groups=COST_GROUPS))
        .groupBy(*_ALERT_KEY)
        .agg(total("amount").alias("budget"))
    )
    positive_budgets = materialize(budget_totals.filter(col("budget") > 0))
    in_budgeted_period = col("period").isin(list_partitions(positive_budgets, "period"))

    def process_batch(batch_df: DataFrame) -> None:
        costs = filter_fact(load_increment(batch_df, chart, store), groups=COST_GROUPS)
        batch_keys = (
            costs.filter(in_budgeted_period)
            .select(*_ALERT_KEY, _entry_day().alias("entry_day"))
            .distinct()
        )
        changed_days = materialize(batch_keys.join(positive_budgets, _ALERT_KEY))
        grouped_by_day = _compute_intraday_spend(changed_days, store).groupBy(
            *_DAILY_SPEND_KEY, "budget"
        )
        daily_spend = grouped_by_day.agg(
            total("amount").alias("spend"), F.max("day_spend").alias("peak")
        )
        store.upsert(DAILY_SPEND, materialize(daily_spend), _DAILY_SPEND_KEY, "period")
        periods = list_partitions(changed_days, "period")
        alerts = _build_alerts(
            materialize(
                _compute_overrun_status(store.read(DAILY_SPEND, periods), changed_days)
            ),
            periods,
            store,
        )
        store.upsert(
            OVERRUN_ALERTS,
            materialize(alerts),
            _ALERT_KEY,
            "period",
            keep="first_over_at IS NOT NULL",
        )

    return process_batch
