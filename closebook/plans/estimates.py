"""Estimates and models: approximate profiling of large ledgers, forecasts and suggestions."""

import logging

from pyspark.sql import DataFrame, SparkSession

from closebook.functions.periods import subtract_months
from closebook.models import elasticity, forecast, group_suggestion, peers, sales_index
from closebook.operators import profiling
from closebook.operators.cleaning import (
    normalize_accounts,
    normalize_cost_centers,
    parse_posting_dates,
)
from closebook.plans._inputs import read_actuals, read_mapped_lines
from closebook.rules import CLOSE_PERIOD
from closebook.sources.inputs import read_input
from closebook.sources.store import open_store

log = logging.getLogger(__name__)


def approx_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows and estimate distinct documents, cost centers and accounts by month, by year and overall."""
    ledger = parse_posting_dates(
        normalize_accounts(
            normalize_cost_centers(read_input(spark, data_dir, "gl_raw"))
        )
    )
    return profiling.estimate_distinct_counts(ledger)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile posting size per month and group, to set review thresholds."""
    return profiling.estimate_size_quantiles(read_actuals(spark, data_dir))


def comparable_sales_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's monthly sales index, adjusted for store openings and closures, for budget phasing."""
    return sales_index.comparable_sales_index(
        read_input(spark, data_dir, "actual_drivers")
    )


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each category's price elasticity: the percentage change in units per 1% change in price."""
    return elasticity.price_elasticity(read_input(spark, data_dir, "actual_drivers"))


def store_peer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stores into four peer groups by cost structure and measure how typical each store is of its group."""
    ratios = peers.cost_ratios(
        read_actuals(spark, data_dir), read_input(spark, data_dir, "store_master")
    )
    return peers.assign_peer_groups(ratios)


def revenue_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: str = CLOSE_PERIOD,
) -> DataFrame:
    """Forecast revenue per store and category for the quarter after `period`, and backtest on the trailing quarter."""
    sales = read_input(spark, data_dir, "actual_drivers")
    store = open_store(spark, output_dir)
    with store.transaction():
        forecasts = store.write(
            "forecasts",
            forecast.forecast_revenue(sales, [subtract_months(period, 3), period]),
        )
        store.write("backtest_error", forecast.backtest_error(forecasts))
    for row in store.read("backtest_error").collect():
        log.info("backtest: %s", row.asDict())
    return store.read("forecasts")


def pnl_group_suggestion(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: str = CLOSE_PERIOD,
) -> DataFrame:
    """Suggest a P&L group for each unmapped line, using the last three months of mapped lines as a holdout set."""
    predictions = group_suggestion.suggest_groups(
        read_mapped_lines(spark, data_dir), subtract_months(period, 2)
    )
    store = open_store(spark, output_dir)
    with store.transaction():
        suggestions = store.write("group_suggestions", predictions)
        store.write("holdout_accuracy", group_suggestion.holdout_accuracy(suggestions))
    log.info("holdout: %s", store.read("holdout_accuracy").first().asDict())
    return store.read("group_suggestions")
