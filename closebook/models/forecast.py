"""Revenue forecasts per store and category: the store's recent level times the category's seasonal factor."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    exp,
    explode,
    greatest,
    lag,
    lit,
    log,
    map_from_entries,
    struct,
    try_divide,
    try_element_at,
    when,
)

from closebook.functions.periods import month_number, shift_period
from closebook.scaling.joins import lookup_join
from closebook.scaling.scratch import materialize


def _build_category_indexes(history: DataFrame) -> DataFrame:
    """Build `curve`, a map from month number to sales index, for each category.

    The index is chain-linked from month-over-month same-store growth, so store openings do not count as growth
    and no index value depends on a later month.
    """
    window = Window.partitionBy("store", "category").orderBy("month")
    prev_revenue = when(
        lag("month").over(window) == col("month") - 1, lag("revenue").over(window)
    )
    is_comparable = (col("revenue") > 0) & (col("before") > 0)
    total, prev_total = (
        F.sum(when(is_comparable, col(name))).cast("double")
        for name in ("revenue", "before")
    )
    growth = (
        history.withColumn("before", prev_revenue)
        .groupBy("category", "month")
        .agg(coalesce(log(total / prev_total), lit(0.0)).alias("log_growth"))
    )
    index = exp(
        F.sum("log_growth").over(Window.partitionBy("category").orderBy("month"))
    )
    points = growth.select("category", struct("month", index).alias("point"))
    return points.groupBy("category").agg(
        map_from_entries(collect_list("point")).alias("curve")
    )


def forecast_revenue(
    sales: DataFrame, origins: Sequence[str], horizon: int = 3, decay: float = 0.5
) -> DataFrame:
    """Forecast the next `horizon` months for each store and category with revenue in an origin period.

    The level is the exponentially weighted mean of store revenue divided by the category index, with each month
    weighted `decay` times the following month. It is projected using the index's change over the same months last
    year, or held flat if that is unavailable. Forecasts only use data up to the origin, so earlier origins can be
    backtested without look-ahead bias.
    """
    month, revenue = col("month"), col("revenue")
    history = sales.select(
        "store", "category", "revenue", month_number(col("period")).alias("month")
    ).dropna()
    category_indexes = materialize(_build_category_indexes(history))
    origin_month = col("origin_month")
    weight = F.pow(decay, origin_month - month)
    levels = (
        lookup_join(history, category_indexes, ["category"], "inner")
        .withColumn("adjusted", revenue / col("curve")[month])
        .withColumn("origin", explode(lit(list(origins))))
        .withColumn("origin_month", month_number(col("origin")))
        .filter(month <= origin_month)
        .groupBy("origin", "origin_month", "store", "category")
        .agg(
            (F.sum(weight * col("adjusted")) / F.sum(weight)).alias("level"),
            F.max(when(month == origin_month, revenue)).alias("last_revenue"),
        )
        .dropna(subset="last_revenue")
    )
    curve, step = col("curve"), col("ahead")
    seasonality = coalesce(
        try_element_at(curve, origin_month + step - 12)
        / try_element_at(curve, origin_month - 12),
        lit(1),
    )
    forecasts = (
        lookup_join(levels, category_indexes, ["category"], "inner")
        .withColumn("ahead", explode(lit(list(range(1, horizon + 1)))))
        .withColumn("period", shift_period(col("origin"), step))
        .withColumn(
            "forecast",
            greatest(col("level") * curve[origin_month] * seasonality, lit(0.0)),
        )
        .drop("curve")
    )
    actuals = sales.select(
        "store", "category", "period", revenue.alias("actual_revenue")
    )
    return forecasts.join(actuals, ["store", "category", "period"], "left").select(
        "origin",
        "store",
        "category",
        "period",
        "forecast",
        "last_revenue",
        "actual_revenue",
    )


def backtest_error(forecasts: DataFrame) -> DataFrame:
    """Compute weighted absolute percentage error (WAPE) per origin for the forecast and a naive last-month baseline."""
    actual = col("actual_revenue").cast("double")
    errors = (
        try_divide(F.sum(F.abs(col(column) - actual)), F.sum(actual)).alias(name)
        for name, column in (
            ("forecast_error", "forecast"),
            ("naive_error", "last_revenue"),
        )
    )
    return (
        forecasts.dropna(subset="actual_revenue")
        .groupBy("origin")
        .agg(count("*").alias("forecasts"), *errors)
    )
