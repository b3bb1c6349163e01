"""Price/volume bridge: decompose revenue variance into volume and price effects."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, grouping, lit, when

from closebook.functions.money import divide_half_even, coalesce_zero, total
from closebook.operators.statements import BY_PERIOD
from closebook.schemas import MONEY_TOTAL, SALES_KEY

_MEASURES = (
    "units",
    "avg_price",
    "revenue",
    "budget_units",
    "budget_price",
    "budget_revenue",
)
BRIDGE_STEPS = ("budget_revenue", "volume_effect", "price_effect", "actual_revenue")


def align_drivers(
    actual: DataFrame, budget: DataFrame, keys: Sequence[str] = tuple(SALES_KEY)
) -> DataFrame:
    """Full outer join actual and budget sales, filling missing measures with 0. Both must be unique on `keys`."""
    actual_sales = actual.withColumn("present", lit(True)).alias("sold")
    budget_sales = budget.withColumn("present", lit(True)).alias("planned")
    join_condition = [
        col(f"sold.{key}").eqNullSafe(col(f"planned.{key}")) for key in keys
    ]
    found_in = (
        when(col("planned.present").isNull(), "actual_only")
        .when(col("sold.present").isNull(), "budget_only")
        .otherwise("both")
    )
    return actual_sales.join(budget_sales, join_condition, "full").select(
        *(coalesce(f"sold.{key}", f"planned.{key}").alias(key) for key in keys),
        found_in.alias("found_in"),
        *(coalesce(name, lit(0)).alias(name) for name in _MEASURES),
    )


def bridge_effects(aligned: DataFrame) -> DataFrame:
    """Add `volume_effect`, valued at the budget price, and `price_effect`, based on the units sold.

    An item without a budget therefore has only a price effect, and an unsold item only a volume effect.
    """
    volume_effect = (col("units") - col("budget_units")) * col("budget_price")
    price_effect = (col("avg_price") - col("budget_price")) * col("units")
    return aligned.withColumns(
        {
            "volume_effect": volume_effect.cast(MONEY_TOTAL),
            "price_effect": price_effect.cast(MONEY_TOTAL),
        }
    )


def sales_bridge(actual: DataFrame, budget: DataFrame) -> DataFrame:
    """Compute volume and price effects for every store, period and category in either input."""
    return bridge_effects(align_drivers(actual, budget))


def _aggregate_bridge(grouped: GroupedData, *extra_aggs: Column) -> DataFrame:
    totals = grouped.agg(
        *extra_aggs,
        total("budget_revenue").alias("budget_revenue"),
        total("volume_effect").alias("volume_effect"),
        total("price_effect").alias("price_effect"),
        total("revenue").alias("actual_revenue"),
    )
    return totals.selectExpr(
        "*",
        "actual_revenue - budget_revenue - volume_effect - price_effect AS residual",
    )


def bridge_summary(effects: DataFrame, by: Sequence[str] = BY_PERIOD) -> DataFrame:
    """Aggregate the budget-to-actual revenue bridge. Input prices are rounded, so a `residual` may remain."""
    return _aggregate_bridge(effects.groupBy(*by))


def bridge_by_category(effects: DataFrame, by: Sequence[str] = BY_PERIOD) -> DataFrame:
    """Compute `bridge_summary` per category, plus a total row across categories flagged with `is_total`."""
    grouped = effects.groupingSets([[*by, "category"], list(by)], *by, "category")
    return _aggregate_bridge(grouped, (grouping("category") == 1).alias("is_total"))


def bridge_with_mix(
    effects: DataFrame, by: Sequence[str] = ("store", "period")
) -> DataFrame:
    """Split the volume effect into a quantity effect, at the average budget price, and a category mix effect."""
    totals = effects.groupBy(*by).agg(
        F.sum("units").alias("units"),
        F.sum("budget_units").alias("budget_units"),
        total(col("budget_units") * col("budget_price")).alias("planned_value"),
        total("volume_effect").alias("volume_effect"),
        total("price_effect").alias("price_effect"),
    )
    unit_variance = col("units") - col("budget_units")
    quantity_effect = coalesce_zero(
        divide_half_even(unit_variance * col("planned_value"), col("budget_units"), 2)
    )
    return (
        totals.withColumn("quantity_effect", quantity_effect)
        .withColumn("mix_effect", col("volume_effect") - col("quantity_effect"))
        .select(
            *by,
            "units",
            "budget_units",
            "volume_effect",
            "quantity_effect",
            "mix_effect",
            "price_effect",
        )
    )
