"""Build payloads: nested records of headline figures. A commentary may quote only these figures."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    sort_array,
    struct,
    when,
)

from closebook.functions.money import coalesce_zero, whole_millions
from closebook.operators.bridge import bridge_summary
from closebook.operators.facts import aggregate_balances, drop_null_periods
from closebook.operators.star import with_region
from closebook.operators.statements import BY_PERIOD, headline_totals, round_headlines
from closebook.operators.stores import store_variance, top_misses_and_beats
from closebook.scaling.joins import lookup_join
from closebook.scaling.scratch import materialize
from closebook.schemas import PAYLOAD

# Maps the nested fields of each payload section to their flat column names.
SECTIONS = {
    "revenue": {
        "actual_m": "revenue_actual_m",
        "budget_m": "revenue_budget_m",
        "var_m": "revenue_var_m",
        "var_pct": "revenue_var_pct",
    },
    "gross_margin_pct": {"actual": "margin_actual_pct", "budget": "margin_budget_pct"},
    "ebit": {
        "actual_m": "ebit_actual_m",
        "budget_m": "ebit_budget_m",
        "var_m": "ebit_var_m",
        "var_pct": "ebit_var_pct",
    },
    "revenue_bridge": {
        "volume_effect_m": "volume_effect_m",
        "price_effect_m": "price_effect_m",
    },
}
STORE_LISTS = {"top_store_misses": "miss", "top_store_beats": "beat"}


def _collect_store_list(side: str) -> Column:
    entry = struct(
        "side_rank", struct(col("cost_center").alias("store"), "var_m").alias("entry")
    )
    return sort_array(collect_list(when(col("side") == side, entry)))["entry"]


def build_payloads(
    fact: DataFrame, effects: DataFrame, by: Sequence[str] = BY_PERIOD, k: int = 3
) -> DataFrame:
    """Build one payload per `by` group: revenue, margin, EBIT, revenue bridge and top k store misses and beats."""
    bridge = bridge_summary(effects, by).select(*by, "volume_effect", "price_effect")
    top_stores = (
        top_misses_and_beats(store_variance(fact, by), k, by)
        .groupBy(*by)
        .agg(
            *(
                _collect_store_list(side).alias(name)
                for name, side in STORE_LISTS.items()
            )
        )
    )
    figures = lookup_join(
        round_headlines(headline_totals(fact, by), by), bridge, by
    ).withColumns(
        {
            f"{name}_m": whole_millions(coalesce_zero(name))
            for name in ("volume_effect", "price_effect")
        }
    )
    return lookup_join(figures, top_stores, by).select(
        *by,
        *(
            struct(*fields.values()).cast(PAYLOAD[name]).alias(name)
            for name, fields in SECTIONS.items()
        ),
        *(
            coalesce(name, array()).cast(PAYLOAD[name]).alias(name)
            for name in STORE_LISTS
        ),
    )


def build_regional_payloads(
    fact: DataFrame, effects: DataFrame, dim_costcenter: DataFrame
) -> DataFrame:
    """Build one payload per period and region, using only that region's rows."""
    regional_balances = materialize(
        with_region(
            aggregate_balances(drop_null_periods(fact), ["period", "cost_center"]),
            dim_costcenter,
        )
    )
    return build_payloads(
        regional_balances,
        with_region(effects, dim_costcenter, "store"),
        ["period", "region"],
    )


def flatten_payloads(payloads: DataFrame) -> DataFrame:
    """Flatten payload sections to one column per figure. Non-payload columns are kept and come first."""
    return payloads.select(
        *(
            name
            for name in payloads.columns
            if name not in SECTIONS and name not in STORE_LISTS
        ),
        *(
            col(f"{section}.{field}").alias(column)
            for section, fields in SECTIONS.items()
            for field, column in fields.items()
        ),
        *STORE_LISTS,
    )
