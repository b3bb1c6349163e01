"""A monthly sales index per category, adjusted for store openings and closures.

Revenue is modelled as a store level times a period index, with fitted totals that match the observed ones
for every store and every period. Given the indexes, each store's level has a closed form, so stores that
are active in the same periods can be pooled into a cohort and only the indexes need solving. Newton's method
converges in a few iterations even where few stores connect the periods, while proportional fitting takes thousands.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    arrays_zip,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    inline,
    sort_array,
    transform,
)

from closebook.functions.money import total
from closebook.scaling.joins import lookup_join
from closebook.scaling.scratch import materialize, materialize_with_metric

# Solver state per category: its periods, with the observed revenue and current index of each.
_STATE_SCHEMA = "category string, calendar array<string>, observed array<double>, indexes array<double>"

# A relative error below this threshold cannot be reduced further in double precision.
_EPSILON = 1e-13

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _compute_overlap_matrices(
    batches: Iterator[pd.DataFrame],
) -> Iterator[pd.DataFrame]:
    """Yield a period-by-period matrix for each cohort batch and category. Its rows sum to the fitted revenue."""
    for batch in batches:
        for _, cohorts in batch.groupby("category"):
            state = cohorts.iloc[0][["category", "calendar", "observed", "indexes"]]
            weights = np.stack(cohorts["trades"]) * state["indexes"]
            shares = weights / weights.sum(axis=1, keepdims=True)
            overlap = (shares.T * cohorts["revenue"].to_numpy()) @ shares
            yield pd.DataFrame([{**state, "overlap": overlap.ravel()}])


def _label_connected_periods(overlap: np.ndarray) -> np.ndarray:
    """Label each period with the first period in its connected component, where shared stores form the edges."""
    labels = np.arange(len(overlap))
    while True:
        new_labels = np.where(overlap > 0, labels, labels[:, None]).min(axis=1)
        if (new_labels == labels).all():
            return labels
        labels = new_labels


def _newton_step(parts: pd.DataFrame) -> pd.DataFrame:
    """Apply one Newton step to a category's indexes. Large steps are damped to guarantee progress."""
    state = parts.iloc[0].drop("overlap")
    num_periods = len(state["calendar"])
    overlap = np.stack(parts["overlap"]).sum(axis=0).reshape(num_periods, num_periods)
    residual = state["observed"] - overlap.sum(axis=1)
    components = _label_connected_periods(overlap)
    is_free = components != np.arange(num_periods)
    step = np.zeros(num_periods)
    if is_free.any() and np.abs(residual / state["observed"]).max() > _EPSILON:
        np.fill_diagonal(overlap, 0)
        hessian = np.diag(overlap.sum(axis=1)) - overlap
        step[is_free] = np.linalg.solve(
            hessian[np.ix_(is_free, is_free)], residual[is_free]
        )
    step_size = np.ptp(step)
    indexes = state["indexes"] * np.exp(
        step * (np.log1p(step_size) / step_size if step_size else 0)
    )
    component_means = (
        np.bincount(components, indexes)[components]
        / np.bincount(components)[components]
    )
    return pd.DataFrame(
        [{**state, "indexes": indexes / component_means, "step": step_size}]
    )


def comparable_sales_index(sales: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Compute `stores`, `revenue` and `sales_index` per category and period from rows with positive revenue.

    Indexes average 1 over each set of periods connected by shared stores. Iteration stops when no index changes by
    more than `tolerance`; convergence is quadratic, so the remaining error is about its square.
    """
    positive_sales = sales.where(col("revenue") > 0)
    totals = materialize(
        positive_sales.groupBy("category", "period").agg(
            count("*").alias("stores"), total("revenue").alias("revenue")
        )
    )
    cohorts = materialize(
        positive_sales.groupBy("category", "store")
        .agg(
            sort_array(collect_set("period")).alias("periods"),
            F.sum("revenue").alias("revenue"),
        )
        .groupBy("category", "periods")
        .agg(F.sum("revenue").cast("double").alias("revenue"))
    )
    month = expr(
        "struct(period, double(revenue) AS observed, double(revenue) / stores AS first_guess)"
    )
    state = (
        totals.groupBy("category")
        .agg(sort_array(collect_list(month)).alias("months"))
        .selectExpr(
            "category",
            "months.period AS calendar",
            "months.observed",
            "months.first_guess AS indexes",
        )
    )
    active_mask = transform(
        "calendar", lambda period: array_contains("periods", period)
    )
    max_step = np.inf
    while max_step and max_step > tolerance:
        joined = (
            lookup_join(cohorts, state, ["category"], "inner")
            .withColumn("trades", active_mask)
            .drop("periods")
        )
        partial_overlaps = joined.mapInPandas(
            _compute_overlap_matrices, f"{_STATE_SCHEMA}, overlap array<double>"
        )
        next_state = partial_overlaps.groupBy("category").applyInPandas(
            _newton_step, f"{_STATE_SCHEMA}, step double"
        )
        state, max_step = materialize_with_metric(next_state, F.max("step"))
    indexes = state.select(
        "category",
        inline(arrays_zip("calendar", "indexes")).alias("period", "sales_index"),
    )
    return totals.join(indexes, ["category", "period"])
