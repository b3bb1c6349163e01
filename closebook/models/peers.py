"""Cluster stores into peer groups with a similar cost structure."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, lit, sqrt, struct

from closebook.functions.measures import is_revenue
from closebook.functions.money import total
from closebook.scaling.frames import run_concurrently
from closebook.scaling.joins import lookup_join
from closebook.scaling.scratch import materialize

# Maps each ratio column to the P&L group in its numerator. The denominator is always revenue.
COST_RATIOS = {"cogs_ratio": "COGS", "opex_ratio": "Store Opex", "da_ratio": "D&A"}


def cost_ratios(actuals: DataFrame, stores: DataFrame) -> DataFrame:
    """Compute the cost ratios across all periods for each store in `stores` with positive revenue."""
    totals = actuals.groupBy("cost_center").agg(
        total("amount", is_revenue()).alias("revenue"),
        *(
            total("amount", col("pnl_group") == group).alias(name)
            for name, group in COST_RATIOS.items()
        ),
    )
    store_totals = totals.join(
        stores, col("cost_center") == col("store_code"), "left_semi"
    ).filter("revenue > 0")
    return store_totals.selectExpr(
        "cost_center",
        *(f"double({name}) / double(revenue) AS {name}" for name in COST_RATIOS),
    )


def _fit_best_kmeans(points: DataFrame, k: int, num_runs: int) -> KMeansModel:
    """Fit k-means with several seeds and select the model with the most non-empty clusters, then the lowest cost."""
    estimators = (
        KMeans(k=k, seed=seed, initSteps=k, maxIter=100, tol=1e-6)
        for seed in range(num_runs)
    )
    models = run_concurrently(
        points.sparkSession, *(partial(kmeans.fit, points) for kmeans in estimators)
    )
    return min(
        models,
        key=lambda model: (
            -sum(map(bool, model.summary.clusterSizes)),
            model.summary.trainingCost,
        ),
    )


def assign_peer_groups(
    ratios: DataFrame, num_groups: int = 4, num_runs: int = 3
) -> DataFrame:
    """Add `peer_group`, numbered from 1, and the store's Euclidean `distance` to that group's centroid."""
    points = materialize(ratios).withColumn(
        "features", array_to_vector(array(*COST_RATIOS))
    )
    if points.isEmpty():
        predictions = points.withColumn("prediction", lit(0))
    else:
        predictions = _fit_best_kmeans(points, num_groups, num_runs).transform(points)
    members = predictions.select(
        *ratios.columns, (col("prediction") + 1).alias("peer_group")
    )
    mean = struct(*(avg(name).alias(name) for name in COST_RATIOS))
    centroids = members.groupBy("peer_group").agg(mean.alias("mean"))
    distance = sqrt(sum((col(name) - col("mean")[name]) ** 2 for name in COST_RATIOS))
    return (
        lookup_join(members, centroids, ["peer_group"], "inner")
        .withColumn("distance", distance)
        .drop("mean")
    )
