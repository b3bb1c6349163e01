"""Graph traversal to arbitrary depth using a logarithmic number of joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    struct,
    when,
)

from closebook.scaling.joins import lookup_join
from closebook.scaling.scratch import materialize, materialize_with_metric


def resolve_roots(edges: DataFrame) -> DataFrame:
    """Add `root` and `depth` to `edges` (one `parent` per `node`). Both are null if the path reaches a cycle.

    Uses pointer jumping: each iteration extends a path by the path of the node it has reached, doubling its
    length. If no path terminates in an iteration, the remaining paths never will.
    """
    paths = materialize(edges).withColumns(
        {"reached": col("parent"), "steps": lit(1).cast("bigint"), "ended": lit(False)}
    )
    previous_active_count = None
    while True:
        next_hops = paths.select(
            col("node").alias("reached"),
            struct("reached", "steps", "ended").alias("next"),
        )
        extended_paths = lookup_join(
            paths.filter(~col("ended")), next_hops, ["reached"]
        ).select(
            "node",
            "parent",
            coalesce("next.reached", "reached").alias("reached"),
            (col("steps") + coalesce("next.steps", lit(0))).alias("steps"),
            coalesce("next.ended", lit(True)).alias("ended"),
        )
        paths, active_count = materialize_with_metric(
            paths.filter("ended").unionByName(extended_paths), count_if(~col("ended"))
        )
        if active_count in (0, previous_active_count):
            break
        previous_active_count = active_count
    is_resolved = col("ended")
    return paths.select(
        "node",
        "parent",
        when(is_resolved, col("reached")).alias("root"),
        when(is_resolved, col("steps")).alias("depth"),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the edges (`a`, `b`) with `component`, its minimum reachable node. Self-loops are ignored.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). A high-degree node's neighbours are only aggregated or joined, never collected.
    """
    directed_edges = edges.filter(col("a") != col("b")).select(
        greatest("a", "b").alias("node"), least("a", "b").alias("neighbour")
    )
    neighbour_is_smaller = col("neighbour") < col("node")
    while True:
        directed_edges = materialize(directed_edges.distinct())
        symmetric_edges = directed_edges.union(
            directed_edges.select("neighbour", "node")
        )
        is_in_star = ~bool_or(neighbour_is_smaller) | (count("*") == 1)
        nodes, unconverged_count = materialize_with_metric(
            symmetric_edges.groupBy("node").agg(
                least(F.min("neighbour"), "node").alias("component"),
                is_in_star.alias("settled"),
            ),
            count_if(~col("settled")),
        )
        if not unconverged_count:
            return nodes.select("node", "component")
        large_star = lookup_join(
            symmetric_edges.filter(~neighbour_is_smaller), nodes, ["node"], "inner"
        ).select(col("neighbour").alias("node"), col("component").alias("neighbour"))
        minima = large_star.groupBy("node").agg(F.min("neighbour").alias("least"))
        small_star = (
            lookup_join(large_star, minima, ["node"], "inner")
            .select("neighbour", "least")
            .union(minima)
        )
        directed_edges = small_star.toDF("node", "neighbour").filter(
            neighbour_is_smaller
        )
