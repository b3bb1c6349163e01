"""Link related ledger entries by resolving correction chains and clustering account name variants."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    min_by,
    regexp_extract,
    sha2,
    struct,
    unhex,
    when,
)

from closebook.operators.cleaning import dedup_ledger, normalize_accounts
from closebook.scaling.graphs import connected_components, resolve_roots
from closebook.scaling.joins import lookup_join
from closebook.scaling.scratch import materialize

# Captures the number of the corrected journal document from a memo.
CORRECTION_REF_PATTERN = r"ref:(JV[0-9]+)"


def resolve_correction_chains(ledger: DataFrame) -> DataFrame:
    """Return each correcting document with its parent (the document it corrects) and the root of its chain.

    `status` is `resolved`, `dangling` if the root is missing from the ledger, or `cycle` if there is no root.
    """
    edges = (
        ledger.filter(
            col("document_no").isNotNull() & col("memo").rlike(CORRECTION_REF_PATTERN)
        )
        .groupBy(col("document_no").alias("node"))
        .agg(F.min(regexp_extract("memo", CORRECTION_REF_PATTERN, 1)).alias("parent"))
    )
    chains = resolve_roots(edges)
    documents = ledger.select(col("document_no").alias("root")).distinct()
    posted_roots = documents.join(chains.select("root").distinct(), "root", "left_semi")
    status = (
        when(col("root").isNull(), "cycle")
        .when(col("posted"), "resolved")
        .otherwise("dangling")
    )
    return lookup_join(
        chains, posted_roots.withColumn("posted", lit(True)), ["root"]
    ).select(
        col("node").alias("document_no"),
        col("parent").alias("parent_no"),
        col("root").alias("root_no"),
        col("depth").cast("int").alias("depth"),
        status.alias("status"),
    )


def build_edit_distance_edges(names: DataFrame) -> DataFrame:
    """Build edges (`a`, `b`) connecting exactly the `account` names within edit distance 1, ignoring case.

    Two names are within one edit if and only if they share a pattern made by replacing one character with a
    wildcard or inserting one. Names sharing a pattern are linked to their minimum rather than pairwise.
    """
    positions = names.selectExpr(
        "account",
        "lower(account) AS text",
        "explode(sequence(0, length(lower(account)))) AS at",
    )
    patterns = positions.selectExpr(
        "account",
        "at",
        "explode(array(text, concat(left(text, at), substring(text, at + 2)))) AS rest",
    ).select("account", "at", unhex(sha2("rest", 256)).alias("rest"))
    pattern_groups = patterns.groupBy("at", "rest").agg(
        F.min("account").alias("b"), F.max("account").alias("greatest")
    )
    shared_patterns = pattern_groups.filter(col("b") != col("greatest"))
    return lookup_join(patterns, shared_patterns, ["at", "rest"], "inner").select(
        col("account").alias("a"), "b"
    )


def cluster_account_names(ledger: DataFrame, chart: DataFrame) -> DataFrame:
    """Cluster account names linked by chains of single-character edits and suggest the likely chart account."""
    line_counts = (
        dedup_ledger(ledger).groupBy("account_name").agg(count("*").alias("lines"))
    )
    spellings = line_counts.withColumn("in_chart", lit(False)).union(
        chart.select("account_name", lit(0), lit(True))
    )
    names = materialize(
        normalize_accounts(spellings)
        .groupBy("account")
        .agg(F.sum("lines").alias("lines"), bool_or("in_chart").alias("in_chart"))
    ).filter(col("account") != "")
    components = connected_components(
        build_edit_distance_edges(names)
    ).withColumnRenamed("node", "account")
    members = lookup_join(names, components, ["account"]).withColumn(
        "component", coalesce("component", "account")
    )
    chart_account = F.max(when(col("in_chart"), col("account")))
    clusters = members.groupBy("component").agg(
        min_by("account", struct(-col("lines"), "account")).alias("cluster_name"),
        count("*").alias("cluster_size"),
        when(count_if("in_chart") == 1, chart_account).alias("suggested_account"),
    )
    return lookup_join(members, clusters, ["component"], "inner").drop("component")
