"""Publish the fact table by period, so that a month that fails reconciliation does not block the others."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull

from closebook.operators.tie_out import release_decisions
from closebook.scaling.frames import run_concurrently
from closebook.scaling.joins import lookup_join
from closebook.sources.store import TableStore

PUBLISHED_FACT = "published_fact"
HELD_FACT = "held_fact"
RELEASE_DECISIONS = "release_decisions"


def release_periods(fact: DataFrame, sales: DataFrame, store: TableStore) -> DataFrame:
    """Publish the periods of a stored fact table that reconcile, hold the rest, and return a per-period report.

    Only the periods evaluated in this run are overwritten; other periods from earlier runs are unchanged. Both
    tables are updated in one commit, so readers never see a period in both tables or partially written.
    """

    def write_periods(table: str, release_status: bool) -> DataFrame:
        # There is one decision per month. Passing the months as literals enables partition pruning on the fact table.
        periods = [
            period
            for period, is_released in decisions.items()
            if is_released == release_status
        ]
        rows = fact.filter(
            col("period").isin(periods) | (isnull("period") & (None in periods))
        )
        return (
            store.replace_partitions(table, rows, "period", decisions)
            .groupBy("period")
            .count()
        )

    with store.transaction():
        decisions = dict(
            store.write(RELEASE_DECISIONS, release_decisions(fact, sales))
            .select("period", "released")
            .collect()
        )
        published_counts, held_counts = run_concurrently(
            store.spark,
            lambda: write_periods(PUBLISHED_FACT, True),
            lambda: write_periods(HELD_FACT, False),
        )
    report = lookup_join(
        store.read(RELEASE_DECISIONS),
        published_counts.withColumnRenamed("count", "published_rows"),
        ["period"],
    )
    return lookup_join(
        report, held_counts.withColumnRenamed("count", "held_rows"), ["period"]
    ).fillna(0)
