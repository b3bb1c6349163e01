"""Batch handler that applies a stream of CSV correction files to the stored ledger.

A batch's cost scales with the rows it changes. The stored P&L is updated from their before and after values only,
and duplicates are looked up in a narrow row-count table, pruned to the months in which those rows were entered.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, trunc

from closebook.functions.money import total
from closebook.functions.text import fingerprint
from closebook.jobs.merge import LEDGER_VALUES, apply_ledger_files
from closebook.operators.cleaning import parse_ledger
from closebook.operators.facts import build_actual_fact, map_and_sign
from closebook.scaling.frames import is_large, run_concurrently
from closebook.scaling.scratch import materialize
from closebook.scaling.screens import prefilter_for_join
from closebook.schemas import RAW_LEDGER, conform_to_schema
from closebook.sources.partitions import by_month
from closebook.sources.store import UpsertResult, TableStore, list_partitions
from closebook.streaming.runner import BatchHandler

RESTATED_PNL = "restated_pnl"
LEDGER_ROW_COUNTS = "ledger_row_tally"

_PNL_KEY = ("period", "pnl_group")


def _append_row_count_deltas(df: DataFrame, store: TableStore) -> None:
    """Append each row's count delta (`moved`). Deltas are summed only for the fingerprints a later batch looks up."""
    month = (
        trunc(col("entered_at").cast("date"), "month")
        .cast("timestamp_ntz")
        .alias("entered_at")
    )
    deltas = df.select(
        fingerprint(LEDGER_VALUES).alias("fingerprint"),
        month,
        expr("bigint(moved) copies"),
    )
    store.append(
        LEDGER_ROW_COUNTS, deltas, by_month("entered_at"), rebalance=not is_large(df)
    )


def _compute_ledger_delta(upsert: UpsertResult, store: TableStore) -> DataFrame:
    """Return the raw rows that the upsert added to (`presence` 1) or removed from (-1) the deduplicated ledger.

    A row counts as removed only when no duplicate remains, and as added only on its first occurrence.
    """
    deltas = upsert.after.withColumn("moved", lit(1)).unionByName(
        upsert.before.withColumn("moved", lit(-1))
    )
    net_deltas = materialize(
        deltas.groupBy(*LEDGER_VALUES)
        .agg(F.sum("moved").alias("moved"))
        .filter("moved != 0")
    )
    net_deltas = net_deltas.withColumn("fingerprint", fingerprint(LEDGER_VALUES))
    counts = store.read(
        LEDGER_ROW_COUNTS, list_partitions(net_deltas, by_month("entered_at"))
    )
    counts = prefilter_for_join(counts, net_deltas, ["fingerprint"]).join(
        net_deltas, "fingerprint", "left_semi"
    )
    _append_row_count_deltas(net_deltas, store)
    previous_count = coalesce("copies", lit(0))
    presence = (previous_count + col("moved") > 0).cast("int") - (
        previous_count > 0
    ).cast("int")
    total_counts = counts.groupBy("fingerprint").agg(F.sum("copies").alias("copies"))
    return net_deltas.join(total_counts, "fingerprint", "left").select(
        *LEDGER_VALUES, presence.alias("presence")
    )


def _build_original_pnl(ledger: DataFrame, chart: DataFrame) -> DataFrame:
    metrics = {"rows": count("*"), "amount": total("amount")}
    agg_exprs = (
        metric.alias(f"{name}_{state}")
        for name, metric in metrics.items()
        for state in ("before", "after")
    )
    return build_actual_fact(ledger, chart).groupBy(*_PNL_KEY).agg(*agg_exprs)


def restate_pnl(pnl: DataFrame, ledger_delta: DataFrame, chart: DataFrame) -> DataFrame:
    """Apply `ledger_delta` to the row counts and amounts in `pnl`, per period and P&L group."""
    deltas = map_and_sign(parse_ledger(ledger_delta), chart).select(
        *_PNL_KEY,
        col("presence").alias("rows_after"),
        (col("amount") * col("presence")).alias("amount_after"),
    )
    combined = pnl.unionByName(deltas, allowMissingColumns=True).fillna(
        0, ["rows_before"]
    )
    totals = combined.groupBy(*_PNL_KEY).agg(
        *(F.sum(name).alias(name) for name in ("rows_before", "rows_after")),
        *(total(name).alias(name) for name in ("amount_before", "amount_after")),
    )
    non_empty = totals.filter("rows_before > 0 OR rows_after > 0")
    return non_empty.withColumn(
        "restatement", col("amount_after") - col("amount_before")
    )


def make_correction_applier(
    ledger: DataFrame, chart: DataFrame, store: TableStore
) -> BatchHandler:
    """Return a batch handler that upserts correction files into a stored copy of `ledger` and restates the P&L."""
    base = conform_to_schema(ledger, RAW_LEDGER)

    def load_or_init_pnl() -> DataFrame:
        if RESTATED_PNL in store:
            return store.read(RESTATED_PNL)
        _append_row_count_deltas(base.withColumn("moved", lit(1)), store)
        return materialize(_build_original_pnl(base, chart))

    def process_batch(files: DataFrame) -> None:
        pnl, upsert = run_concurrently(
            store.spark,
            load_or_init_pnl,
            lambda: apply_ledger_files(base, files, store),
        )
        store.write(
            RESTATED_PNL, restate_pnl(pnl, _compute_ledger_delta(upsert, store), chart)
        )

    return process_batch
