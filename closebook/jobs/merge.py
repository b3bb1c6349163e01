"""Merge delivered corrections into stored tables.

Each job writes its base table on the first run, applies any unprocessed files, and returns the stored table.
Files may arrive out of order or more than once. Each table is partitioned to match how its corrections
arrive (by line id, store or month), and only the affected partitions are rewritten.
Sparse corrections to large partitions are stored as patches alongside them.
"""

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat

from closebook.functions.money import coalesce_zero
from closebook.jobs.ingest import ingest_workbooks
from closebook.operators import upserts
from closebook.scaling.frames import is_large, run_concurrently
from closebook.scaling.scratch import materialize
from closebook.schemas import (
    ACTUAL_DRIVERS,
    BUDGET_DRIVERS,
    RAW_LEDGER,
    SALES_KEY,
    conform_to_schema,
)
from closebook.sources import extracts, workbooks
from closebook.sources.partitions import (
    ROWS_PER_RANGE,
    by_hash,
    by_id_range,
    by_month,
    by_period,
    id_range_width,
    max_partitions_per_task,
)
from closebook.sources.store import MAX_OPEN_FILES, UpsertResult, TableStore

LEDGER_TABLE = "ledger"
LEDGER_KEY = ("line_id",)
LEDGER_VALUES = tuple(name for name in RAW_LEDGER if name not in LEDGER_KEY)

_LEDGER_RANGE_METADATA_KEY = "ledger_ids_per_range"


class _MergeTarget(NamedTuple):
    """A target table with its merge keys and partition expression.

    Base rows are shuffled by the partition expression only if `rebalance` is set.
    """

    table: str
    keys: Sequence[str]
    partition_by: Column
    rebalance: bool = True


def _upsert_changes(
    store: TableStore,
    target: _MergeTarget,
    base: DataFrame,
    files: DataFrame,
    extract_changes: Callable[[DataFrame], DataFrame],
) -> UpsertResult:
    """Upsert the tracked changes that `extract_changes` returns for the unprocessed files."""
    table, keys, partition_by, rebalance = target
    processed_files_table = f"{table}_files"
    if processed_files_table in store:
        files = files.join(store.read(processed_files_table), "file_id", "left_anti")

    def ensure_base_table() -> None:
        if table not in store:
            store.append(
                table, upserts.track_base(base, keys), partition_by, rebalance=rebalance
            )

    with store.transaction():
        changes, *_ = run_concurrently(
            store.spark,
            lambda: extract_changes(files),
            lambda: store.append(processed_files_table, files.select("file_id")),
            ensure_base_table,
        )
        merge_fn = partial(upserts.last_change_wins, keys=keys)
        return store.upsert(table, changes, keys, partition_by, merge_fn, patch=True)


def _merge_extracts(
    store: TableStore,
    target: _MergeTarget,
    base: DataFrame,
    csv_files: DataFrame,
    read_records: Callable[[DataFrame], DataFrame],
) -> UpsertResult:
    def extract_changes(files: DataFrame) -> DataFrame:
        records = materialize(read_records(files))
        store.append(
            f"{target.table}_rejects", extracts.filter_rejected_records(records)
        )
        return upserts.track_changes(
            extracts.filter_valid_records(records),
            target.keys,
            base.columns,
            col("record_no"),
        )

    return _upsert_changes(store, target, base, csv_files, extract_changes)


def _source_file_id() -> Column:
    return col("delivery.file_id")


def _build_ledger_target(ledger: DataFrame, store: TableStore) -> _MergeTarget:
    """Build the ledger's merge target. A large initial load sets the `line_id` range width, which later runs reuse.

    That load skips the shuffle if each task reads from only a few ranges.
    """
    is_large_initial_load = LEDGER_TABLE not in store and is_large(ledger)
    if is_large_initial_load:
        store.notes[_LEDGER_RANGE_METADATA_KEY] = id_range_width(ledger, "line_id")
    partition_by = by_id_range(
        "line_id", store.notes.get(_LEDGER_RANGE_METADATA_KEY, ROWS_PER_RANGE)
    )
    return _MergeTarget(
        LEDGER_TABLE,
        LEDGER_KEY,
        partition_by,
        not is_large_initial_load
        or max_partitions_per_task(ledger, partition_by) > MAX_OPEN_FILES,
    )


def apply_ledger_files(
    ledger: DataFrame, csv_files: DataFrame, store: TableStore
) -> UpsertResult:
    """Merge the new ledger files into the stored copy of `ledger`, and return the affected lines."""
    base = conform_to_schema(ledger, RAW_LEDGER)
    with store.transaction():
        return _merge_extracts(
            store,
            _build_ledger_target(base, store),
            base,
            csv_files,
            extracts.ledger_records,
        )


def merge_ledger(
    ledger: DataFrame, csv_files: DataFrame, store: TableStore
) -> DataFrame:
    """Upsert late-arriving and corrected lines into the raw ledger by `line_id`. No rows are cleaned or deleted."""
    apply_ledger_files(ledger, csv_files, store)
    merged = store.read(LEDGER_TABLE)
    return merged.select(
        *RAW_LEDGER,
        _source_file_id(),
        upserts.merge_action(LEDGER_VALUES).alias("action"),
    )


def merge_actual_sales(
    sales: DataFrame, csv_files: DataFrame, store: TableStore
) -> DataFrame:
    """Upsert restated and new rows into the point-of-sale totals."""
    target = _MergeTarget(
        "actual_drivers", tuple(SALES_KEY), by_period(), rebalance=not is_large(sales)
    )
    _merge_extracts(
        store,
        target,
        conform_to_schema(sales, ACTUAL_DRIVERS),
        csv_files,
        extracts.sales_records,
    )
    return store.read(target.table).select(
        *ACTUAL_DRIVERS, _source_file_id(), upserts.is_inserted().alias("is_new")
    )


def merge_budget(
    budget_cells: DataFrame, workbook_files: DataFrame, store: TableStore
) -> DataFrame:
    """Upsert budget revisions, keeping the latest submitted amount per cost center, account and period."""

    def extract_changes(files: DataFrame) -> DataFrame:
        decoded = ingest_workbooks(files, store, [workbooks.BUDGET_SHEET])
        return materialize(
            upserts.budget_revisions(workbooks.unpivot_budget_sheets(decoded))
        )

    target = _MergeTarget(
        "budget",
        upserts.BUDGET_KEY,
        by_hash("cost_center"),
        rebalance=not is_large(budget_cells),
    )
    _upsert_changes(
        store,
        target,
        upserts.sum_budget_cells(budget_cells),
        workbook_files,
        extract_changes,
    )
    return store.read(target.table).select(
        *upserts.BUDGET_KEY,
        upserts.original_value("amount").alias("base_amount"),
        "amount",
        _source_file_id(),
        col("changes").alias("revisions"),
    )


def merge_planned_sales(
    planned_sales: DataFrame, workbook_files: DataFrame, store: TableStore
) -> DataFrame:
    """Upsert submitted rows into the planned units and prices. Rows with a null in any key column are rejected."""
    table, keys = "budget_drivers", tuple(SALES_KEY)

    def extract_changes(files: DataFrame) -> DataFrame:
        decoded = ingest_workbooks(files, store, [workbooks.PLANNED_SALES_SHEET])
        rows = workbooks.extract_sheet_table(
            decoded, workbooks.PLANNED_SALES_SHEET, BUDGET_DRIVERS
        )
        has_complete_key = concat(*keys).isNotNull()
        store.append(f"{table}_rejects", rows.filter(~has_complete_key))
        return upserts.track_changes(
            rows.filter(has_complete_key), keys, list(BUDGET_DRIVERS), col("sheet_row")
        )

    target = _MergeTarget(
        table, keys, by_hash("store"), rebalance=not is_large(planned_sales)
    )
    _upsert_changes(
        store,
        target,
        conform_to_schema(planned_sales, BUDGET_DRIVERS),
        workbook_files,
        extract_changes,
    )
    revenue_change = coalesce_zero("budget_revenue") - coalesce_zero(
        upserts.original_value("budget_revenue")
    )
    return store.read(table).select(
        *BUDGET_DRIVERS, _source_file_id(), revenue_change.alias("revenue_change")
    )


def update_store_history(
    stores: DataFrame, workbook_files: DataFrame, store: TableStore
) -> DataFrame:
    """Rebuild each store's version history. Updates are retained so late-arriving workbooks are ordered correctly."""
    with store.transaction():
        decoded = ingest_workbooks(workbook_files, store, [workbooks.STORE_SHEET])
        updates = workbooks.extract_store_updates(decoded)
        store.upsert(
            "store_updates", updates, ["file_id", "sheet_row"], by_month("received_at")
        )
        store.write(
            "store_history",
            upserts.build_store_history(stores, store.read("store_updates")),
        )
    return store.read("store_history")
