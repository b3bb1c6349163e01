"""Warehouse loads: full loads from input tables or delivered files, and incremental loads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, isnull, lit

from closebook.functions.text import fingerprint
from closebook.jobs.ingest import ingest_workbooks, validate_ledger_files
from closebook.operators.cleaning import (
    parse_budget_cells,
    get_dedup_columns,
    parse_ledger,
    dedup_ledger_hashing_memos,
    parse_posting_dates,
)
from closebook.operators.dimensions import (
    Warehouse,
    build_dim_account,
    get_ledger_periods,
)
from closebook.operators.facts import build_fact, map_and_sign, remap_fact
from closebook.operators.load_audit import compute_load_profile
from closebook.operators.quality import QualityCheckError, check_latest_period
from closebook.operators.star import find_reclassifications
from closebook.operators.upserts import (
    BUDGET_KEY,
    budget_revisions,
    last_change_wins,
    get_latest_store_rows,
)
from closebook.rules import ACTUAL
from closebook.scaling.frames import combine_single_rows, run_concurrently, union_all
from closebook.scaling.scratch import materialize
from closebook.scaling.screens import build_shared_key_filter, split
from closebook.schemas import (
    CHART_OF_ACCOUNTS,
    FACT,
    MONEY_TOTAL,
    Schema,
    conform_to_schema,
    to_ddl,
)
from closebook.sources import workbooks
from closebook.sources.inputs import read_input, read_inputs
from closebook.sources.store import TableStore
from closebook.sources.warehouse import (
    FACT_TABLE,
    read_warehouse,
    write_dimensions,
    write_fact,
    write_warehouse,
)

WAREHOUSE_INPUTS = ("gl_raw", "budget_wide", "chart_of_accounts", "store_master")

CHECKPOINT_TABLE = "load_checkpoint"
CHECKPOINT: Schema = {
    "raw_rows": "bigint",
    "actual_rows": "bigint",
    "budget_rows": "bigint",
    "duplicates_removed": "bigint",
    "unmapped_rows": "bigint",
    "periods": "bigint",
    "accounts": "bigint",
    "cost_centers": "bigint",
    "latest_period": "string",
    "actual_total": MONEY_TOTAL,
    "budget_total": MONEY_TOTAL,
    "dim_account_rows": "bigint",
    "dim_costcenter_rows": "bigint",
    "dim_date_rows": "bigint",
}

# The incrementally loaded fact table. The raw row's fingerprint is used to detect duplicates in later loads.
LINES_TABLE = "actual_lines"
ACTUAL_LINES: Schema = {
    **FACT,
    "document_no": "string",
    "entered_at": "timestamp_ntz",
    "posting_day": "date",
    "fingerprint": "binary",
}
# A micro-batch does not expose its input files, so increments are sized by row count. The value does not affect results.
LARGE_INCREMENT_ROWS = 1_000_000


def _checkpoint(
    profile: DataFrame, ledger: DataFrame, warehouse: Warehouse
) -> DataFrame:
    tables = {
        "raw": ledger,
        **{name: df for name, df in warehouse._asdict().items() if name != FACT_TABLE},
    }
    metrics = combine_single_rows(
        profile,
        *(df.selectExpr(f"count(*) AS {name}_rows") for name, df in tables.items()),
    )
    return conform_to_schema(
        metrics.withColumn("duplicates_removed", col("raw_rows") - col("actual_rows")),
        CHECKPOINT,
    )


class LoadRejectedError(QualityCheckError):
    """Raised when an extract fails pre-load validation. `reason` is `wrong_period` or `wrong_total`."""

    def __init__(self, reason: str, details: str):
        super().__init__(f"{reason}: {details}")
        self.reason = reason


def _validate_extract(
    ledger: DataFrame, close_period: str, control_total: int | None
) -> None:
    period_check = check_latest_period(get_ledger_periods(ledger), close_period).first()
    if not period_check.passed:
        raise LoadRejectedError(
            "wrong_period",
            f"latest_period is {period_check.observed}, expected {close_period}",
        )
    if (
        control_total is not None
        and (line_count := dedup_ledger_hashing_memos(ledger).count()) != control_total
    ):
        raise LoadRejectedError(
            "wrong_total",
            f"the extract has {line_count} lines, expected {control_total}",
        )


def load_extract(
    ledger: DataFrame,
    input_dir: str,
    store: TableStore,
    close_period: str,
    control_total: int | None = None,
) -> DataFrame:
    """Overwrite the warehouse from a ledger extract and the other inputs, and return the written data's control totals.

    Raises `LoadRejectedError` before any write if the extract's latest period is not `close_period`, or if the sender
    supplied a `control_total` that does not match the deduplicated line count.
    """

    def build_load_plan() -> tuple[DataFrame, DataFrame, DataFrame]:
        budget, chart, stores = read_inputs(
            store.spark, input_dir, *WAREHOUSE_INPUTS[1:]
        )
        return build_fact(ledger, parse_budget_cells(budget), chart), chart, stores

    (fact_rows, chart, stores), _ = run_concurrently(
        store.spark,
        build_load_plan,
        lambda: _validate_extract(ledger, close_period, control_total),
    )
    with store.transaction():
        fact = write_fact(fact_rows, store)
        warehouse, profile = run_concurrently(
            store.spark,
            lambda: write_dimensions(chart, stores, store),
            lambda: materialize(compute_load_profile(fact)),
        )
        store.write(CHECKPOINT_TABLE, _checkpoint(profile, ledger, warehouse))
    return store.read(CHECKPOINT_TABLE)


def load_warehouse(
    input_dir: str,
    store: TableStore,
    close_period: str,
    control_total: int | None = None,
) -> DataFrame:
    """Run `load_extract` on the `gl_raw` input table."""
    return load_extract(
        read_input(store.spark, input_dir, "gl_raw"),
        input_dir,
        store,
        close_period,
        control_total,
    )


def load_warehouse_from_files(
    csv_files: DataFrame,
    workbook_files: DataFrame,
    store: TableStore,
    close_period: str,
) -> Warehouse:
    """Overwrite the warehouse using only delivered files, and record the rejected files.

    The ledger is built from the extracts that pass validation. Budget, chart and stores use the latest submissions.
    """
    sheets = [workbooks.BUDGET_SHEET, workbooks.CHART_SHEET, workbooks.STORE_SHEET]
    with store.transaction():
        validation, decoded = run_concurrently(
            store.spark,
            lambda: validate_ledger_files(csv_files, store, close_period),
            lambda: ingest_workbooks(workbook_files, store, sheets),
        )
        chart = workbooks.get_latest_chart(decoded) or store.spark.createDataFrame(
            [], to_ddl(CHART_OF_ACCOUNTS)
        )
        budget_cells = last_change_wins(
            budget_revisions(workbooks.unpivot_budget_sheets(decoded)), BUDGET_KEY
        )
        stores = get_latest_store_rows(workbooks.extract_store_updates(decoded))
        write_warehouse(
            build_fact(validation.ledger, budget_cells, chart), chart, stores, store
        )
    return read_warehouse(store)


def _read_duplicate_candidates(store: TableStore, ledger: DataFrame) -> DataFrame:
    """Read the stored lines that incoming rows could duplicate. Duplicates share the same period and `entered_at`.

    Only the matching period partitions are listed, and the timestamp range skips earlier increments via file statistics.
    """
    time_ranges = ledger.groupBy("posting_date").agg(
        F.min("entered_at").alias("first"), F.max("entered_at").alias("last")
    )
    bounds = parse_posting_dates(time_ranges).agg(
        collect_set("period"), F.min("first"), F.max("last")
    )
    periods, min_ts, max_ts = bounds.first()
    in_time_range = col("entered_at").between(
        *(lit(ts and str(ts)).cast("timestamp_ntz") for ts in (min_ts, max_ts))
    )
    return store.read(LINES_TABLE, [*periods, None]).filter(
        in_time_range | isnull("entered_at")
    )


def load_increment(ledger: DataFrame, chart: DataFrame, store: TableStore) -> DataFrame:
    """Append the raw rows that are not yet in the fact table, and return the appended lines.

    The load is idempotent and only writes files to the affected periods. For a large increment, only rows that may
    duplicate each other or a stored line are shuffled; the rest are written by the tasks that read them.
    """

    def build_lines(df: DataFrame, prefilter: bool) -> DataFrame:
        deduped = dedup_ledger_hashing_memos(df, prefilter).withColumn(
            "fingerprint", fingerprint(sorted(get_dedup_columns(df)))
        )
        mapped = map_and_sign(parse_ledger(deduped), chart)
        return conform_to_schema(
            mapped.withColumn("scenario", lit(ACTUAL)), ACTUAL_LINES
        )

    def build_new_lines(df: DataFrame, existing: DataFrame) -> DataFrame:
        return (
            build_lines(df, prefilter=False)
            .join(existing, "fingerprint", "left_anti")
            .select(*ACTUAL_LINES)
        )

    is_large_increment = ledger.count() > LARGE_INCREMENT_ROWS
    if LINES_TABLE not in store:
        lines = build_lines(ledger, prefilter=is_large_increment)
    elif is_large_increment:
        existing = _read_duplicate_candidates(store, ledger)
        key_columns = [
            col(name).cast(ACTUAL_LINES[name]) for name in ("document_no", "entered_at")
        ]
        key_filter = build_shared_key_filter(ledger, existing, key_columns)
        (candidates, new_rows), (existing_candidates, _) = (
            split(df, key_filter, key_columns) for df in (ledger, existing)
        )
        lines = union_all(
            build_lines(new_rows, prefilter=True),
            build_new_lines(candidates, existing_candidates),
        )
    else:
        lines = build_new_lines(ledger, _read_duplicate_candidates(store, ledger))
    return store.append(
        LINES_TABLE,
        lines,
        "period",
        order_by=["entered_at"],
        rebalance=not is_large_increment,
    )


def restate_chart(
    fact: DataFrame, chart: DataFrame, workbook_files: DataFrame, store: TableStore
) -> DataFrame:
    """Rewrite the fact table and account dimension with the latest submitted chart, and return the reclassifications.

    Falls back to `chart` if no workbook contains a chart of accounts.
    """
    with store.transaction():
        decoded = ingest_workbooks(workbook_files, store, [workbooks.CHART_SHEET])
        new_chart = workbooks.get_latest_chart(decoded) or chart
        restated = write_fact(remap_fact(fact, new_chart), store)
        store.write("dim_account", build_dim_account(new_chart, restated))
    return find_reclassifications(store.read(FACT_TABLE), chart, new_chart)
