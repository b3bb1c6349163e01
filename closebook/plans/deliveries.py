"""Plans that ingest delivered CSV extracts, workbooks and JSON payloads and merge them into stored tables."""

from pyspark.sql import DataFrame, SparkSession

from closebook.jobs import ingest, merge
from closebook.operators.cleaning import parse_budget_cells
from closebook.operators.payloads import flatten_payloads
from closebook.rules import CLOSE_PERIOD
from closebook.schemas import RAW_LEDGER
from closebook.sources import workbooks
from closebook.sources.inputs import read_input, read_inputs
from closebook.sources.payloads import parse_payloads
from closebook.sources.store import open_store


def ledger_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest ledger CSV files and return all records; malformed ones are quarantined and show only a reject reason."""
    records = ingest.ingest_ledger_files(
        read_input(spark, data_dir, "csv_files"), open_store(spark, output_dir)
    )
    return records.select("file_id", "record_no", "reject_reason", *RAW_LEDGER)


def extract_acceptance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: str = CLOSE_PERIOD,
) -> DataFrame:
    """Validate each ledger file, rejecting it for any malformed record, invalid value or date after the close."""
    csv_files = read_input(spark, data_dir, "csv_files")
    return ingest.validate_ledger_files(
        csv_files, open_store(spark, output_dir), period
    ).verdicts


def budget_workbook_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the monthly budget sheets of all submitted workbooks and unpivot them to one row per cell."""
    files = read_input(spark, data_dir, "workbook_files")
    decoded = ingest.ingest_workbooks(
        files, open_store(spark, output_dir), [workbooks.BUDGET_SHEET]
    )
    return workbooks.unpivot_budget_sheets(decoded).drop("received_at")


def payload_json_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the reporting units' JSON payloads into one typed column per metric, flagging unreadable documents."""
    return flatten_payloads(
        parse_payloads(read_input(spark, data_dir, "payload_files").drop("received_at"))
    )


def ledger_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert all delivered corrections into the raw ledger, flagging inserted and updated lines."""
    return merge.merge_ledger(
        *read_inputs(spark, data_dir, "gl_raw", "csv_files"),
        open_store(spark, output_dir)
    )


def actual_driver_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert all delivered restatements into the point-of-sale totals."""
    sales, csv_files = read_inputs(spark, data_dir, "actual_drivers", "csv_files")
    return merge.merge_actual_sales(sales, csv_files, open_store(spark, output_dir))


def budget_revision_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge all submitted budget revisions and return each cell's original amount, new amount and revision count."""
    budget, files = read_inputs(spark, data_dir, "budget_wide", "workbook_files")
    return merge.merge_budget(
        parse_budget_cells(budget), files, open_store(spark, output_dir)
    )


def budget_driver_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge all submitted revisions into the planned units and prices, and report the change in planned revenue."""
    planned_sales, files = read_inputs(
        spark, data_dir, "budget_drivers", "workbook_files"
    )
    return merge.merge_planned_sales(
        planned_sales, files, open_store(spark, output_dir)
    )


def store_master_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the change history of each store's name, region, format and opening date from master data updates."""
    stores, files = read_inputs(spark, data_dir, "store_master", "workbook_files")
    return merge.update_store_history(stores, files, open_store(spark, output_dir))
