"""Ingest source files into tables. Invalid data is quarantined with a reason and does not fail the job."""

from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from closebook.scaling.frames import run_concurrently
from closebook.scaling.joins import lookup_join
from closebook.scaling.scratch import materialize
from closebook.schemas import RAW_LEDGER
from closebook.sources.extracts import (
    filter_valid_records,
    ledger_records,
    filter_rejected_records,
    validate_extracts,
)
from closebook.sources.partitions import by_month
from closebook.sources.store import TableStore
from closebook.sources.workbooks import decode_workbooks, unreadable_workbooks


class LedgerValidationResult(NamedTuple):
    """Per-file validation results and the raw ledger built from the accepted files."""

    verdicts: DataFrame
    ledger: DataFrame


def ingest_ledger_files(csv_files: DataFrame, store: TableStore) -> DataFrame:
    """Write valid records to `raw_ledger` and invalid ones to `rejected_records`, and return their union."""
    records = materialize(ledger_records(csv_files))
    with store.transaction():
        run_concurrently(
            store.spark,
            lambda: store.write("raw_ledger", filter_valid_records(records)),
            lambda: store.write("rejected_records", filter_rejected_records(records)),
        )
    return store.read("raw_ledger").unionByName(
        store.read("rejected_records"), allowMissingColumns=True
    )


def validate_ledger_files(
    csv_files: DataFrame, store: TableStore, close_period: str
) -> LedgerValidationResult:
    """Run file-level validation and write rejected ledger files with their counts to `refused_extracts`."""
    records = materialize(ledger_records(csv_files))
    with store.transaction():
        file_results = store.write(
            "extract_verdicts", validate_extracts(csv_files, records, close_period)
        )
        store.write(
            "refused_extracts",
            csv_files.join(file_results.filter(~col("accepted")), "file_id"),
        )
    file_results = store.read("extract_verdicts")
    accepted_records = lookup_join(
        records, file_results.filter(~col("accepted")), ["file_id"], "left_anti"
    )
    return LedgerValidationResult(file_results, accepted_records.select(*RAW_LEDGER))


def ingest_workbooks(
    workbook_files: DataFrame, store: TableStore, sheets: Collection[str]
) -> DataFrame:
    """Decode and materialize the sheets, and upsert unreadable files into `unreadable_workbooks`."""
    decoded = materialize(decode_workbooks(workbook_files, sheets))
    store.upsert(
        "unreadable_workbooks",
        unreadable_workbooks(decoded),
        ["file_id"],
        by_month("received_at"),
    )
    return decoded
