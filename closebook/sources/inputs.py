"""Readers for the input tables, each stored as a Parquet file or folder named `<table>.parquet`.

A table of raw files may instead be a plain folder `<table>` that contains the files themselves.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor

from closebook import schemas
from closebook.filesystem import SharedPath
from closebook.glossary import VIETNAMESE, Glossary, PhraseMeaning
from closebook.scaling.frames import run_concurrently, repartition_small_scan, union_all
from closebook.sources import folders

# The ledger and budget sheet allow extra columns, which distinguish ledger rows or hold budget months.
REQUIRED_COLUMNS = {
    "gl_raw": ("line_id", "posting_date", "cost_center", "account_name", "amount_vnd"),
    "budget_wide": schemas.BUDGET_IDS,
    "chart_of_accounts": schemas.CHART_OF_ACCOUNTS,
    "store_master": schemas.STORE_MASTER,
    "actual_drivers": schemas.ACTUAL_DRIVERS,
    "budget_drivers": schemas.BUDGET_DRIVERS,
    "csv_files": schemas.CSV_FILES,
    "workbook_files": schemas.WORKBOOK_FILES,
    "payload_files": schemas.PAYLOAD_FILES,
    "commentaries": schemas.COMMENTARIES,
    "review_notes": schemas.COMMENTARIES,
    "claim_terms": schemas.CLAIM_TERMS,
}

# The glossary is compiled into a single regular expression, so it must stay small.
MAX_GLOSSARY_TERMS = 5000

_FOLDER_READERS = {
    "csv_files": folders.read_csv_files,
    "workbook_files": folders.read_workbook_files,
    "payload_files": folders.read_payload_files,
    "commentaries": folders.read_commentaries,
    "review_notes": folders.read_commentaries,
}

# Each row of these tables explodes into many rows, so even a small file is expensive to process.
_EXPANDING_TABLES = ("budget_wide", *_FOLDER_READERS)


def input_path(folder: str, table: str) -> str:
    """Return the Parquet path of an input table."""
    return f"{folder}/{table}.parquet"


def _find_raw_folder(spark: SparkSession, folder: str, table: str) -> str | None:
    use_raw_folder = (
        table in _FOLDER_READERS
        and not SharedPath(spark, input_path(folder, table)).exists()
    )
    return f"{folder}/{table}" if use_raw_folder else None


def read_input(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read an input table, raising `ValueError` if a required column is missing."""
    if raw_folder := _find_raw_folder(spark, folder, table):
        return _FOLDER_READERS[table](spark, raw_folder)
    df = spark.read.parquet(input_path(folder, table))
    missing_cols = [name for name in REQUIRED_COLUMNS[table] if name not in df.columns]
    if missing_cols:
        raise ValueError(
            f"{table} in {folder} lacks the columns {', '.join(missing_cols)}"
        )
    return repartition_small_scan(df) if table in _EXPANDING_TABLES else df


def read_inputs(spark: SparkSession, folder: str, *tables: str) -> list[DataFrame]:
    """Read several input tables, listing their files and checking their columns concurrently."""
    return run_concurrently(
        spark, *(partial(read_input, spark, folder, table) for table in tables)
    )


def read_glossary(spark: SparkSession, folder: str) -> Glossary:
    """Return the built-in glossary with overrides from the folder's `claim_terms` table, if it exists."""
    if not SharedPath(spark, input_path(folder, "claim_terms")).exists():
        return VIETNAMESE
    terms = schemas.conform_to_schema(
        read_input(spark, folder, "claim_terms"), schemas.CLAIM_TERMS
    )
    rows = (
        terms.dropna(subset="phrase")
        .orderBy(*terms.columns)
        .limit(MAX_GLOSSARY_TERMS + 1)
        .collect()
    )
    if len(rows) > MAX_GLOSSARY_TERMS:
        raise ValueError(
            f"claim_terms in {folder} has more than {MAX_GLOSSARY_TERMS} rows"
        )
    return VIETNAMESE.with_terms(
        {phrase: PhraseMeaning(*meaning) for phrase, *meaning in rows}
    )


def input_versions(spark: SparkSession, folder: str, *tables: str) -> dict[str, int]:
    """Return a fingerprint for each table that changes when one of its files is added, removed or modified."""

    def get_file_versions(table: str) -> DataFrame:
        path = _find_raw_folder(spark, folder, table) or input_path(folder, table)
        files = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
        return files.selectExpr(
            f"'{table}' AS input", "xxhash64(path, length, modificationTime) AS version"
        )

    versions = (
        union_all(*map(get_file_versions, tables))
        .groupBy("input")
        .agg(bit_xor("version"))
    )
    return dict.fromkeys(tables, 0) | dict(versions.collect())
