"""Read submitted XLSX workbooks into DataFrames. Sheets are matched by name and columns by header."""

from collections.abc import Collection
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bround,
    col,
    date_add,
    explode,
    floor,
    lit,
    map_keys,
    max_by,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from closebook import schemas
from closebook.operators.cleaning import normalize_accounts, parse_period_labels
from closebook.operators.facts import drop_null_periods
from closebook.scaling.scratch import materialize
from closebook.sources import xlsx
from closebook.sources.folders import read_workbook_files

BUDGET_SHEET = "Budget_by_Month"
PLANNED_SALES_SHEET = "Budget_Drivers"
STORE_SHEET = "Store_Master"
CHART_SHEET = "Chart_of_Accounts"

# Excel stores dates as serial day counts from this epoch, up to the end of the year 9999.
_EXCEL_EPOCH = "1899-12-30"
_SERIAL_DATE_RANGE = (-693_593, 2_958_465)

_ROW_ID_COLUMNS = ("file_id", "received_at", "sheet_row")

cloudpickle.register_pickle_by_value(xlsx)


def decode_workbooks(files: DataFrame, sheets: Collection[str]) -> DataFrame:
    """Decode `sheets` into one row per non-empty sheet row, with cells as header-to-value maps.

    `texts` holds all cell values and `numbers` only the numeric ones. Row 1 has no cells and marks that the sheet
    exists. Decoding is expensive, so `materialize` the result before reusing it.
    """
    schema = from_arrow_schema(xlsx.SHEET_ROWS, prefer_timestamp_ntz=True)
    return files.select("file_id", "received_at", "content").mapInArrow(
        partial(xlsx.decode, sheets=sheets), schema
    )


def unreadable_workbooks(decoded: DataFrame) -> DataFrame:
    """Return the files that are truncated or not valid workbooks, with the error in `problem`."""
    return decoded.where(col("problem").isNotNull()).select(
        "file_id", "received_at", "problem"
    )


def _get_data_rows(decoded: DataFrame, sheet: str) -> DataFrame:
    return decoded.where((col("sheet") == sheet) & (col("sheet_row") > 1))


def _cast_numeric_cell(cell: Column, dtype: str) -> Column:
    number = cell.try_cast("decimal(38,18)")
    if dtype == "date":
        days = when(number.between(*_SERIAL_DATE_RANGE), floor(number)).cast("int")
        return date_add(lit(_EXCEL_EPOCH).cast("date"), days)
    return bround(number, 2 if dtype == schemas.MONEY else 0).try_cast(dtype)


def extract_sheet_table(
    decoded: DataFrame, sheet: str, schema: schemas.Schema
) -> DataFrame:
    """Extract `sheet` from all workbooks as typed columns. Empty cells and text in numeric columns become null."""
    columns = (
        (
            col("texts")[name]
            if dtype == "string"
            else _cast_numeric_cell(col("numbers")[name], dtype)
        ).alias(name)
        for name, dtype in schema.items()
    )
    return _get_data_rows(decoded, sheet).select(*_ROW_ID_COLUMNS, *columns)


def read_workbook_sheets(
    spark: SparkSession, path: str, sheet: str, schema: schemas.Schema
) -> DataFrame:
    """Read `sheet` from a workbook or a folder of workbooks. See `extract_sheet_table`."""
    return extract_sheet_table(
        decode_workbooks(read_workbook_files(spark, path), [sheet]), sheet, schema
    )


def unpivot_budget_sheets(decoded: DataFrame) -> DataFrame:
    """Unpivot the monthly budget sheets to one row per sheet row and month, including empty cells."""
    id_cols = (col("texts")[name].alias(name) for name in schemas.BUDGET_IDS)
    rows = normalize_accounts(
        _get_data_rows(decoded, BUDGET_SHEET).select(
            *_ROW_ID_COLUMNS, *id_cols, "numbers"
        )
    )
    cells = rows.select(
        *_ROW_ID_COLUMNS,
        "cost_center",
        "account",
        explode("numbers").alias("period_label", "cell"),
    )
    amount = _cast_numeric_cell(col("cell"), schemas.MONEY).alias("amount")
    return drop_null_periods(parse_period_labels(cells)).select(
        *_ROW_ID_COLUMNS, "period", "cost_center", "account", amount
    )


def get_month_labels(decoded: DataFrame) -> list[str]:
    """Return the month headers of the budget sheets in chronological order."""
    headers = (
        _get_data_rows(decoded, BUDGET_SHEET)
        .select(explode(map_keys("numbers")).alias("period_label"))
        .distinct()
    )
    return [
        row.period_label
        for row in drop_null_periods(parse_period_labels(headers))
        .orderBy("period")
        .collect()
    ]


def extract_store_updates(decoded: DataFrame) -> DataFrame:
    """Return the store master rows that have a non-null `store_code`."""
    return extract_sheet_table(decoded, STORE_SHEET, schemas.STORE_MASTER).dropna(
        subset="store_code"
    )


def get_latest_chart(decoded: DataFrame) -> DataFrame | None:
    """Return the chart of accounts from the latest workbook that has one, or None if there is none.

    The result is materialized so that Spark has an accurate size estimate when planning the join with the ledger.
    """
    latest_file_id = max_by("file_id", struct("received_at", "file_id"))
    (file_id,) = decoded.where(col("sheet") == CHART_SHEET).agg(latest_file_id).first()
    if file_id is None:
        return None
    chart = extract_sheet_table(
        decoded.where(col("file_id") == file_id), CHART_SHEET, schemas.CHART_OF_ACCOUNTS
    )
    return materialize(chart.drop(*_ROW_ID_COLUMNS))
