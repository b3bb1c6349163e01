"""Build the input tables from the four source files that the finance team maintains manually."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, monotonically_increasing_id

from closebook import schemas
from closebook.operators.quality import QualityCheckError
from closebook.scaling.scratch import materialize, materialize_with_metric
from closebook.sources import workbooks
from closebook.sources.extracts import read_csv_source
from closebook.sources.folders import read_workbook_files
from closebook.sources.inputs import input_path
from closebook.sources.store import TableStore

REJECTED_LINES_TABLE = "refused_lines"


def _decode_sheets(spark: SparkSession, path: str, sheets: list[str]) -> DataFrame:
    decoded = materialize(
        workbooks.decode_workbooks(read_workbook_files(spark, path), sheets)
    )
    missing = set(sheets) - {
        row.sheet for row in decoded.select("sheet").distinct().collect()
    }
    if missing:
        raise ValueError(f"{path} has no readable sheet {', '.join(sorted(missing))}")
    return decoded


def read_ledger_extract(
    spark: SparkSession, path: str, multiline: bool = True, renumber: bool = False
) -> DataFrame:
    """Read a ledger CSV file or directory as string columns. `renumber` overwrites `line_id` with ids in read order.

    Disable `multiline` if no field contains a line break, so that Spark can split a large file across tasks.
    """
    ledger = read_csv_source(spark, path, multiline=multiline)
    return (
        ledger.withColumn("line_id", monotonically_increasing_id())
        if renumber
        else ledger
    )


def _cast_line_ids(extract: DataFrame, input_dir: str) -> DataFrame:
    """Materialize the extract and cast `line_id` to a number. Fail on invalid ids to avoid an incomplete ledger."""
    has_invalid_id = col("line_id").try_cast("bigint").isNull()
    ledger, invalid_id_count = materialize_with_metric(
        extract, count_if(has_invalid_id)
    )
    if invalid_id_count:
        store = TableStore(ledger.sparkSession, input_dir)
        store.write(
            REJECTED_LINES_TABLE,
            ledger.filter(has_invalid_id).withColumn("reject_reason", lit("line_id")),
        )
        raise QualityCheckError(
            f"lines whose line_id is no whole number: {invalid_id_count}; see {store.root / REJECTED_LINES_TABLE}"
        )
    column_types = {
        name: dtype
        for name, dtype in schemas.RAW_LEDGER.items()
        if name in ledger.columns
    }
    return ledger.withColumns(
        {name: col(name).cast(dtype) for name, dtype in column_types.items()}
    )


def land_sources(
    extract: DataFrame,
    budget_xlsx: str,
    master_xlsx: str,
    sales_csv: str,
    input_dir: str,
) -> None:
    """Write the input tables for the close to a new `input_dir`. Each source is a file or a directory.

    If any lines in the ledger `extract` lack a numeric id, they are written to `refused_lines`, nothing else is
    written and `QualityCheckError` is raised. No commentary exists before the first close, so its tables start empty.
    """
    spark = extract.sparkSession
    budget = _decode_sheets(
        spark, budget_xlsx, [workbooks.BUDGET_SHEET, workbooks.PLANNED_SALES_SHEET]
    )
    master = _decode_sheets(
        spark, master_xlsx, [workbooks.CHART_SHEET, workbooks.STORE_SHEET]
    )
    month_schema = dict.fromkeys(workbooks.get_month_labels(budget), schemas.MONEY)

    def extract_sheet(
        decoded: DataFrame, sheet_name: str, schema: schemas.Schema
    ) -> DataFrame:
        return schemas.conform_to_schema(
            workbooks.extract_sheet_table(decoded, sheet_name, schema), schema
        )

    tables = {
        "gl_raw": _cast_line_ids(extract, input_dir),
        "actual_drivers": read_csv_source(
            spark, sales_csv, schemas.ACTUAL_DRIVERS, multiline=False
        ),
        "budget_wide": extract_sheet(
            budget, workbooks.BUDGET_SHEET, {**schemas.BUDGET_IDS, **month_schema}
        ),
        "budget_drivers": extract_sheet(
            budget, workbooks.PLANNED_SALES_SHEET, schemas.BUDGET_DRIVERS
        ),
        "chart_of_accounts": extract_sheet(
            master, workbooks.CHART_SHEET, schemas.CHART_OF_ACCOUNTS
        ),
        "store_master": extract_sheet(
            master, workbooks.STORE_SHEET, schemas.STORE_MASTER
        ).dropna(subset="store_code"),
        "commentaries": spark.createDataFrame([], schemas.to_ddl(schemas.COMMENTARIES)),
        "payload_files": spark.createDataFrame(
            [], schemas.to_ddl(schemas.PAYLOAD_FILES)
        ),
    }
    for table, df in tables.items():
        df.write.parquet(input_path(input_dir, table))
