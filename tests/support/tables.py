"""Helpers for building tables from lists of tuples and comparing query results."""

import math
from contextlib import contextmanager
from decimal import Decimal
from pathlib import Path
from urllib.parse import unquote, urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from closebook import schemas
from closebook.functions.periods import MONTH_NAMES
from closebook.plans import sql

INPUT_SCHEMAS = {
    "gl_raw": schemas.RAW_LEDGER,
    "chart_of_accounts": schemas.CHART_OF_ACCOUNTS,
    "budget_wide": {
        **schemas.BUDGET_IDS,
        **{f"{month.lower()}_26": schemas.MONEY for month in MONTH_NAMES},
    },
    "store_master": schemas.STORE_MASTER,
    "actual_drivers": schemas.ACTUAL_DRIVERS,
    "budget_drivers": schemas.BUDGET_DRIVERS,
    "csv_files": schemas.CSV_FILES,
    "workbook_files": schemas.WORKBOOK_FILES,
    "payload_files": schemas.PAYLOAD_FILES,
    "commentaries": schemas.COMMENTARIES,
}
ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "date": pa.date32(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    schemas.MONEY: pa.decimal128(20, 2),
    schemas.MONEY_TOTAL: pa.decimal128(38, 2),
}


def create_arrow_table(schema, rows) -> pa.Table:
    def coerce_value(value, data_type):
        return (
            Decimal(str(value))
            if value is not None and data_type.startswith("decimal")
            else value
        )

    columns = {
        name: pa.array(
            [coerce_value(row[index], data_type) for row in rows],
            ARROW_TYPES[data_type],
        )
        for index, (name, data_type) in enumerate(schema.items())
    }
    return pa.table(columns)


def create_df(spark, schema, rows):
    return spark.createDataFrame(
        create_arrow_table(schema, rows), schemas.to_ddl(schema)
    )


def write_table(path: Path, table: str, rows) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(INPUT_SCHEMAS[table], rows), path)


def write_inputs(data_dir: Path, tables) -> str:
    for table in INPUT_SCHEMAS:
        write_table(data_dir / f"{table}.parquet", table, tables.get(table, []))
    return str(data_dir)


@contextmanager
def unreadable(df):
    """Temporarily corrupt the DataFrame's input files so that any read fails. Yields their URIs."""
    original_contents = {
        path: path.read_bytes()
        for path in (Path(unquote(urlparse(uri).path)) for uri in df.inputFiles())
    }
    assert original_contents
    for path, content in original_contents.items():
        path.write_bytes(bytes(len(content)))
    yield set(df.inputFiles())
    for path, content in original_contents.items():
        path.write_bytes(content)


def run_sql(name: str, data_dir: str, **overrides: pa.Table) -> pa.Table:
    """Run the named SQL statement in DuckDB on the tables in `data_dir`, with optional table overrides."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for table in INPUT_SCHEMAS:
            if table in overrides:
                connection.register(table, overrides[table])
            else:
                connection.execute(
                    f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
                )
        return connection.sql(sql.load_statement(name)).to_arrow_table()


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(_normalize_value(item) for item in value.values())
    return (
        [_normalize_value(item) for item in value] if isinstance(value, list) else value
    )


def _sort_key(value):
    if isinstance(value, (tuple, list)):
        return 1, [_sort_key(item) for item in value]
    return (0, 0) if value is None else (1, value)


def collect_sorted_rows(result, *columns) -> list[tuple]:
    """Collect the rows of a DataFrame or Arrow table as sorted tuples, nulls first."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return sort_rows(
        _normalize_value(row)
        for row in (table.select(columns) if columns else table).to_pylist()
    )


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=_sort_key)


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(left, (tuple, list)) and isinstance(right, (tuple, list)):
        return len(left) == len(right) and all(map(_values_match, left, right))
    return left == right


def _type_category(data_type: pa.DataType):
    """Return the type category, ignoring integer width and decimal precision, where Spark and DuckDB legitimately differ."""
    if pa.types.is_nested(data_type):
        return [
            _type_category(data_type.field(index).type)
            for index in range(data_type.num_fields)
        ]
    is_integral = pa.types.is_integer(data_type) or (
        pa.types.is_decimal(data_type) and not data_type.scale
    )
    return (
        "whole"
        if is_integral
        else "decimal" if pa.types.is_decimal(data_type) else str(data_type)
    )


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, type categories and rows match. Decimals are compared exactly, doubles within a tolerance."""
    assert actual.column_names == expected.column_names
    for actual_field, expected_field in zip(actual.schema, expected.schema):
        assert _type_category(actual_field.type) == _type_category(
            expected_field.type
        ), f"{actual_field} is not {expected_field}"
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected)
    ):
        assert actual_row == expected_row or _values_match(
            actual_row, expected_row
        ), f"{actual_row} is not {expected_row}"
    assert actual.num_rows == expected.num_rows
