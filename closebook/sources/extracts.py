"""Parsing and validation of ledger and point-of-sale CSV extracts.

Files are parsed directly from `csv_files`, which holds one file per row, because Spark's CSV reader cannot
trace a row to its source file and record number, and quarantining a record requires both.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    greatest,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    replace,
    transform,
    when,
)

from closebook.functions.periods import is_period, parse_timestamp
from closebook.functions.text import full_match
from closebook.operators.cleaning import parse_amounts, parse_posting_dates
from closebook.scaling.frames import with_pushdown_barrier
from closebook.schemas import ACTUAL_DRIVERS, RAW_LEDGER, Schema, to_ddl

LEDGER_FEED = "ledger"
SALES_FEED = "drivers"

# RFC 4180. Possessive quantifiers prevent backtracking and stack overflows on long fields.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = rf"(?!\r?\n|\z|\A\x{{FEFF}}){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"

_INTEGER_PATTERN = "[+-]?[0-9]+"
_MONEY_PATTERN = r"[+-]?[0-9]+(?:\.[0-9]{1,2}0*)?"


def read_csv_source(
    spark: SparkSession, path: str, schema: Schema | None = None, multiline: bool = True
) -> DataFrame:
    """Read CSV files with headers, failing on malformed records. Without a schema, all columns are strings.

    Disable `multiline` if no field contains a line break, so that Spark can split a large file across tasks.
    """
    reader = spark.read if schema is None else spark.read.schema(to_ddl(schema))
    return reader.csv(
        path,
        header=True,
        enforceSchema=False,
        escape='"',
        multiLine=multiline,
        mode="FAILFAST",
    )


def _parse_field(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    value = when(field.startswith('"') & field.endswith('"'), unquoted).otherwise(field)
    return when(value != "", value)


def split_records(files: DataFrame, feed: str, schema: Schema) -> DataFrame:
    """Parse the feed's files into one row per non-header record, with `record_no`, `field_count` and string fields.

    Fields are mapped to columns by position. A byte-order mark and empty lines are skipped; empty fields become null.
    Records are rebalanced before field parsing so that one very large file does not cause a straggler task.
    """
    records = posexplode(regexp_extract_all("content", lit(_RECORD_PATTERN), 0)).alias(
        "record_no", "record"
    )
    fields = regexp_extract_all(
        concat(lit(","), "record"), lit(f",({_FIELD_PATTERN})"), 1
    )
    rows = (
        files.filter(col("feed") == feed)
        .select("file_id", "received_at", records)
        .filter("record_no > 0")
    )
    parsed = rows.hint("rebalance").withColumn(
        "fields", transform(fields, _parse_field)
    )
    return with_pushdown_barrier(parsed, ["fields"]).selectExpr(
        "file_id",
        "received_at",
        "record_no",
        "record",
        "size(fields) AS field_count",
        *(f"get(fields, {index}) AS {name}" for index, name in enumerate(schema)),
    )


def _validate_records(
    records: DataFrame, schema: Schema, reject_rules: dict[str, Column]
) -> DataFrame:
    """Cast valid records to the schema. Invalid ones keep only source metadata, raw text and the first failed rule."""
    reject_rules = {"field_count": col("field_count") != len(schema), **reject_rules}
    reason = coalesce(
        *(when(condition, name) for name, condition in reject_rules.items())
    )
    return with_pushdown_barrier(
        records.withColumn("reject_reason", reason), ["reject_reason"]
    ).selectExpr(
        "file_id",
        "received_at",
        "record_no",
        "reject_reason",
        "IF(reject_reason IS NULL, NULL, record) AS rejected_text",
        *(
            f"IF(reject_reason IS NULL, TRY_CAST({name} AS {dtype}), NULL) AS {name}"
            for name, dtype in schema.items()
        ),
    )


def ledger_records(files: DataFrame) -> DataFrame:
    """Parse ledger records, requiring a valid `line_id` and `entered_at`. Other fields are checked during cleaning."""
    reject_rules = {
        "line_id": col("line_id").isNull() | ~full_match(col("line_id"), "[0-9]{1,18}"),
        "entered_at": parse_timestamp(col("entered_at")).isNull(),
    }
    return _validate_records(
        split_records(files, LEDGER_FEED, RAW_LEDGER), RAW_LEDGER, reject_rules
    )


def sales_records(files: DataFrame) -> DataFrame:
    """Parse point-of-sale records, requiring a complete key and numeric fields that are plain numbers or null."""

    def is_invalid_number(column: str, pattern: str) -> Column:
        text = col(column)
        return text.isNotNull() & (
            ~full_match(text, pattern) | text.try_cast(ACTUAL_DRIVERS[column]).isNull()
        )

    reject_rules = {
        "store": col("store").isNull(),
        "period": col("period").isNull() | ~is_period(col("period")),
        "category": col("category").isNull(),
        "units": is_invalid_number("units", _INTEGER_PATTERN),
        "revenue": is_invalid_number("revenue", _MONEY_PATTERN),
        "avg_price": is_invalid_number("avg_price", _MONEY_PATTERN),
    }
    return _validate_records(
        split_records(files, SALES_FEED, ACTUAL_DRIVERS), ACTUAL_DRIVERS, reject_rules
    )


def filter_valid_records(records: DataFrame) -> DataFrame:
    """Return the records that passed validation."""
    return records.filter(col("reject_reason").isNull()).drop(
        "reject_reason", "rejected_text"
    )


def filter_rejected_records(records: DataFrame) -> DataFrame:
    """Return the records to quarantine, with their file id, record number, reject reason and raw text."""
    rejected = records.filter(col("reject_reason").isNotNull())
    return rejected.select("file_id", "record_no", "reject_reason", "rejected_text")


def validate_extracts(
    files: DataFrame, records: DataFrame, close_period: str
) -> DataFrame:
    """Count errors per ledger file and mark error-free files as `accepted`. `records` comes from `ledger_records`."""
    is_valid = col("reject_reason").isNull()
    error_rules = {
        "rejected_records": ~is_valid,
        "bad_dates": is_valid & col("posting_day").isNull(),
        "bad_amounts": col("amount_vnd").isNotNull() & col("amount").isNull(),
        "after_close": col("period") > close_period,
    }
    counts = (
        parse_posting_dates(parse_amounts(records))
        .groupBy("file_id")
        .agg(
            count("*").alias("records"),
            *(
                count_if(condition).alias(name)
                for name, condition in error_rules.items()
            ),
            F.max("period").alias("latest_period"),
        )
    )
    file_stats = (
        files.filter(col("feed") == LEDGER_FEED)
        .select("file_id")
        .join(counts, "file_id", "left")
    )
    return file_stats.fillna(0, ["records", *error_rules]).withColumn(
        "accepted", greatest(*error_rules) == 0
    )
