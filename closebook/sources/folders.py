"""Readers that load folders of raw files using the schemas of the corresponding input tables.

Folders are scanned recursively. Each file with the expected extension (case-insensitive) produces a row, even if
it is empty, with its relative path as `file_name`. Skipped files are logged with a reason, including paths that
Spark treats as hidden because their names start with a dot or an underscore.
"""

import logging
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    desc,
    lit,
    lower,
    make_valid_utf8,
    regexp_replace,
    replace,
    row_number,
    substr,
    substring_index,
    when,
    xxhash64,
)

from closebook import schemas
from closebook.filesystem import SharedPath
from closebook.sources.extracts import LEDGER_FEED, SALES_FEED

log = logging.getLogger(__name__)


def _with_empty_files(files: DataFrame, listed_uris: list[str]) -> DataFrame:
    """Add rows for zero-byte files, which Spark lists but returns no rows for."""
    spark = files.sparkSession
    if files.count() == len(listed_uris):
        return files

    def normalize_uri(uri_col: str) -> Column:
        return replace(col(uri_col), lit(":///"), lit(":/")).alias("uri")

    all_files = spark.createDataFrame(zip(listed_uris), "uri string").select(
        normalize_uri("uri")
    )
    unread_files = all_files.join(
        files.select(normalize_uri("_metadata.file_path")), "uri", "left_anti"
    )
    empty_files = [
        SharedPath(spark, unquote(row.uri)) for row in unread_files.collect()
    ]
    rows = spark.createDataFrame(
        [(str(file), file.modified_millis()) for file in empty_files],
        "path string, millis bigint",
    )
    return files.unionByName(
        rows.selectExpr(
            "path",
            "timestamp_millis(millis) AS modificationTime",
            "0L AS length",
            "X'' AS content",
        )
    )


def _warn_skipped_files(files: DataFrame, reason: str) -> None:
    for row in files.select("file_name").hint("rebalance").toLocalIterator():
        log.warning("%s is not loaded: %s", row.file_name, reason)


def _read_visible_files(spark: SparkSession, folder: str) -> DataFrame:
    files = spark.read.load(folder, "binaryFile", recursiveFileLookup=True)
    root = SharedPath(spark, folder)
    listed_uris = files.inputFiles()
    if root.count_files() > len(listed_uris):
        for path in root.hidden_paths():
            log.warning("%s is not loaded: its name marks it as hidden", path)
    return _with_empty_files(files, listed_uris)


def _read_files(spark: SparkSession, folder: str, extension: str) -> DataFrame:
    """Read one row per file. An overwritten file gets a new `file_id` and is treated as a new delivery."""
    path = col("path")
    root = f"{SharedPath(spark, folder)}/"
    relative_path = when(path.startswith(root), substr(path, lit(len(root) + 1)))
    files = _read_visible_files(spark, folder).select(
        xxhash64("path", "modificationTime").alias("file_id"),
        relative_path.otherwise(substring_index(path, "/", -1)).alias("file_name"),
        col("modificationTime").cast("timestamp_ntz").alias("received_at"),
        "content",
    )
    matches_extension = lower("file_name").endswith(f".{extension}")
    _warn_skipped_files(files.filter(~matches_extension), f"it is no .{extension} file")
    return files.filter(matches_extension)


def _decode_content() -> Column:
    return regexp_replace(
        make_valid_utf8(col("content").cast("string")), r"\A\x{FEFF}", ""
    )


def _file_stem() -> Column:
    return regexp_replace("file_name", r"\.[^.]*\z", "")


def read_csv_files(
    spark: SparkSession, folder: str, feed: str | None = None
) -> DataFrame:
    """Read the folder's `.csv` files as `csv_files` rows. `feed` defaults to each file's top-level subfolder."""
    files = _read_files(spark, folder, "csv").withColumns(
        {
            "feed": lit(feed) if feed else substring_index("file_name", "/", 1),
            "content": _decode_content(),
        }
    )
    if not feed:
        unknown_feed_files = files.filter(~col("feed").isin(LEDGER_FEED, SALES_FEED))
        _warn_skipped_files(
            unknown_feed_files,
            f"it lies neither in {LEDGER_FEED}/ nor in {SALES_FEED}/",
        )
    return schemas.conform_to_schema(files, schemas.CSV_FILES)


def read_workbook_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the folder's `.xlsx` files as `workbook_files` rows."""
    return schemas.conform_to_schema(
        _read_files(spark, folder, "xlsx"), schemas.WORKBOOK_FILES
    )


def read_payload_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the folder's `.json` files as `payload_files` rows. `unit_code` is the relative path without its extension.

    If file names differ only in the case of the extension, commentaries are linked to the latest file.
    """
    files = _read_files(spark, folder, "json").withColumns(
        {"unit_code": _file_stem(), "content": _decode_content()}
    )
    is_latest = (
        row_number().over(
            Window.partitionBy("unit_code").orderBy(desc("received_at"), "file_name")
        )
        == 1
    )
    payload_id = when(is_latest, xxhash64("unit_code")).otherwise(col("file_id"))
    return schemas.conform_to_schema(
        files.withColumn("payload_id", payload_id), schemas.PAYLOAD_FILES
    )


def read_commentaries(spark: SparkSession, folder: str) -> DataFrame:
    """Read each UTF-8 `.txt` file in the folder as one `commentaries` row, including its `file_name`.

    A commentary is linked to the payload with the same subfolder and file stem: `north/u1.2026-09.txt`
    matches only `north/u1.2026-09.json`.
    """
    return _read_files(spark, folder, "txt").select(
        col("file_id").alias("doc_id"),
        xxhash64(_file_stem()).alias("payload_id"),
        col("received_at").alias("written_at"),
        _decode_content().alias("text"),
        "file_name",
    )
