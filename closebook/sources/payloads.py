"""Read and write JSON payloads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    from_json,
    inline_outer,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType

from closebook.functions.json_text import (
    STRICT_JSON_OPTIONS,
    is_json_object,
    typed_value,
)
from closebook.schemas import PAYLOAD, to_ddl
from closebook.sources.folders import read_payload_files
from closebook.sources.store import TableStore

PAYLOADS = "payloads"


def parse_payloads(files: DataFrame) -> DataFrame:
    """Replace the JSON `content` column with a `readable` flag and one typed column per payload section.

    Each field and array element is cast independently, so a type mismatch nulls only that value.
    All sections are null if the file is not a single valid JSON object.
    """
    flagged = files.withColumn("readable", is_json_object(col("content")))
    variant_schema = to_ddl(dict.fromkeys(PAYLOAD, "variant"))
    document = from_json(
        when(col("readable"), col("content")), variant_schema, STRICT_JSON_OPTIONS
    )
    metadata_cols = flagged.drop("content").columns
    sections = (
        typed_value(col(name), DataType.fromDDL(dtype)).alias(name)
        for name, dtype in PAYLOAD.items()
    )
    return flagged.select(*metadata_cols, inline_outer(array(document))).select(
        *metadata_cols, *sections
    )


def read_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of JSON files into a typed DataFrame. Each file holds one payload, single-line or multiline."""
    return parse_payloads(read_payload_files(spark, folder))


def as_payload_files(payloads: DataFrame) -> DataFrame:
    """Serialize a close's payloads as if read from `<period>.json` files, to verify commentary named by period."""
    return payloads.select(
        xxhash64("period").alias("payload_id"),
        to_json(struct(*PAYLOAD)).alias("content"),
    )


def write_payloads(
    payloads: DataFrame, store: TableStore, table: str = PAYLOADS
) -> DataFrame:
    """Write the payloads as JSON Lines, including null fields, and return the stored table."""
    return store.write(table, payloads, file_format="json", ignoreNullFields=False)
