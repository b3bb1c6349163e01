"""Helpers for building small synthetic test corpora."""

import re
from random import Random

from pyspark.sql.functions import lit

from tests.support.tables import create_df

TEXT_SCHEMA = {"doc_id": "bigint", "text": "string"}
# Column names the operators use internally, added to test inputs to catch name collisions.
CLASHING_COLUMNS = (
    "block",
    "content",
    "digest",
    "key",
    "row",
    "salt",
    "size",
    "identity",
    "repeat",
    "rank",
    "label",
)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(rng: Random, length: int, vocabulary: int = 10**6) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(length)]


def create_documents_df(spark, rows, schema=TEXT_SCHEMA):
    """Create a multi-partition DataFrame with extra columns whose names collide with the operators' internal ones."""
    return (
        create_df(spark, schema, rows)
        .repartition(3)
        .withColumns(dict.fromkeys(CLASHING_COLUMNS, lit("extra")))
    )
