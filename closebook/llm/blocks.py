"""Corpus-wide lookups for every hash of every text, shuffling only a few bytes per hash.

Texts are partitioned into blocks of bounded size, and the hash space into the same number of buckets. Each block
sends each bucket one packed request with its distinct hashes, and the bucket responds only for the relevant ones.
A hot hash therefore costs one entry per block, and task size does not grow with the size of a duplicate group.
"""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, octet_length, pmod, xxhash64

from closebook.llm.arrays import run_offsets

# A task needs about 25 times this much memory. Larger blocks produce fewer, larger messages.
BLOCK_BYTES = 6 << 20

Records = dict[str, np.ndarray]
Fields = dict[str, str]

# Only the low 32 bits of a key are serialized; the high 32 bits are the message's bucket id.
_KEY: Fields = {"key": "<u4"}


class BlockExchange(NamedTuple):
    """One request/response exchange between blocks and buckets.

    `asked` and `answered` give the NumPy dtypes of the request and response fields sent with each `key`. `answer`
    receives all records in one bucket and returns a mask of those to respond to, along with the response fields.
    """

    asked: Fields
    answered: Fields
    answer: Callable[[Records], tuple[np.ndarray, Records]]


class ExchangeResponses(NamedTuple):
    """Packed response messages to be shuffled back to the requesting blocks."""

    messages: DataFrame
    fields: Fields


class Block(NamedTuple):
    """A task's input: `rows` in ascending id and text order (null ids last), and the `replies` to its last request."""

    rows: pa.RecordBatch
    replies: Records
    buckets: int

    def keys(self, hashes: np.ndarray) -> np.ndarray:
        """Reduce each hash to its bucket id and low 32 bits. Equal hashes give equal keys; others rarely collide."""
        return ((hashes >> 32) * self.buckets >> 32 << 32) | (hashes & 0xFFFFFFFF)


def _message_schema(fields: Fields) -> str:
    return ", ".join(
        ["block int, bucket int, key binary", *(f"`{name}` binary" for name in fields)]
    )


def _pack_records(block_ids: np.ndarray, records: Records, fields: Fields) -> pa.Table:
    """Pack each run of records with the same block and bucket into one row."""
    bucket_ids = (records["key"] >> 32).astype(np.int32)
    offsets = run_offsets(block_ids.astype(np.int64) << 32 | bucket_ids)
    columns = {"block": block_ids[offsets[:-1]], "bucket": bucket_ids[offsets[:-1]]}
    for name, dtype in (_KEY | fields).items():
        values = records[name].astype(dtype)
        buffers = [
            None,
            pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
            pa.py_buffer(values.view(np.uint8)),
        ]
        columns[name] = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
    return pa.table(columns)


def _unpack_records(messages: pa.Table, fields: Fields) -> tuple[np.ndarray, Records]:
    records = {
        name: np.frombuffer(b"".join(messages[name].to_numpy()), dtype)
        for name, dtype in (_KEY | fields).items()
    }
    lengths = pc.binary_length(messages["key"]).to_numpy() // 4
    records["key"] = (
        np.repeat(messages["bucket"].to_numpy().astype(np.uint64) << 32, lengths)
        | records["key"]
    )
    return np.repeat(messages["block"].to_numpy(), lengths), records


def _sort_rows(rows: pa.Table) -> pa.RecordBatch:
    return (
        rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        .combine_chunks()
        .to_batches()[0]
    )


class TextBlocks:
    """A DataFrame of `doc_id` and `text`, hash-partitioned by id into blocks of about `block_bytes`."""

    def __init__(self, texts: DataFrame, block_bytes: int = BLOCK_BYTES):
        total_bytes = texts.agg(F.sum(octet_length("text") + 16)).first()[0] or 0
        self._count = max(
            math.ceil(total_bytes / block_bytes),
            texts.sparkSession.sparkContext.defaultParallelism,
        )
        partition_hash = xxhash64(coalesce("doc_id", xxhash64("text")))
        self._texts = texts.withColumn(
            "block", pmod(partition_hash, lit(self._count)).cast("int")
        )

    def apply(
        self,
        func: Callable[[Block], pa.Table],
        schema: str,
        responses: ExchangeResponses | None = None,
    ) -> DataFrame:
        """Apply `func` to each block and return the resulting rows."""
        num_buckets = self._count
        blocks = self._texts.groupBy("block")
        if responses is None:
            return blocks.applyInArrow(
                lambda rows: func(Block(_sort_rows(rows), {}, num_buckets)), schema
            )
        fields = responses.fields
        return blocks.cogroup(responses.messages.groupBy("block")).applyInArrow(
            lambda rows, messages: func(
                Block(
                    _sort_rows(rows), _unpack_records(messages, fields)[1], num_buckets
                )
            ),
            schema,
        )

    def ask(
        self,
        build_requests: Callable[[Block], Records],
        exchange: BlockExchange,
        responses: ExchangeResponses | None = None,
    ) -> ExchangeResponses:
        """Run `build_requests` on each block, shuffle the records to their buckets by key, and return the responses."""

        def pack_requests(block: Block) -> pa.Table:
            records = build_requests(block)
            bucket_order = np.argsort(
                (records["key"] >> 32).astype(np.min_scalar_type(block.buckets)),
                kind="stable",
            )
            block_ids = np.full(
                len(bucket_order), block.rows["block"][0].as_py(), np.int32
            )
            return _pack_records(
                block_ids,
                {name: values[bucket_order] for name, values in records.items()},
                exchange.asked,
            )

        def handle_requests(messages: pa.Table) -> pa.Table:
            block_ids, records = _unpack_records(messages, exchange.asked)
            mask, response_records = exchange.answer(records)
            return _pack_records(
                block_ids[mask],
                {"key": records["key"][mask], **response_records},
                exchange.answered,
            )

        requests = self.apply(pack_requests, _message_schema(exchange.asked), responses)
        return ExchangeResponses(
            requests.groupBy("bucket").applyInArrow(
                handle_requests, _message_schema(exchange.answered)
            ),
            exchange.answered,
        )
