"""Write pages to WARC archives and assemble archive records into one nested row per capture.

A capture consists of a response (or a revisit of an earlier one), the request that triggered it and the crawler's
metadata. Its records reference each other through WARC-Concurrent-To and may appear in any order and in different
archives. Executors stream archives from any file system that PyArrow supports.
"""

import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    get,
    isnull,
    lag,
    length,
    md5,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from closebook.filesystem import SharedPath
from closebook.llm.arrays import slice_batches
from closebook.llm.frames import materialize_with_cleanup, text_or_empty
from closebook.llm.warc_format import (
    Fields,
    GzipMemberReader,
    format_record,
    parse_fields,
    parse_records,
    sha1_base32,
    split_http,
)
from closebook.scaling.graphs import connected_components
from closebook.scaling.joins import lookup_join
from closebook.scaling.scratch import materialize, materialize_with_metric

RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "target_uri": pa.string(),
        "date": pa.string(),
        "concurrent_to": pa.list_(pa.string()),
        "refers_to": pa.string(),
        "http_head": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)

# Standard WARC profile for a revisit whose payload is identical to that of the referenced record.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_URI_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
_HOST_AND_PATH_PATTERN = re.compile(r"(?:[^:/?#]+://([^/?#]*)([^#]*))?")
_BATCH_BYTES = 8 << 20


def _record_id(page_key: bytes, repeat: int, role: str) -> str:
    digest = hashlib.sha1(page_key + f"{repeat} {role}".encode()).digest()
    return f"<{uuid.UUID(bytes=digest[:16], version=5).urn}>"


def _target_uri(url: str) -> str:
    return quote(url, _URI_SAFE_CHARS) or "about:blank"


def _build_capture_records(page: dict, date: str) -> list[bytes]:
    """Build the request, response (or revisit) and metadata records for one page."""
    uri = _target_uri(page["url"])
    payload = page["payload"]
    original = page["original"]
    make_id = partial(_record_id, page["page_key"], page["repeat"])
    response_id = make_id("response")

    def build_record(
        warc_type: str,
        record_id: str,
        content_type: str,
        extra: dict[str, str],
        block: bytes,
    ) -> bytes:
        headers = {
            "WARC-Type": warc_type,
            "WARC-Record-ID": record_id,
            "WARC-Date": date,
            "WARC-Target-URI": uri,
        }
        return format_record(headers | extra | {"Content-Type": content_type}, block)

    host, path = _HOST_AND_PATH_PATTERN.match(uri).groups("")
    request = f"GET /{path.removeprefix('/')} HTTP/1.1\r\nHost: {host}\r\n\r\n".encode()
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    metadata = (
        b"" if page["page_id"] is None else f"page-id: {page['page_id']}\r\n".encode()
    )
    warc_type, response_headers = "response", {
        "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}"
    }
    if original:
        warc_type, payload = "revisit", b""
        response_headers["WARC-Profile"] = _IDENTICAL_PAYLOAD_PROFILE
        response_headers["WARC-Refers-To"] = _record_id(
            original["page_key"], 1, "response"
        )
        response_headers["WARC-Refers-To-Target-URI"] = _target_uri(original["url"])
        response_headers["WARC-Refers-To-Date"] = date
    link_headers = {"WARC-Concurrent-To": response_id}
    return [
        build_record(
            "request",
            make_id("request"),
            "application/http; msgtype=request",
            link_headers,
            request,
        ),
        build_record(
            warc_type,
            response_id,
            "application/http; msgtype=response",
            response_headers,
            head.encode() + payload,
        ),
        build_record(
            "metadata",
            make_id("metadata"),
            "application/warc-fields",
            link_headers,
            metadata,
        ),
    ]


def _write_archive(
    folder_uri: str, date: str, level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write a task's pages to a hidden temporary file, then rename it so a retried task leaves one complete file."""
    pages = (
        page
        for batch in slice_batches(batches, "payload", _BATCH_BYTES)
        for page in batch.to_pylist()
    )
    if (first_page := next(pages, None)) is None:
        return
    fs, folder = FileSystem.from_uri(folder_uri)
    name = f"pages-{TaskContext.get().partitionId():06}.warc.gz"
    temp_path = f"{folder}/.{uuid.uuid4().hex}.open"
    capture_count = 0
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as archive:
        for page in chain([first_page], pages):
            archive.write(
                b"".join(
                    gzip.compress(record, level, mtime=0)
                    for record in _build_capture_records(page, date)
                )
            )
            capture_count += 1
    fs.move(temp_path, f"{folder}/{name}")
    yield pa.record_batch({"archive": [name], "captures": [capture_count]})


def _with_original(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add `original`, the page whose response a row revisits, and `repeat`, the row number among identical rows."""
    keyed = pages.withColumn("digest", unhex(sha2("payload", 256)))
    keyed = keyed.withColumn(
        "page_key", unhex(md5(to_json(struct("page_id", "url", "digest"))))
    )
    candidates = materialize(
        keyed.where(length("payload") >= min_revisit_bytes).drop("payload")
    )
    payloads = candidates.groupBy("digest").agg(
        F.max(struct("page_id", "page_key", "url")).alias("original"),
        count("*").alias("copies"),
    )
    duplicates = (
        lookup_join(candidates, payloads.where("copies > 1"), ["digest"], "inner")
        .select("page_key", "original")
        .distinct()
    )
    row_number = F.row_number().over(Window.partitionBy("page_key").orderBy("page_key"))
    numbered = (
        keyed.drop("digest")
        .join(duplicates, "page_key", "left")
        .withColumn("repeat", row_number)
    )
    is_revisit = (col("original.page_key") != col("page_key")) | (col("repeat") > 1)
    return numbered.withColumn("original", when(is_revisit, col("original")))


def write_archives(
    pages: DataFrame,
    folder: str,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    compression_level: int = 1,
) -> DataFrame:
    """Write one capture per row to a new or empty `folder` and return each `archive` with its `captures` count.

    Payloads of at least `min_revisit_bytes` are deduplicated: the row with the largest ID gets the response and the
    others become revisits. Null IDs sort first, and a duplicate row revisits its first copy. Null HTML is treated as
    empty, and payloads are never truncated. A missing URL becomes `about:blank`, and characters that are invalid in
    a URI are percent-encoded. The ID is stored in the `page-id` metadata field. Other columns are ignored, and empty
    input produces no archives.
    """
    spark = pages.sparkSession
    target = SharedPath(spark, folder)
    if target.names():
        raise FileExistsError(f"{folder} is not empty")
    target.make_folder()
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    df = pages.select(
        col(id_column).cast("bigint").alias("page_id"),
        text_or_empty(url_column).alias("url"),
        text_or_empty(html_column).cast("binary").alias("payload"),
    )
    write = partial(_write_archive, quote(str(target), "/:@"), date, compression_level)
    return materialize_with_cleanup(
        spark,
        lambda: _with_original(df, min_revisit_bytes).mapInArrow(
            write, "archive string, captures bigint"
        ),
    )


def _record_to_row(headers: Fields, block: bytes, with_payload: bool) -> dict:
    first_values = {name: values[0] for name, values in headers.items()}
    row = {
        "record_id": first_values.get("warc-record-id"),
        "record_type": first_values.get("warc-type"),
        "target_uri": first_values.get("warc-target-uri"),
        "date": first_values.get("warc-date"),
        "concurrent_to": headers.get("warc-concurrent-to", []),
        "refers_to": first_values.get("warc-refers-to"),
    }
    content_type = first_values.get("content-type", "")
    payload = block
    if content_type.startswith("application/warc-fields"):
        return row | {
            "fields": {
                name: ", ".join(values) for name, values in parse_fields(block).items()
            }
        }
    if content_type.startswith("application/http"):
        head, payload = split_http(block)
        row["http_head"] = head.decode(errors="replace")
    if payload or row["record_type"] in ("response", "resource"):
        row |= {"payload_bytes": len(payload), "payload_digest": sha1_base32(payload)}
        row["payload"] = payload if with_payload else None
    return row


def _read_archive(uri: str, with_payload: bool) -> Iterator[pa.RecordBatch]:
    fs, path = FileSystem.from_uri(uri)
    rows, buffered_bytes = [], 0
    with fs.open_input_stream(path, compression=None) as raw_stream:
        stream = io.BufferedReader(raw_stream, 1 << 20)
        if path.lower().endswith(".gz"):
            stream = io.BufferedReader(GzipMemberReader(stream), 1 << 16)
        try:
            for headers, block in parse_records(stream):
                rows.append(
                    _record_to_row(headers, block, with_payload) | {"archive": uri}
                )
                buffered_bytes += len(block) + 1024
                if buffered_bytes > _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
        except (ValueError, zlib.error) as exc:
            rows.append({"archive": uri, "error": str(exc)})
    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)


def read_records(
    spark: SparkSession, folder: str, with_payload: bool = True
) -> DataFrame:
    """Read all gzipped or uncompressed files under `folder`, returning one `RECORD_SCHEMA` row per record.

    Payload size and digest are computed from the bytes read, even when `with_payload` is false. For a corrupt or
    non-WARC file, the records parsed so far are followed by one row with only `archive` and `error` set.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch["file_path"].to_pylist():
                yield from _read_archive(uri, with_payload)

    files = spark.read.load(folder, "binaryFile", recursiveFileLookup=True).select(
        "_metadata.file_path"
    )
    return files.mapInArrow(read_partition, from_arrow_schema(RECORD_SCHEMA))


def _is_response() -> Column:
    return col("record_type").isin("response", "revisit", "resource")


def _resolve_chain_capture_ids(
    unmatched: DataFrame, matched: DataFrame, edges: DataFrame
) -> DataFrame:
    """Resolve a `capture_id` for each `record_id` in `unmatched`, the records not directly linked to a response.

    Edges between these records form connected components of any size. Each component takes the smallest capture ID
    of its adjacent `matched` records. If there are none, it becomes its own capture under its smallest record ID.
    """
    nodes = unmatched.select("record_id").distinct()
    matched_ids = matched.select(
        col("record_id").alias("other"), "capture_id"
    ).distinct()
    out_edges = materialize(
        lookup_join(edges.join(nodes, "record_id", "left_semi"), matched_ids, ["other"])
    )
    components = connected_components(
        out_edges.where("capture_id IS NULL").selectExpr("record_id AS a", "other AS b")
    )
    adjacent = out_edges.groupBy("record_id").agg(F.min("capture_id").alias("touched"))
    members = nodes.join(adjacent, "record_id", "left").join(
        components, col("record_id") == col("node"), "left"
    )
    members = members.withColumn("chain", coalesce("component", "record_id"))
    captures = members.groupBy("chain").agg(
        coalesce(F.min("touched"), F.min("record_id")).alias("capture_id")
    )
    return lookup_join(members, captures, ["chain"], "inner").select(
        "record_id", "capture_id"
    )


def _link_requests_and_metadata(records: DataFrame) -> DataFrame:
    """Return the request and metadata records with their `capture_id`, treating links as undirected edges."""
    directed_edges = records.select(
        "record_id", explode("concurrent_to").alias("other")
    )
    edges = directed_edges.union(directed_edges.select("other", "record_id"))
    responses = records.where(_is_response()).select(col("record_id").alias("other"))
    matches = (
        edges.join(responses, "other", "left_semi")
        .groupBy("record_id")
        .agg(F.min("other").alias("capture_id"))
    )
    joined, unmatched_count = materialize_with_metric(
        records.where(col("record_type").isin("request", "metadata")).join(
            matches, "record_id", "left"
        ),
        count_if(isnull("capture_id")),
    )
    if not unmatched_count:
        return joined
    matched = joined.where("capture_id IS NOT NULL")
    unmatched = joined.where("capture_id IS NULL")
    return matched.unionByName(
        unmatched.drop("capture_id").join(
            _resolve_chain_capture_ids(unmatched, matched, edges), "record_id"
        )
    )


def assemble_captures(records: DataFrame) -> DataFrame:
    """Return one row per capture: `capture_id`, `response` (or revisit) and the `requests` and `metadata` arrays.

    The nested values are full rows of `records`, and the arrays are sorted by record ID. `records` is scanned several
    times, so materialize it first. Each record is assigned to the directly linked response with the smallest ID,
    falling back to a transitively linked one. Linked records whose response is missing form one capture with a null
    `response`. Records are deduplicated by ID, and those with no ID or of another type, such as warcinfo, are dropped.
    """
    df = records.where(col("record_id").isNotNull()).select(
        "record_id", "record_type", "concurrent_to", struct("*").alias("record")
    )
    members = _link_requests_and_metadata(df).unionByName(
        df.where(_is_response()).withColumn("capture_id", col("record_id"))
    )
    previous_id = lag("record_id").over(
        Window.partitionBy("capture_id").orderBy("record_id")
    )
    deduplicated = members.withColumn(
        "is_repeat", previous_id.eqNullSafe(col("record_id"))
    ).where("NOT is_repeat")

    def collect_records(condition: Column) -> Column:
        collected = collect_list(when(condition, col("record")))
        return array_sort(
            collected,
            lambda a, b: when(a["record_id"] < b["record_id"], -1).otherwise(1),
        )

    return deduplicated.groupBy("capture_id").agg(
        get(collect_records(_is_response()), 0).alias("response"),
        collect_records(col("record_type") == "request").alias("requests"),
        collect_records(col("record_type") == "metadata").alias("metadata"),
    )


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Add `original`, the capture that holds a revisit's payload, or null if there is no such row in `captures`."""
    originals = captures.select(
        col("capture_id").alias("refers_to"), struct("*").alias("original")
    )
    keyed = captures.withColumn("refers_to", col("response.refers_to"))
    revisits = lookup_join(
        keyed.where("refers_to IS NOT NULL"), originals, ["refers_to"]
    )
    return revisits.unionByName(
        keyed.where("refers_to IS NULL"), allowMissingColumns=True
    ).drop("refers_to")
