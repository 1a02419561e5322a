"""Web archive (ISO 28500) I/O: write pages as ``.warc.gz`` files and read plain or compressed archives in splits.

Each split reads the records that start within its byte range, locating the first by its signature, so large files
can be read in parallel. The same scan skips corrupt or truncated data, so only the affected records are lost.
"""

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import batched, groupby
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.execution import materialize, materialize_with_metrics
from skyledger.llm.arrays import split_batches_by_bytes
from skyledger.llm.workers import repartition_round_robin
from skyledger.sources.listing import has_content, list_files, qualify_path
from skyledger.sources.storage import Storage

SPLIT_BYTES = 64 << 20

_GZIP_SIGNATURE = b"\x1f\x8b\x08"
_WARC_SIGNATURE = b"WARC/1."
_BLANK_LINE = b"\r\n\r\n"
_FIELD = re.compile(r"^([^:\s]+):[ \t]*(.*?)[ \t]*\r$", re.MULTILINE)
_READ_BYTES = 1 << 13
_MAX_HEADER_BYTES = 1 << 20
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_HTTP_NO_CONTENT = b"HTTP/1.1 204 No Content\r\n\r\n"


class Record(NamedTuple):
    """A WARC record: its byte range in the file, header ``fields`` keyed by lowercase name, and uncompressed bytes."""

    offset: int
    length: int
    fields: dict[str, str]
    header: bytes
    block: bytes


def write_warc(
    pages: DataFrame, directory: str, captured_at: datetime, file_bytes: int = 1 << 30
) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) to a new directory; return the ``records`` count per ``file``.

    Rows are hash-partitioned into files of about ``file_bytes`` before compression. Output is deterministic, so
    task retries are idempotent. Null HTML becomes a 204 No Content response, and a null URL becomes ``about:blank``.
    Control characters and spaces in URLs are percent-encoded. Rows with null or duplicate ids are kept. Other
    columns are ignored. Empty input produces no files.
    """
    spark = pages.sparkSession
    if has_content(spark, directory):
        raise FileExistsError(f"{directory} is not empty")
    directory, storage = qualify_path(spark, directory), Storage.of(spark)
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    pages = pages.selectExpr(
        "CAST(page_id AS bigint) AS page_id",
        "make_valid_utf8(url) AS url",
        "CAST(html AS binary) AS html",
    )
    n_files = pages.selectExpr(
        f"greatest(1, ceil(sum(length(html)) / {file_bytes}))"
    ).first()[0]

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for block in split_batches_by_bytes(batches, 1 << 20, "html")
            for row in block.to_pylist()
        )
        for file_index, file_pages in groupby(rows, key=lambda row: row["number"]):
            file_name = f"pages-{file_index:06d}.warc.gz"
            n_records = 0
            with storage.create(f"{directory}/{file_name}") as target:
                for n_records, page in enumerate(file_pages, start=1):
                    record = _build_response_record(
                        f"{file_name}/{n_records}/{page['page_id']}",
                        page["url"],
                        page["html"],
                        date,
                    )
                    target.write(gzip.compress(record, compresslevel=6, mtime=0))
            yield pa.record_batch({"file": [file_name], "records": [n_records]})

    bucketed = pages.withColumn(
        "number", F.pmod(F.xxhash64(*pages.columns), F.lit(n_files)).cast("int")
    )
    ordered = repartition_round_robin(bucketed, "number", n_files).sortWithinPartitions(
        "number", "page_id", "url", "html"
    )
    return materialize(
        ordered.mapInArrow(write_partition, "file string, records bigint")
    )


def read_warc(
    spark: SparkSession, directory: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read all complete WARC records under ``directory``.

    Returns ``file``, ``offset``, ``length``, header ``fields`` and ``payload``. For HTTP messages, the payload is
    the message body. A missing or empty directory produces an empty result.
    """
    storage = Storage.of(spark)
    types = [
        pa.string(),
        pa.int64(),
        pa.int64(),
        pa.map_(pa.string(), pa.string()),
        pa.binary(),
    ]
    row_type = pa.struct(
        zip(["file", "offset", "length", "fields", "payload"], types, strict=True)
    )

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in (split for batch in batches for split in batch.to_pylist()):
            with storage.open(split["uri"]) as source:
                for records in batched(
                    scan_records(source, split["uri"], split["start"], split["end"]),
                    256,
                ):
                    rows = [
                        (split["file"], *record[:3], _extract_payload(record))
                        for record in records
                    ]
                    yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    schema = "file string, offset bigint, length bigint, fields map<string, string>, payload binary"
    return plan_file_splits(
        list_archive_files(spark, directory), split_bytes
    ).mapInArrow(read_splits, schema)


def list_archive_files(spark: SparkSession, directory: str) -> DataFrame:
    """List non-empty archives under ``directory`` with their relative path (``file``), ``uri`` and ``size_bytes``."""
    directory = qualify_path(spark, directory)
    archives = list_files(spark, directory).filter(
        F.col("uri").rlike(r"\.warc(\.gz)?$")
    )
    return archives.select(
        F.substr("uri", F.lit(len(directory) + 2)).alias("file"), "uri", "size_bytes"
    )


def plan_file_splits(files: DataFrame, split_bytes: int) -> DataFrame:
    """Split files into ``[start, end)`` byte ranges, partitioned so that each task reads about ``split_bytes``."""
    files, metrics = materialize_with_metrics(
        files, bytes=F.expr("nvl(sum(size_bytes), 0)")
    )
    splits = files.withColumn(
        "start", F.expr(f"explode(sequence(0L, size_bytes - 1, {split_bytes}L))")
    )
    n_partitions = max(
        files.sparkSession.sparkContext.defaultParallelism,
        metrics["bytes"] // split_bytes,
    )
    splits = splits.withColumn(
        "end", F.expr(f"least(start + {split_bytes}, size_bytes)")
    )
    return splits.repartition(n_partitions, "uri", "start")


def scan_records(
    source: pa.NativeFile, path: str, start: int, end: int
) -> Iterator[Record]:
    """Yield complete records starting in ``[start, end)``. If ``path`` ends in ``.gz``, each is one gzip member."""
    signature, parse = (
        (_GZIP_SIGNATURE, _read_gzip_member_at)
        if path.endswith(".gz")
        else (_WARC_SIGNATURE, _read_record_at)
    )
    offset = start
    while offset < end:
        signature_index = source.read_at(_READ_BYTES + len(signature), offset).find(
            signature
        )
        if signature_index != 0:
            offset += _READ_BYTES if signature_index < 0 else signature_index
        elif record := parse(source, offset):
            yield record
            offset += record.length
        else:
            offset += 1


def _read_record_at(source: pa.NativeFile, offset: int) -> Record | None:
    buffer = source.read_at(_READ_BYTES, offset)
    if _BLANK_LINE not in buffer:
        buffer = source.read_at(_MAX_HEADER_BYTES, offset)
    header = b"".join(buffer.partition(_BLANK_LINE)[:2])
    unfolded = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace"))
    fields = {name.lower(): value for name, value in _FIELD.findall(unfolded)}
    if not header.startswith(_WARC_SIGNATURE) or not re.fullmatch(
        "[0-9]{1,18}", fields.get("content-length", "")
    ):
        return None
    size = int(fields["content-length"])
    length = len(header) + size + len(_BLANK_LINE)
    if (
        offset + length > source.size()
        or source.read_at(len(_BLANK_LINE), offset + len(header) + size) != _BLANK_LINE
    ):
        return None
    return Record(
        offset, length, fields, header, source.read_at(size, offset + len(header))
    )


def _read_gzip_member_at(source: pa.NativeFile, offset: int) -> Record | None:
    decompressor = zlib.decompressobj(wbits=31)
    chunks = []
    position = offset
    try:
        while not decompressor.eof and (data := source.read_at(_READ_BYTES, position)):
            chunks.append(decompressor.decompress(data))
            position += len(data)
    except zlib.error:
        return None
    record = (
        _read_record_at(pa.BufferReader(b"".join(chunks)), 0)
        if decompressor.eof
        else None
    )
    return record and record._replace(
        offset=offset, length=position - len(decompressor.unused_data) - offset
    )


def _extract_payload(record: Record) -> bytes:
    is_http = record.fields.get("content-type", "").startswith("application/http")
    return record.block.partition(_BLANK_LINE)[2] if is_http else record.block


def _build_response_record(
    record_key: str, url: str | None, html: bytes | None, date: str
) -> bytes:
    block = _HTTP_NO_CONTENT if html is None else _HTTP_HEADER % len(html) + html
    target_uri = re.sub(
        r"[\x00-\x20]", lambda match: quote(match[0]), url or "about:blank"
    )
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date}/{record_key}/{target_uri}').urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": target_uri,
        "WARC-Block-Digest": "sha256:"
        + base64.b32encode(hashlib.sha256(block).digest()).decode(),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return header.encode() + _BLANK_LINE + block + _BLANK_LINE
