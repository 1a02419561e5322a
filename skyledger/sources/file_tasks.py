"""Byte-level file operations that Spark's row-based data sources do not support.

Spark distributes the files across tasks. Each task streams its files in chunks, so memory does not limit file size.
"""

import codecs
import hashlib
import math
import sys
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import accumulate

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.sources.storage import Storage

# Serialize this module's functions with each task, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CHUNK_BYTES = 8 * 1024 * 1024
_TASK_BYTES = 64 * 1024 * 1024
_LINE_SEARCH_BYTES = 64 * 1024

# Estimated cost of opening a file, expressed as an equivalent number of bytes read.
_OPEN_COST_BYTES = 4096

# Each copy needs a create and a rename, which take several requests on remote storage regardless of file size.
_COPIES_PER_TASK = 256


def fingerprint(spark: SparkSession, uri_column: str) -> Column:
    """Return a struct of ``size_bytes``, ``sha256`` and ``line_count`` for the file referenced by ``uri_column``.

    A null URI or missing file is treated as an empty file.
    """
    storage = Storage.of(spark)

    def compute_fingerprints(uris: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [_compute_fingerprint(storage, uri) for uri in uris],
            columns=["size_bytes", "sha256", "line_count"],
        )

    return F.pandas_udf(
        compute_fingerprints, "size_bytes bigint, sha256 string, line_count bigint"
    )(uri_column)


def repartition_files(files: DataFrame) -> DataFrame:
    """Repartition a file listing across all cores; Spark would otherwise size tasks by the listing, not the files."""
    return files.repartition(files.sparkSession.sparkContext.defaultParallelism)


def write_files(files: DataFrame) -> None:
    """Write the exact bytes of ``file_text``, or of the file at ``source_uri``, to each ``file_uri``.

    Writes are atomic: each file is written under a hidden name and then renamed. Existing files are skipped,
    so task retries and job restarts are idempotent. Copying also requires the source's ``sha256``, and fails
    if the source has changed since that checksum was computed.
    """
    if "file_text" in files.columns:
        write_requests = files.selectExpr(
            "file_uri", "CAST(file_text AS binary) AS content"
        )
    else:
        write_requests = repartition_files(
            files.select("file_uri", "source_uri", "sha256")
        )
    write_partition = partial(_write_batches, Storage.of(files.sparkSession))
    write_requests.mapInArrow(write_partition, "file_uri string").write.format(
        "noop"
    ).mode("append").save()


def can_copy(*roots: str) -> bool:
    """Return whether all roots are on file systems that tasks can access with the session's configuration."""
    return all(root.startswith(("file:", "hdfs:", "s3:", "s3a:")) for root in roots)


def copy_files(files: DataFrame, file_count: int, total_bytes: int) -> None:
    """Copy each ``source_uri`` to its ``file_uri``. ``file_count`` and ``total_bytes`` determine the task count."""
    num_tasks = max(
        math.ceil(total_bytes / _TASK_BYTES), math.ceil(file_count / _COPIES_PER_TASK)
    )
    copy_requests = files.select("source_uri", "file_uri").repartition(
        min(num_tasks, file_count)
    )
    copy_partition = partial(_copy_batches, Storage.of(files.sparkSession))
    copy_requests.mapInArrow(copy_partition, "file_uri string").write.format(
        "noop"
    ).mode("append").save()


def read_blocks(
    files: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    block_bytes: int = _CHUNK_BYTES,
) -> DataFrame:
    """Read each ``file_uri`` as line-aligned blocks, keeping its other columns. No folder listing is performed.

    A block's ``text`` contains the lines that start within ``block_bytes`` of its ``block_start``, without a byte-order
    mark or trailing line feed. ``size_bytes`` is only used to plan blocks; the last block reads to the actual end of
    the file. Empty or missing files produce no blocks. Bytes are balanced across tasks in ``group_by``, ``order_by``
    order, so each task handles few groups. ``group_by`` should have low cardinality, such as one group per month.
    """
    block_starts = F.expr(
        f"explode(sequence(0L, greatest(size_bytes - 1, 0), {block_bytes:d}L))"
    )
    blocks = _balance_partitions(
        files.withColumn("block_start", block_starts),
        group_by,
        [*order_by, "block_start"],
        block_bytes,
    )
    read_partition = partial(_read_batches, Storage.of(files.sparkSession), block_bytes)
    output_schema = ", ".join(
        f"`{name}` {data_type}"
        for name, data_type in [*blocks.dtypes, ("text", "binary")]
    )
    text = F.make_valid_utf8(F.col("text").cast("string"))
    return (
        blocks.mapInArrow(read_partition, output_schema)
        .where("text IS NOT NULL")
        .withColumn("text", text)
    )


def _balance_partitions(
    blocks: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    block_bytes: int,
) -> DataFrame:
    group_key = F.concat_ws("/", *group_by)
    cost = F.expr(
        f"least(size_bytes - block_start, {block_bytes:d}) + {_OPEN_COST_BYTES}"
    )
    group_costs = dict(sorted(blocks.groupBy(group_key).agg(F.sum(cost)).collect()))
    if not group_costs:
        return blocks
    *offsets, total_cost = accumulate(group_costs.values(), initial=0)
    num_cores = blocks.sparkSession.sparkContext.defaultParallelism
    num_tasks = min(
        num_cores * math.ceil(total_cost / _TASK_BYTES / num_cores),
        total_cost // _OPEN_COST_BYTES,
    )
    cumulative_window = (
        Window.partitionBy(*group_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    group_offset = F.map_from_arrays(F.lit(list(group_costs)), F.lit(offsets))[
        group_key
    ]
    partition_id = F.floor(
        (group_offset + F.sum(cost).over(cumulative_window) - cost)
        / math.ceil(total_cost / num_tasks)
    ).cast("int")
    repartitioned = blocks.withColumn("task", partition_id).repartitionById(
        num_tasks, "task"
    )
    return repartitioned.drop("task").sortWithinPartitions(*group_by, *order_by)


def _read_batches(
    storage: Storage, block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, buffered_bytes = [], 0
        for blocks_read, block in enumerate(
            batch.select(["file_uri", "block_start", "size_bytes"]).to_pylist(), 1
        ):
            start = block["block_start"]
            end = block["block_start"] + block_bytes
            texts.append(
                _read_whole_lines(
                    storage,
                    block["file_uri"],
                    start,
                    end if end < block["size_bytes"] else None,
                )
            )
            buffered_bytes += len(texts[-1] or b"")
            if buffered_bytes >= _CHUNK_BYTES or blocks_read == batch.num_rows:
                yield batch[blocks_read - len(texts) : blocks_read].append_column(
                    "text", pa.array(texts, pa.binary())
                )
                texts, buffered_bytes = [], 0


def _read_whole_lines(
    storage: Storage, uri: str, start: int, end: int | None
) -> bytes | None:
    if not storage.is_file(uri):
        return None
    with storage.open(uri) as source:
        start, end = _find_next_line_start(source, start), (
            source.size() if end is None else _find_next_line_start(source, end)
        )
        if start >= end:
            return None
        text = source.read_at(end - start, start).removesuffix(b"\n")
    return text if start else text.removeprefix(codecs.BOM_UTF8)


def _find_next_line_start(source: pa.NativeFile, offset: int) -> int:
    """Return the position of the first line starting at or after ``offset``, or the file size if there is none."""
    if not offset:
        return 0
    for chunk_start in range(offset - 1, source.size(), _LINE_SEARCH_BYTES):
        if (
            newline_index := source.read_at(_LINE_SEARCH_BYTES, chunk_start).find(b"\n")
        ) >= 0:
            return chunk_start + newline_index + 1
    return source.size()


def _read_chunks(storage: Storage, uri: str) -> Iterator[bytes]:
    with storage.open(uri) as source:
        while chunk := source.read(_CHUNK_BYTES):
            yield chunk


def _read_verified_chunks(
    storage: Storage, uri: str, expected_sha256: str
) -> Iterator[bytes]:
    digest = hashlib.sha256()
    for chunk in _read_chunks(storage, uri):
        digest.update(chunk)
        yield chunk
    if digest.hexdigest() != expected_sha256:
        raise OSError(f"{uri} changed while it was being copied")


def _compute_fingerprint(storage: Storage, uri: str | None) -> tuple[int, str, int]:
    digest = hashlib.sha256()
    size_bytes = 0
    newline_count = 0
    has_unterminated_line = False
    for chunk in (
        _read_chunks(storage, uri) if pd.notna(uri) and storage.is_file(uri) else ()
    ):
        digest.update(chunk)
        size_bytes += len(chunk)
        newline_count += chunk.count(b"\n")
        has_unterminated_line = not chunk.endswith(b"\n")
    return size_bytes, digest.hexdigest(), newline_count + has_unterminated_line


def _write_batches(
    storage: Storage, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for request in batch.to_pylist():
            if not storage.is_file(request["file_uri"]):
                chunks = (
                    [request["content"]]
                    if "content" in request
                    else _read_verified_chunks(
                        storage, request["source_uri"], request["sha256"]
                    )
                )
                with storage.create(request["file_uri"]) as target:
                    target.writelines(chunks)
        yield batch.select(["file_uri"])


def _copy_batches(
    storage: Storage, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for request in batch.to_pylist():
            with storage.create(request["file_uri"]) as target:
                target.writelines(_read_chunks(storage, request["source_uri"]))
        yield batch.select(["file_uri"])
