"""Fixity auditing of replicated web archives using Merkle trees.

Each file is split into fixed-size byte ranges. A leaf hashes the bytes of its range and, in order, the offset,
length and digest of each record that starts there. Internal nodes hash their children in order, up to one root per
file. Replicas with matching roots are identical. Otherwise, only the children of mismatched nodes are compared,
level by level, down to the corrupted ranges and records.

Archives are read once, in splits. Only digests are stored and shuffled.
"""

import hashlib
import struct
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.execution import (
    broadcast_if_small,
    materialize,
    materialize_with_metrics,
    total_bytes,
)
from skyledger.llm.warc import (
    SPLIT_BYTES,
    list_archive_files,
    scan_records,
    plan_file_splits,
)
from skyledger.sources.storage import Storage

_RECORD_TYPE = pa.struct(
    {
        "offset": pa.int64(),
        "length": pa.int64(),
        "digest": pa.binary(),
        "record_id": pa.string(),
        "url": pa.string(),
    }
)
_LEAF_TYPE = pa.struct(
    {
        "replica": pa.string(),
        "file": pa.string(),
        "node": pa.int64(),
        "length": pa.int64(),
        "digest": pa.binary(),
        "bytes_digest": pa.binary(),
        "records": pa.list_(_RECORD_TYPE),
    }
)
_LEAF_SCHEMA = (
    "replica string, file string, node bigint, length bigint, digest binary, bytes_digest binary, "
    "records array<struct<offset: bigint, length: bigint, digest: binary, record_id: string, url: string>>"
)


class MerkleForest(NamedTuple):
    """Merkle trees for every file in all ``replicas``. ``levels`` is ordered from leaves to roots.

    Each node has a ``replica``, ``file``, index (``node``), the ``length`` in bytes it covers and a ``digest``.
    """

    replicas: Sequence[str]
    levels: Sequence[DataFrame]
    range_bytes: int
    fanout: int


def build_forest(
    spark: SparkSession,
    replicas: Mapping[str, str],
    range_bytes: int = 1 << 16,
    fanout: int = 16,
    split_bytes: int = SPLIT_BYTES,
) -> MerkleForest:
    """Build Merkle trees for ``replicas``, a map of name to directory. The largest file sets every tree's height."""
    if not replicas or range_bytes < 1 or fanout < 2:
        raise ValueError(
            "There must be a replica, ranges cannot be empty, and a node needs at least two children"
        )
    files = [
        list_archive_files(spark, path).withColumn("replica", F.lit(name))
        for name, path in replicas.items()
    ]
    splits = plan_file_splits(
        reduce(DataFrame.union, files), range_bytes * max(1, split_bytes // range_bytes)
    )
    leaves, metrics = materialize_with_metrics(
        _hash_leaves(splits, range_bytes), last=F.max("node")
    )
    levels, max_node = [leaves], metrics["last"]
    child_digests = "array_join(transform(sort_array(collect_list(struct(node, digest))), child -> hex(child.digest)), '')"
    while max_node:
        parents = levels[-1].groupBy(
            "replica", "file", F.expr(f"node DIV {fanout} AS parent")
        )
        parents = parents.agg(
            F.expr("sum(length) AS length"),
            F.expr(f"unhex(sha2(unhex('01' || {child_digests}), 256)) AS digest"),
        )
        levels.append(materialize(parents.withColumnRenamed("parent", "node")))
        max_node //= fanout
    return MerkleForest(list(replicas), levels, range_bytes, fanout)


def audit_fixity(forest: MerkleForest) -> DataFrame:
    """Return one row per file and replica, plus one per range or record that differs from the other replicas.

    Each row has ``file``, ``replica``, ``scope`` (file, range or record), ``status``, ``offset``, ``length``, a
    record's ``record_id`` and ``url``, and the ``expected`` and ``actual`` digests. For ranges and records, the
    expected digest is chosen by majority vote, with ties broken by replica order. For files, it is the root digest
    of an intact replica, if any. The status is ``intact`` (files only), ``changed``, ``missing`` (absent or
    unreadable), ``extra``, or ``moved`` (an intact record at a different offset because earlier bytes were inserted
    or deleted).

    An empty file counts as missing. Duplicate records are distinguished by offset. Replicas without files produce
    no rows.
    """
    replicas = forest.replicas
    roots = _compare_to_majority(
        forest.levels[-1].selectExpr("*", "0L AS offset"), replicas, "file"
    )
    nodes = forest.levels[-1]
    for children in reversed(forest.levels[:-1]):
        parents = _find_mismatched_nodes(nodes, replicas).withColumnRenamed(
            "node", "parent"
        )
        parent = F.expr(f"node DIV {forest.fanout}")
        nodes = children.withColumn("parent", parent).join(
            parents, ["file", "parent"], "semi"
        )
    leaves = materialize(
        nodes.join(_find_mismatched_nodes(nodes, replicas), ["file", "node"], "semi")
    )

    ranges = leaves.selectExpr(
        "replica",
        "file",
        f"node * {forest.range_bytes} AS offset",
        "length",
        "bytes_digest AS digest",
    )
    records = leaves.selectExpr("replica", "file", "inline(records)")
    corrupt_ranges = materialize(
        _compare_to_majority(ranges, replicas, "range").filter("status != 'intact'")
    )
    corrupt_records = _merge_moved_records(
        materialize(
            _compare_to_majority(records, replicas, "record").filter(
                "status != 'intact'"
            )
        )
    )
    return (
        _assess_files_by_range(roots, corrupt_ranges)
        .unionByName(corrupt_ranges)
        .unionByName(corrupt_records)
    )


def _hash_leaves(splits: DataFrame, range_bytes: int) -> DataFrame:
    storage = Storage.of(splits.sparkSession)

    def hash_split(source: pa.NativeFile, split: dict) -> Iterator[tuple]:
        record_iter = scan_records(source, split["uri"], split["start"], split["end"])
        record = next(record_iter, None)
        for start in range(split["start"], split["end"], range_bytes):
            data = source.read_at(range_bytes, start)
            bytes_digest = hashlib.sha256(data).digest()
            records = []
            leaf_hash = hashlib.sha256(b"\x00" + bytes_digest)
            while record and record.offset < start + range_bytes:
                digest = hashlib.sha256(record.header + record.block).digest()
                leaf_hash.update(
                    struct.pack("<QQ", record.offset, record.length) + digest
                )
                identifiers = record.fields.get("warc-record-id"), record.fields.get(
                    "warc-target-uri"
                )
                records.append((record.offset, record.length, digest, *identifiers))
                record = next(record_iter, None)
            yield split["replica"], split["file"], start // range_bytes, len(
                data
            ), leaf_hash.digest(), bytes_digest, records

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in (split for batch in batches for split in batch.to_pylist()):
            with storage.open(split["uri"]) as source:
                yield pa.RecordBatch.from_struct_array(
                    pa.array(list(hash_split(source, split)), _LEAF_TYPE)
                )

    return splits.mapInArrow(hash_partition, _LEAF_SCHEMA)


def _find_mismatched_nodes(nodes: DataFrame, replicas: Sequence[str]) -> DataFrame:
    """Return nodes that are missing from a replica or whose digests differ across replicas."""
    all_match = F.expr(
        f"count(*) = {len(replicas)} AND min(digest) = max(digest) AS agreed"
    )
    mismatched = (
        nodes.groupBy("file", "node").agg(all_match).filter("NOT agreed").drop("agreed")
    )
    mismatched, metrics = materialize_with_metrics(
        mismatched, bytes=total_bytes(mismatched, "true")
    )
    return broadcast_if_small(mismatched, metrics["bytes"])


def _compare_to_majority(
    items: DataFrame, replicas: Sequence[str], scope: str
) -> DataFrame:
    """Compare each replica's digest with the majority digest for every file and offset."""
    identifier_cols = [
        F.col(name) if name in items.columns else F.lit(None).cast("string").alias(name)
        for name in ("record_id", "url")
    ]
    by_replica = F.map_from_entries(
        F.collect_list(
            F.struct("replica", F.struct("digest", "length", *identifier_cols))
        )
    )
    versions = items.groupBy("file", "offset").agg(by_replica.alias("versions"))
    version_cols = [
        F.try_element_at("versions", F.lit(replica)) for replica in replicas
    ]

    def sort_key(replica_index: int, version: Column) -> Column:
        mismatches = sum(
            (~other["digest"].eqNullSafe(version["digest"])).cast("int")
            for other in version_cols
        )
        return F.struct(
            mismatches.alias("dissent"),
            F.lit(replica_index).alias("place"),
            version.alias("version"),
        )

    majority = F.array_min(
        F.array(*(sort_key(i, version) for i, version in enumerate(version_cols)))
    )["version"]
    compared = versions.withColumn("due", majority).withColumn(
        "replica", F.explode(F.lit(list(replicas)))
    )
    return compared.withColumn(
        "found", F.try_element_at("versions", "replica")
    ).selectExpr(
        "file",
        "replica",
        f"'{scope}' AS scope",
        """CASE WHEN found.digest <=> due.digest THEN 'intact' WHEN found IS NULL THEN 'missing'
            WHEN due IS NULL THEN 'extra' ELSE 'changed' END AS status""",
        "offset",
        *(
            f"coalesce(due.{name}, found.{name}) AS {name}"
            for name in ("length", "record_id", "url")
        ),
        "lower(hex(due.digest)) AS expected",
        "lower(hex(found.digest)) AS actual",
    )


def _assess_files_by_range(files: DataFrame, corrupt_ranges: DataFrame) -> DataFrame:
    """Derive file status from ranges: if two of three replicas are corrupted differently, no root has a majority."""
    corrupt_files = corrupt_ranges.selectExpr(
        "file", "replica", "true AS is_damaged"
    ).distinct()
    status = "CASE WHEN is_damaged IS NULL THEN 'intact' WHEN status = 'intact' THEN 'changed' ELSE status END"
    expected = "max(if(is_damaged, NULL, actual)) OVER (PARTITION BY file)"
    flagged = files.join(corrupt_files, ["file", "replica"], "left")
    return flagged.withColumns(
        {"status": F.expr(status), "expected": F.expr(expected)}
    ).select(files.columns)


def _merge_moved_records(findings: DataFrame) -> DataFrame:
    """Mark records found at a different offset as moved, and report each once at its expected offset."""

    def digest_lookup(column: str, join_key: str, flag: str) -> DataFrame:
        return findings.selectExpr(
            "file", "replica", f"{column} AS {join_key}", f"true AS {flag}"
        ).distinct()

    return (
        findings.join(
            digest_lookup("actual", "expected", "is_elsewhere"),
            ["file", "replica", "expected"],
            "left",
        )
        .join(
            digest_lookup("expected", "actual", "belongs_elsewhere"),
            ["file", "replica", "actual"],
            "left",
        )
        .filter("status != 'extra' OR belongs_elsewhere IS NULL")
        .withColumn("status", F.expr("if(is_elsewhere, 'moved', status)"))
        .select(findings.columns)
    )
