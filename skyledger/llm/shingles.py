"""Build word shingle sets for prefix filtering, ordered by ascending document frequency.

Each shingle is a 64-bit hash. Document frequencies are computed over the whole corpus: tasks pack their shingles
into one binary row per bucket, and each bucket is sorted independently. Most shingles occur only once. These
singletons sort first and can never match, so only their count is kept, and documents whose prefix contains
only singletons are pruned.

To avoid skew, hot shingles (those frequent within individual blocks) are detected up front by summing block
counts, then partitioned by document id instead of by hash. Repeated passages therefore do not overload a bucket.
"""

import hashlib
import math
from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.execution import materialize, materialize_with_metrics
from skyledger.llm.arrays import (
    GOLDEN_GAMMA,
    KeySet,
    split_batches_by_bytes,
    from_bytes,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    unique_per_row,
    run_starts,
    to_bytes,
    to_lists,
    word_hashes,
)
from skyledger.llm.workers import PerWorker, repartition_round_robin

_BLOCK_BYTES = 2 << 20
_SHINGLES_PER_BUCKET = 2_000_000

_HOT_MIN_BLOCK_COUNT = 8
_MAX_HOT_SHINGLES = 1 << 18

# A token packs a shingle's frequency class above the low bits of its hash, so tokens sort from rare to common.
_HASH_BITS = 56
_CLASSES_PER_DOUBLING = 4

_IS_WORD_BYTE = np.array([byte not in b" \t\n\v\f\r" for byte in range(256)], np.uint8)
_SETS_SCHEMA = "doc_id bigint, copies bigint, size bigint, tokens binary, prefix array<bigint>, min_hash bigint"


class ShingleSets(NamedTuple):
    """Deduplicated shingle sets and the candidates for the similarity join.

    ``members`` maps every ``doc_id`` to its set ``size``, its ``representative`` and that group's number of
    ``copies``. The representative is the smallest id among documents with the same non-empty set.

    ``candidates`` holds the representatives that could match another document, with the packed ``tokens`` of
    their shared shingles, the subset in the ``prefix``, and a ``min_hash`` that similar sets are likely to share.
    """

    members: DataFrame
    candidates: DataFrame


class _HotShingles(NamedTuple):
    shingles: KeySet
    documents: np.ndarray


def shingle_hashes(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted, distinct shingle hashes per text. A text shorter than ``shingle_size`` words is one shingle."""
    hashes, offsets = word_hashes(*from_bytes(pc.ascii_lower(texts)), _IS_WORD_BYTE)
    lengths = np.diff(offsets)
    padded = np.insert(hashes, np.repeat(offsets[1:], shingle_size - 1), 0)
    shingles = np.zeros(len(padded) - shingle_size + 1, np.uint64)
    for position in range(shingle_size):
        shingles *= GOLDEN_GAMMA
        shingles += padded[position : position + len(shingles)]
    counts = np.maximum(lengths - shingle_size + 1, lengths > 0)
    starts = offsets[:-1] + np.arange(len(lengths)) * (shingle_size - 1)
    return unique_per_row(
        mix64(shingles[concat_ranges(starts, counts)]).view(np.int64),
        lengths_to_offsets(counts),
    )


def build_shingle_sets(
    documents: DataFrame, shingle_size: int, threshold: Fraction
) -> ShingleSets:
    """Build shingle sets for a similarity join at the given Jaccard ``threshold``. Document ids must be unique."""
    spark = documents.sparkSession
    summary, metrics = materialize_with_metrics(
        _summarize_shingles(documents, shingle_size), shingles=F.sum("size")
    )
    hot_shingles = _collect_hot_shingles(summary.filter("shingle IS NOT NULL"))
    doc_digests = summary.filter("doc_id IS NOT NULL").select(
        "doc_id", "size", "digest"
    )
    distinct_sets = materialize(
        doc_digests.groupBy("digest", "size").agg(
            F.expr("min(doc_id) AS representative"), F.expr("count(*) AS copies")
        )
    )

    n_buckets = max(
        spark.sparkContext.defaultParallelism,
        math.ceil((metrics["shingles"] or 0) / _SHINGLES_PER_BUCKET),
    )
    representatives = distinct_sets.filter("size > 0").selectExpr(
        "representative AS doc_id", "copies", "size"
    )
    shared_tokens = _find_shared_tokens(
        documents, shingle_size, n_buckets, hot_shingles
    )
    candidates = materialize(
        _assemble_sets(shared_tokens, representatives, n_buckets, threshold)
    )
    hot_shingles.release()
    return ShingleSets(
        doc_digests.join(distinct_sets, ["digest", "size"]).drop("digest"), candidates
    )


def _summarize_shingles(documents: DataFrame, shingle_size: int) -> DataFrame:
    """Return one row per document with its set size and digest, plus one per frequent shingle in each block."""
    schema = pa.schema(
        dict.fromkeys(["doc_id", "size", "shingle", "documents"], pa.int64())
        | {"digest": pa.binary()}
    )

    def make_batch(**columns: object) -> pa.RecordBatch:
        n_rows = len(next(iter(columns.values())))
        return pa.record_batch(
            [columns.get(field.name, pa.nulls(n_rows, field.type)) for field in schema],
            schema=schema,
        )

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_batches_by_bytes(batches, _BLOCK_BYTES):
            shingles, offsets = shingle_hashes(block["text"], shingle_size)
            # Empty sets must not match anything, including each other, so each gets a unique digest.
            digests = [
                (
                    hashlib.sha256(shingles[start:end]).digest()[:20]
                    if end > start
                    else doc_id.to_bytes(8, signed=True)
                )
                for doc_id, (start, end) in zip(
                    block["doc_id"].to_pylist(), pairwise(offsets.tolist()), strict=True
                )
            ]
            yield make_batch(
                doc_id=block["doc_id"], size=np.diff(offsets), digest=digests
            )
            values, counts = np.unique_counts(shingles)
            yield make_batch(
                shingle=values[counts >= _HOT_MIN_BLOCK_COUNT],
                documents=counts[counts >= _HOT_MIN_BLOCK_COUNT],
            )

    return documents.mapInArrow(
        summarize,
        "doc_id bigint, size bigint, shingle bigint, documents bigint, digest binary",
    )


def _collect_hot_shingles(block_counts: DataFrame) -> PerWorker[_HotShingles]:
    """Collect the top ``_MAX_HOT_SHINGLES`` shingles by frequency. The rest are counted in their buckets as usual."""
    totals = block_counts.groupBy("shingle").agg(F.expr("sum(documents) AS documents"))
    top_k = (
        totals.orderBy(F.desc("documents"), "shingle")
        .limit(_MAX_HOT_SHINGLES)
        .toArrow()
        .sort_by("shingle")
    )
    shingles = top_k["shingle"].to_numpy()
    doc_counts = top_k["documents"].to_numpy()
    return PerWorker(
        block_counts.sparkSession, lambda: _HotShingles(KeySet(shingles), doc_counts)
    )


def _find_shared_tokens(
    documents: DataFrame,
    shingle_size: int,
    n_buckets: int,
    hot_shingles: PerWorker[_HotShingles],
) -> DataFrame:
    """Return (token, document id) pairs for shingles found in multiple documents, packed by document bucket."""

    def partition_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in split_batches_by_bytes(batches, _BLOCK_BYTES):
            shingles, offsets = shingle_hashes(block["text"], shingle_size)
            doc_ids = np.repeat(block["doc_id"].to_numpy(), np.diff(offsets))
            partition_keys = shingles.copy()
            is_hot, _ = hot_shingles.get().shingles.find(shingles)
            partition_keys[is_hot] = doc_ids[is_hot]
            yield _packed(_bucket_of(partition_keys, n_buckets), shingles, doc_ids)

    def encode_shared_shingles(bucket: pa.Table) -> pa.Table:
        shingles, doc_ids = _unpack_bucket(bucket)
        values, counts = np.unique_counts(shingles)
        is_hot, indices = hot_shingles.get().shingles.find(values)
        counts[is_hot] = hot_shingles.get().documents[indices]
        shared = values[counts > 1]
        counts = counts[counts > 1]
        frequency_class = np.minimum(
            _CLASSES_PER_DOUBLING * np.log2(counts), 127
        ).astype(np.int64)
        tokens = (frequency_class << _HASH_BITS | shared & (1 << _HASH_BITS) - 1)[
            np.argsort(shared)
        ]
        matched, indices = KeySet(shared).find(shingles)
        return pa.table(
            _packed(
                _bucket_of(doc_ids[matched], n_buckets),
                tokens[indices],
                doc_ids[matched],
            )
        )

    schema = "bucket int, hashes binary, doc_ids binary"
    partitioned = repartition_round_robin(
        documents.mapInArrow(partition_shingles, schema), "bucket", n_buckets
    )
    return partitioned.groupBy("bucket").applyInArrow(encode_shared_shingles, schema)


def _assemble_sets(
    shared_tokens: DataFrame,
    representatives: DataFrame,
    n_buckets: int,
    threshold: Fraction,
) -> DataFrame:
    """Group tokens by representative, dropping representatives with too few shared tokens to reach the threshold."""

    def with_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "bucket",
                pa.array(_bucket_of(batch["doc_id"].to_numpy(), n_buckets), pa.int32()),
            )

    def build_candidates(bucket: pa.Table, docs: pa.Table) -> pa.Table:
        tokens, doc_ids = _unpack_bucket(bucket)
        rows = (
            pc.index_in(doc_ids, docs["doc_id"].combine_chunks())
            .fill_null(docs.num_rows)
            .to_numpy()
        )
        counts = np.bincount(rows, minlength=docs.num_rows + 1)[:-1]
        min_overlap = -(
            -docs["size"].to_numpy() * threshold.numerator // threshold.denominator
        )
        is_candidate = counts >= min_overlap
        indices = np.flatnonzero(np.append(is_candidate, False)[rows])
        tokens, offsets = unique_per_row(
            tokens[indices[np.argsort(rows[indices])]],
            lengths_to_offsets(counts[is_candidate]),
        )
        prefix_lengths = (counts - min_overlap + 1)[is_candidate]
        set_columns = {
            "tokens": to_bytes(tokens, offsets),
            "prefix": to_lists(
                tokens[concat_ranges(offsets[:-1], prefix_lengths)],
                lengths_to_offsets(prefix_lengths),
            ),
            "min_hash": np.minimum.reduceat(
                tokens & (1 << _HASH_BITS) - 1, offsets[:-1]
            ),
        }
        return pa.table(
            {
                name: docs[name].filter(is_candidate)
                for name in ("doc_id", "copies", "size")
            }
            | set_columns
        )

    bucketed_docs = representatives.mapInArrow(
        with_bucket, "doc_id bigint, copies bigint, size bigint, bucket int"
    )
    return (
        shared_tokens.groupBy("bucket")
        .cogroup(bucketed_docs.groupBy("bucket"))
        .applyInArrow(build_candidates, _SETS_SCHEMA)
    )


def _bucket_of(keys: np.ndarray, n_buckets: int) -> np.ndarray:
    high_bits = keys.view(np.uint64) * GOLDEN_GAMMA >> np.uint64(32)
    return (high_bits * np.uint64(n_buckets) >> np.uint64(32)).astype(
        np.min_scalar_type(n_buckets)
    )


def _packed(
    bucket_ids: np.ndarray, hashes: np.ndarray, doc_ids: np.ndarray
) -> pa.RecordBatch:
    order = np.argsort(bucket_ids, kind="stable")
    bucket_starts = np.flatnonzero(run_starts(bucket_ids[order]))
    offsets = np.append(bucket_starts, len(order))
    return pa.record_batch(
        {
            "bucket": bucket_ids[order[bucket_starts]].astype(np.int32),
            "hashes": to_bytes(hashes[order], offsets),
            "doc_ids": to_bytes(doc_ids[order], offsets),
        }
    )


def _unpack_bucket(bucket: pa.Table) -> list[np.ndarray]:
    return [
        from_bytes(bucket[name].combine_chunks(), np.int64)[0]
        for name in ("hashes", "doc_ids")
    ]
