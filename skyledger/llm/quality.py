"""Quality selection by importance resampling (Xie et al., 2023).

The target text and the raw corpus are each modelled as a bag of hashed unigrams and bigrams. A document's
importance weight is its likelihood ratio under these two generative models. Adding Gumbel noise to the log
weights and taking the top k samples k documents without replacement, in proportion to their weights.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.execution import materialize_with_metrics
from skyledger.llm.arrays import (
    GOLDEN_GAMMA,
    split_batches_by_bytes,
    from_bytes,
    row_sums,
    word_hashes,
)
from skyledger.llm.corpus import (
    binary_labels,
    deduplicate_by_id,
    sample_labelled_documents,
    select_texts,
    exclude_documents,
)
from skyledger.llm.ranking import with_rank

BUCKET_BITS = 14

_PSEUDO_COUNT = 50
_BLOCK_BYTES = 1 << 19

# A token is a run of alphanumeric characters, of newlines, or of punctuation and symbols.
_TOKEN_CLASSES = np.array(
    [
        (
            2
            if byte == 10
            else 0 if byte <= 32 else 1 if byte > 127 or chr(byte).isalnum() else 3
        )
        for byte in range(256)
    ],
    np.uint8,
)


def select_by_quality(
    documents: DataFrame,
    labels: DataFrame,
    share: float | None = None,
    max_target_rows: int = 1_000_000,
    seed: int = 1,
) -> DataFrame:
    """Resample documents, using those with ``quality`` 1 in ``labels`` as the target; see ``importance_resample``.

    ``share`` defaults to the fraction of labelled documents that are positive, or 1 if none are labelled. The
    target model is fitted on at most ``max_target_rows`` positive documents; the raw model is fitted on all
    documents. Labels that are null or match no document are ignored.
    """
    documents = deduplicate_by_id(documents)
    labelled, metrics = materialize_with_metrics(
        binary_labels(documents, labels, "quality"), good_share=F.avg("label")
    )
    if share is None:
        share = 1.0 if metrics["good_share"] is None else metrics["good_share"]
    return _resample(
        documents,
        sample_labelled_documents(
            documents, labelled.filter("label = 1"), max_target_rows
        ),
        share,
        seed,
    )


def remove_low_quality(
    documents: DataFrame, labels: DataFrame, **options: float
) -> DataFrame:
    """Return the documents selected by ``select_by_quality``, preserving all columns."""
    return exclude_documents(
        deduplicate_by_id(documents),
        select_by_quality(documents, labels, **options).filter("NOT selected"),
    )


def importance_resample(
    documents: DataFrame, target: DataFrame, share: float, seed: int = 1
) -> DataFrame:
    """Return each ``doc_id`` with its ``log_weight``, 1-based ``draw`` order and ``selected`` flag.

    The first ``round(share * document count)`` draws are selected. ``target`` only needs a ``text`` column.
    The noise depends only on the id and the seed, so task retries are deterministic; ties go to the
    smaller id.

    Texts are not truncated. The log weight is 0 for null or empty texts, and for all texts if the target is
    empty. Rows with a null id are dropped, and duplicate ids are resolved by keeping the maximum text. Other
    columns are ignored, and empty input gives an empty result.
    """
    return _resample(deduplicate_by_id(documents), target, share, seed)


def ngram_buckets(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each token's unigram bucket, the bucket of the bigram ending at that token, and the text offsets.

    All repeated-token bigrams share bucket 0, because hashing them by word would dilute the repetition signal.
    """
    tokens, offsets = word_hashes(*from_bytes(column), _TOKEN_CLASSES)
    prev_tokens = np.roll(tokens, 1)
    prev_tokens[offsets[offsets < len(tokens)]] = 0
    shift = np.uint64(64 - BUCKET_BITS)
    bigrams = (prev_tokens * GOLDEN_GAMMA + tokens) * GOLDEN_GAMMA >> shift
    bigrams[prev_tokens == tokens] = 0
    return (tokens >> shift).view(np.int64), bigrams.view(np.int64), offsets


def log_ratios(target_counts: np.ndarray, raw_counts: np.ndarray) -> np.ndarray:
    """Compute the log ratio of target probability to raw probability for each bucket.

    Raw counts are scaled to the target total and both are smoothed with the same pseudo-count, so buckets with
    few observations have a ratio near 1.
    """
    expected = raw_counts * (target_counts.sum() / max(1, raw_counts.sum()))
    return np.log((target_counts + _PSEUDO_COUNT) / (expected + _PSEUDO_COUNT))


def _resample(
    documents: DataFrame, target: DataFrame, share: float, seed: int
) -> DataFrame:
    if not 0 <= share <= 1:
        raise ValueError(f"The share must be between 0 and 1, not {share}")
    ratios = log_ratios(_count_ngram_buckets(target), _count_ngram_buckets(documents))

    def compute_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_batches_by_bytes(batches, _BLOCK_BYTES):
            unigrams, bigrams, offsets = ngram_buckets(block["text"])
            log_weights = row_sums(
                ratios.take(unigrams) + ratios.take(bigrams), offsets
            )
            yield pa.record_batch(
                {"doc_id": block["doc_id"], "log_weight": log_weights}
            )

    weighted, metrics = materialize_with_metrics(
        select_texts(documents).mapInArrow(
            compute_weights, "doc_id bigint, log_weight double"
        ),
        documents=F.count("*"),
    )
    uniform = (
        F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 12) + 0.5
    ) / float(1 << 52)
    gumbel = -F.log(-F.log(uniform))
    ranked = with_rank(
        weighted, [(F.col("log_weight") + gumbel).desc(), "doc_id"], "rank"
    )
    return ranked.selectExpr(
        "doc_id",
        "log_weight",
        "rank + 1 AS draw",
        f"rank < {round(share * metrics['documents'])} AS selected",
    )


def _count_ngram_buckets(documents: DataFrame) -> np.ndarray:
    """Count n-grams per hash bucket. Each task emits at most one row per bucket, regardless of its input size."""
    num_buckets = 1 << BUCKET_BITS

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_buckets, np.int64)
        for block in split_batches_by_bytes(batches, _BLOCK_BYTES):
            for bucket_ids in ngram_buckets(block["text"])[:2]:
                counts += np.bincount(bucket_ids, minlength=num_buckets)
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "grams": counts[counts > 0]}
        )

    partials = documents.select(F.col("text").cast("string")).mapInArrow(
        count_ngrams, "bucket bigint, grams bigint"
    )
    totals = partials.groupBy("bucket").agg(F.expr("sum(grams) AS grams")).toArrow()
    return np.bincount(
        totals["bucket"].to_numpy(), totals["grams"].to_numpy(), minlength=num_buckets
    )
