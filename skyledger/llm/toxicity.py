"""Toxicity scoring with a linear classifier on naive Bayes features (Wang and Manning, 2012).

Each text is represented as the set of hashed character n-grams of its words, which is robust to misspellings and
needs no language-specific word list. An n-gram's feature value is its log-count ratio: the log of its relative
frequency in toxic texts over its relative frequency in clean texts. Logistic regression is fitted on these features.
They are not standardized, so n-grams with stronger naive Bayes evidence are regularized less. Class weights are
balanced, so scores do not depend on how many clean texts are labelled.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.execution import materialize, materialize_with_metrics
from skyledger.llm.arrays import (
    GOLDEN_GAMMA,
    split_batches_by_bytes,
    distinct,
    row_numbers,
    row_sums,
    to_lists,
)
from skyledger.llm.corpus import (
    binary_labels,
    deduplicate_by_id,
    sample_labelled_documents,
    select_texts,
)
from skyledger.llm.folding import SPACE, normalize_texts, folding_table
from skyledger.llm.workers import PerWorker

NGRAM_SIZES = range(3, 11)
BUCKET_BITS = 23

# Symbols, such as emoji, can be abusive too.
_WORD_CATEGORIES = "LMNS"
_BLOCK_BYTES = 1 << 16
_BUCKETS_PER_ROW = 1 << 16


class ToxicityModel(NamedTuple):
    """Model parameters: sorted feature hash ``buckets`` with their log-count ``ratios`` and learned ``weights``."""

    buckets: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    intercept: float


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 200_000,
    max_features: int = 20_000,
    min_g_statistic: float = 10.0,
    l2_penalty: float = 1.0,
) -> ToxicityModel:
    """Train a classifier for the ``toxic`` column of ``labels`` on at most ``max_training_rows`` labelled documents.

    A G-test selects the top ``max_features`` n-grams with a statistic of at least ``min_g_statistic``. Null labels
    and labels without a matching document are ignored, and conflicting labels resolve to toxic. Documents are
    deduplicated by id, keeping the text that sorts last. If either class is missing or no features are selected,
    the model predicts the smoothed fraction of toxic labels for every text.
    """
    documents = deduplicate_by_id(documents)
    train_df, metrics = materialize_with_metrics(
        sample_labelled_documents(
            documents, binary_labels(documents, labels, "toxic"), max_training_rows
        ),
        toxic=F.expr("count_if(label = 1)"),
        clean=F.expr("count_if(label = 0)"),
    )
    class_sizes = np.array([metrics["clean"], metrics["toxic"]])
    buckets, ratios = _select_naive_bayes_features(
        train_df, class_sizes, max_features, min_g_statistic
    )
    if not len(buckets) or not class_sizes.all():
        return ToxicityModel(
            buckets,
            ratios,
            0 * ratios,
            float(np.log((metrics["toxic"] + 1) / (metrics["clean"] + 1))),
        )
    examples = materialize(_build_feature_vectors(train_df, buckets, ratios))
    class_weight = F.when(
        F.col("label") == 1, metrics["clean"] / metrics["toxic"]
    ).otherwise(1.0)
    estimator = LogisticRegression(
        regParam=l2_penalty / (2 * metrics["clean"]),
        weightCol="weight",
        standardization=False,
        maxIter=60,
    )
    model = estimator.fit(examples.withColumn("weight", class_weight))
    return ToxicityModel(buckets, ratios, model.coefficients.toArray(), model.intercept)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id`` and a toxicity ``score`` from 0 to 1, based only on its full text.

    Null or empty texts have no features and get the model's baseline score. Rows are scored independently, so
    identical texts get the same score and null or duplicate ids pass through. Other columns are ignored. Empty
    input produces an empty result.
    """
    extractor = _build_feature_extractor(documents.sparkSession, model.buckets)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        contributions = model.ratios * model.weights
        for block in split_batches_by_bytes(batches, _BLOCK_BYTES):
            features, offsets = extractor.get()(block["text"])
            log_odds = row_sums(contributions[features], offsets) + model.intercept
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "score": np.exp(-np.logaddexp(0, -log_odds)),
                }
            )

    return select_texts(documents).mapInArrow(
        score_batches, "doc_id bigint, score double"
    )


def ngram_buckets(
    texts: pa.Array, fold_table: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a ragged array of hash buckets per text for each n-gram size. Spaces may only start or end an n-gram."""
    characters, offsets, *_ = normalize_texts(texts.to_pylist(), fold_table)
    starts = np.arange(len(characters))
    hashes = characters * GOLDEN_GAMMA
    characters = np.append(characters, np.uint32(SPACE))
    for size in range(2, NGRAM_SIZES.stop):
        last_chars = characters[size - 1 :].take(starts)
        hashes = (hashes + last_chars) * GOLDEN_GAMMA
        if size in NGRAM_SIZES:
            yield (hashes >> np.uint64(64 - BUCKET_BITS)).view(
                np.int64
            ), np.searchsorted(starts, offsets)
        extendable = np.flatnonzero(last_chars != SPACE)
        starts = starts.take(extendable)
        hashes = hashes.take(extendable)


def g_statistic(doc_counts: np.ndarray, class_sizes: np.ndarray) -> np.ndarray:
    """Compute the G-test statistic of independence for each row of per-class document counts."""
    observed = np.stack([doc_counts, class_sizes - doc_counts]).astype(float)
    expected = (
        observed.sum(axis=2, keepdims=True) * class_sizes / max(1, class_sizes.sum())
    )
    ratios = np.divide(
        observed, expected, out=np.ones_like(observed), where=observed > 0
    )
    return 2 * (observed * np.log(ratios)).sum(axis=(0, 2))


def _select_naive_bayes_features(
    train_df: DataFrame,
    class_sizes: np.ndarray,
    max_features: int,
    min_g_statistic: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the selected buckets and their log-count ratios. Per-task document counts are merged by bucket range."""
    fold_table = PerWorker.holding(
        train_df.sparkSession, folding_table(_WORD_CATEGORIES)
    )

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 << BUCKET_BITS, np.int32)
        for block in split_batches_by_bytes(batches, _BLOCK_BYTES):
            buckets, offsets = _union_per_row(
                ngram_buckets(block["text"], fold_table.get()), block.num_rows
            )
            np.add.at(
                counts,
                2 * buckets + np.repeat(block["label"].to_numpy(), np.diff(offsets)),
                np.int32(1),
            )
        for part, chunk in enumerate(counts.reshape(-1, 2 * _BUCKETS_PER_ROW)):
            yield pa.record_batch(
                {
                    "part": [part],
                    "counts": [pa.compress(chunk.tobytes(), "zstd", asbytes=True)],
                }
            )

    def merge_counts(
        key: tuple[pa.Scalar], partial_counts: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((_BUCKETS_PER_ROW, 2), np.int32)
        for batch in partial_counts:
            for compressed in batch["counts"].to_pylist():
                counts += np.frombuffer(
                    pa.decompress(compressed, counts.nbytes, "zstd"), np.int32
                ).reshape(-1, 2)
        nonempty = np.flatnonzero(counts[:, 0] + counts[:, 1])
        g_stats = g_statistic(counts[nonempty], class_sizes)
        selected = nonempty[g_stats >= min_g_statistic]
        # Append a sentinel row (bucket -1) with the totals for this bucket range.
        clean, toxic = np.vstack([counts[selected], counts.sum(axis=0)]).T.copy()
        yield pa.record_batch(
            {
                "bucket": np.append(selected + key[0].as_py() * _BUCKETS_PER_ROW, -1),
                "evidence": np.append(g_stats[g_stats >= min_g_statistic], 0),
                "clean": clean,
                "toxic": toxic,
            }
        )

    by_range = train_df.mapInArrow(
        count_documents, "part bigint, counts binary"
    ).groupBy("part")
    counts = materialize(
        by_range.applyInArrow(
            merge_counts, "bucket bigint, evidence double, clean bigint, toxic bigint"
        )
    )
    log_normalizer = (
        counts.filter("bucket < 0")
        .selectExpr("nvl(ln((sum(clean) + 1) / (sum(toxic) + 1)), 0)")
        .first()[0]
    )
    top_k = (
        counts.filter("bucket >= 0")
        .orderBy(F.desc("evidence"), "bucket")
        .limit(max_features)
    )
    top_k = (
        top_k.selectExpr("bucket", "ln((toxic + 1) / (clean + 1)) AS ratio")
        .toArrow()
        .sort_by("bucket")
    )
    return top_k["bucket"].to_numpy(), top_k["ratio"].to_numpy() + log_normalizer


def _build_feature_vectors(
    train_df: DataFrame, buckets: np.ndarray, ratios: np.ndarray
) -> DataFrame:
    extractor = _build_feature_extractor(train_df.sparkSession, buckets)

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_batches_by_bytes(batches, _BLOCK_BYTES):
            features, offsets = extractor.get()(block["text"])
            sparse = {
                "type": np.zeros(block.num_rows, np.int8),
                "size": np.full(block.num_rows, len(buckets), np.int32),
                "indices": to_lists(features, offsets),
                "values": to_lists(ratios[features], offsets),
            }
            yield pa.record_batch(
                {
                    "label": block["label"],
                    "features": pa.record_batch(sparse).to_struct_array(),
                }
            )

    return train_df.mapInArrow(
        vectorize, StructType().add("label", "integer").add("features", VectorUDT())
    )


def _build_feature_extractor(
    spark: SparkSession, buckets: np.ndarray
) -> PerWorker[Callable]:
    """Build a per-worker function that maps texts to a ragged array of feature indices."""
    fold_table = folding_table(_WORD_CATEGORIES)

    def build_extractor() -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
        bucket_to_feature = np.full(
            1 << BUCKET_BITS, -1, np.min_scalar_type(-1 - len(buckets))
        )
        bucket_to_feature[buckets] = np.arange(len(buckets))

        def lookup_features(
            ngrams: np.ndarray, offsets: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            features = bucket_to_feature.take(ngrams)
            matched = np.flatnonzero(features >= 0)
            return features[matched], np.searchsorted(matched, offsets)

        return lambda texts: _union_per_row(
            (lookup_features(*ragged) for ragged in ngram_buckets(texts, fold_table)),
            len(texts),
        )

    return PerWorker(spark, build_extractor)


def _union_per_row(
    arrays: Iterable[tuple[np.ndarray, np.ndarray]], n_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values per row across several ragged arrays."""
    keys = distinct(
        np.concatenate(
            [row_numbers(np.diff(offsets)) << 32 | values for values, offsets in arrays]
        )
    )
    return keys.astype(np.int32), np.searchsorted(keys, np.arange(n_rows + 1) << 32)
