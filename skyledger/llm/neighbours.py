"""Approximate nearest neighbour search by inner product, using a k-means tree with calibrated recall.

Only the tree, which is fitted on a bounded sample, is broadcast. Each vector is assigned to a leaf, and consecutive
leaves are grouped into shards of bounded size. Queries traverse the tree map-side and are then shuffled to the
shards of the leaves they visit. Oversized leaves and hot shards are split, so task size does not grow with the data.
"""

import math
from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.execution import materialize
from skyledger.llm.arrays import (
    from_bytes,
    lengths_to_offsets,
    concat_ranges,
    row_numbers,
    run_starts,
    to_bytes,
    to_lists,
)
from skyledger.llm.kmeans_tree import KMeansTree
from skyledger.llm.ranking import int_array_literal
from skyledger.llm.workers import PerWorker

_QUERIES_PER_STEP = 256
_GROWTH_FACTOR = 1.1


class Calibration(NamedTuple):
    """The number of leaves to visit per query and the resulting recall on the calibration queries."""

    visits: int
    recall: float


class _ShardLayout(NamedTuple):
    """The first shard of each leaf and the number of shards the leaf spans."""

    first: np.ndarray
    count: np.ndarray


class TreeIndex:
    """A k-means tree index over the valid rows of ``vectors`` (``vec_id``, ``embedding``).

    The tree is fitted on at most ``sample_rows`` vectors, sampled by id hash. ``shard_rows`` bounds the number of
    vectors, and of queries, that one task holds at once.

    A query or candidate vector is skipped if it is null, empty or all zeros, has a null or non-finite component,
    does not have the most common dimension, or has a null id. Duplicate ids are resolved by keeping the maximum
    vector. Other columns are ignored. An empty index returns no results.
    """

    def __init__(
        self,
        vectors: DataFrame,
        branching: int = 32,
        leaf_size: int = 32,
        sample_rows: int = 65_536,
        shard_rows: int = 8192,
        seed: int = 1,
    ):
        if branching < 2 or min(leaf_size, sample_rows, shard_rows) < 1:
            raise ValueError(
                "A node needs at least two branches, and sizes must be positive"
            )
        self._shard_rows, self._seed = shard_rows, seed
        self._dimensions = (
            _filter_valid_vectors(vectors)
            .agg(F.mode(F.size("vector"), deterministic=True))
            .first()[0]
            or 1
        )
        valid_vectors = self._prepared(vectors)
        sample = _to_matrix(
            self._sample(valid_vectors, sample_rows).toArrow()["vector"],
            self._dimensions,
        )
        tree = KMeansTree(
            sample if len(sample) else np.ones((1, self._dimensions)),
            branching,
            leaf_size,
            seed,
        )
        self.leaves = tree.leaves
        self._tree = PerWorker.holding(vectors.sparkSession, tree)

        assigned = materialize(
            _assign_leaves(valid_vectors, self._tree, self._dimensions)
        )
        self._shards = _plan_shards(
            dict(assigned.groupBy("leaf").count().collect()), tree.leaves, shard_rows
        )
        first_shard, num_shards = (
            F.get(int_array_literal(values.tolist()), F.col("leaf"))
            for values in self._shards
        )
        self._vectors = assigned.withColumn(
            "shard", first_shard + F.pmod(F.xxhash64("vec_id"), num_shards)
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        target_recall: float = 0.95,
        visits: int | None = None,
    ) -> DataFrame:
        """Return each query's approximate top ``k`` neighbours, or all candidates if fewer, excluding its own id.

        Each row has ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, the exact inner product in double
        precision; ties go to the smaller id. If ``visits`` is not given, it is calibrated on these queries.
        A query visits additional leaves if needed to cover more than ``k`` vectors.
        """
        if k < 1:
            raise ValueError(f"At least one neighbour must be wanted, not {k}")
        queries = self._prepared(queries)
        candidates = self._candidates(k)
        visits = visits or self._calibrate(queries, candidates, k, target_recall).visits
        return self._search(queries, candidates, k, visits).drop("leaf")

    def calibrate(
        self, queries: DataFrame, k: int, target_recall: float = 0.95
    ) -> Calibration:
        """Increase leaf visits until a query sample reaches the target recall against a full brute-force search.

        Recall must exceed the target by two standard errors so that it generalizes to the remaining queries.
        """
        return self._calibrate(
            self._prepared(queries), self._candidates(k), k, target_recall
        )

    def _calibrate(
        self, queries: DataFrame, candidates: DataFrame, k: int, target_recall: float
    ) -> Calibration:
        sample = materialize(self._sample(queries, _QUERIES_PER_STEP))
        ground_truth = self._search(sample, candidates, k, self.leaves).groupBy(
            F.col("query_id").alias("vec_id")
        )
        ground_truth = ground_truth.agg(F.collect_list("leaf").alias("leaves")).join(
            sample, "vec_id"
        )
        tree = self._tree

        def count_visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for row in (row for batch in batches for row in batch.to_pylist()):
                leaf_ranks = np.argsort(
                    list(tree.get().best_bins(np.array(row["vector"])))
                )
                yield pa.record_batch({"needed": [leaf_ranks[row["leaves"]] + 1]})

        needed = [
            np.array(r.needed)
            for r in ground_truth.mapInArrow(
                count_visits, "needed array<bigint>"
            ).collect()
        ]
        visits = 1
        while True:
            recalls = np.array(
                [(min_visits <= visits).mean() for min_visits in needed] or [1.0]
            )
            if (
                recalls.mean() - 2 * recalls.std() / math.sqrt(len(recalls))
                >= target_recall
                or visits == self.leaves
            ):
                return Calibration(visits, float(recalls.mean()))
            visits = min(math.ceil(visits * _GROWTH_FACTOR), self.leaves)

    def _search(
        self, queries: DataFrame, candidates: DataFrame, k: int, visits: int
    ) -> DataFrame:
        probes = materialize(
            _build_probes(
                queries,
                self._tree,
                self._shards,
                self._leaf_rows(candidates),
                k,
                visits,
            )
        )
        blocks = materialize(
            probes.groupBy("shard").agg(
                F.ceil(F.count("*") / self._shard_rows).alias("blocks")
            )
        )
        salted = probes.join(blocks, "shard").withColumn(
            "block", F.expr("pmod(xxhash64(query_id), blocks)")
        )
        replicas = candidates.join(blocks, "shard").withColumn(
            "block", F.expr("explode(sequence(0, blocks - 1))")
        )
        dimensions = self._dimensions

        def search_shard(probes: pa.Table, vectors: pa.Table) -> pa.Table:
            return _nearest_in_shard(probes, vectors, k, dimensions)

        hits = (
            salted.drop("blocks")
            .groupBy("shard", "block")
            .cogroup(replicas.drop("blocks").groupBy("shard", "block"))
        )
        hits = hits.applyInArrow(
            search_shard,
            "query_id bigint, best array<struct<vec_id: bigint, score: double, leaf: int>>",
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        )
        ranked = (
            hits.selectExpr("query_id", "inline(best)")
            .withColumn("rank", rank)
            .filter(F.col("rank") <= k)
        )
        return ranked.select("query_id", "rank", "vec_id", "score", "leaf")

    def _candidates(self, k: int) -> DataFrame:
        """Keep the ``k + 1`` smallest ids per distinct vector. Duplicates tie, so the rest can never be returned."""
        duplicate_rank = F.row_number().over(
            Window.partitionBy("vector").orderBy("vec_id")
        )
        return materialize(
            self._vectors.withColumn("copy", duplicate_rank)
            .filter(F.col("copy") <= k + 1)
            .drop("copy")
        )

    def _leaf_rows(self, candidates: DataFrame) -> list[int]:
        row_counts = dict(candidates.groupBy("leaf").count().collect())
        return [row_counts.get(leaf, 0) for leaf in range(self.leaves)]

    def _prepared(self, vectors: DataFrame) -> DataFrame:
        valid_vectors = _filter_valid_vectors(vectors).filter(
            F.size("vector") == self._dimensions
        )
        return materialize(
            valid_vectors.groupBy("vec_id").agg(F.max("vector").alias("vector"))
        )

    def _sample(self, vectors: DataFrame, max_rows: int) -> DataFrame:
        """Sample the rows with the smallest id hashes, prefiltering map-side to about twice ``max_rows``."""
        uniform = F.shiftrightunsigned(
            F.xxhash64("vec_id", F.lit(self._seed)), 11
        ) / float(1 << 53)
        return (
            vectors.filter(uniform * vectors.count() < 2 * max_rows + 100)
            .orderBy(uniform, "vec_id")
            .limit(max_rows)
        )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.selectExpr(
        "CAST(vec_id AS bigint) AS vec_id", "CAST(embedding AS array<double>) AS vector"
    )
    is_finite = "forall(vector, x -> x IS NOT NULL AND abs(x) < double('Infinity'))"
    return typed.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(vector, x -> x != 0)"
    )


def _to_matrix(column: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    return pc.list_flatten(column).to_numpy().reshape(-1, dimensions)


def _assign_leaves(
    vectors: DataFrame, tree: PerWorker[KMeansTree], dimensions: int
) -> DataFrame:
    def add_leaf_column(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "leaf",
                pa.array(tree.get().leaf_of(_to_matrix(batch["vector"], dimensions))),
            )

    return vectors.mapInArrow(
        add_leaf_column, "vec_id bigint, vector array<double>, leaf int"
    )


def _plan_shards(
    leaf_sizes: dict[int, int], num_leaves: int, shard_rows: int
) -> _ShardLayout:
    """Assign leaves to shards by cumulative row count. Only leaves larger than ``shard_rows`` span several shards."""
    row_counts = np.array([leaf_sizes.get(leaf, 0) for leaf in range(num_leaves)])
    return _ShardLayout(
        lengths_to_offsets(row_counts)[:-1] // shard_rows, -(-row_counts // shard_rows)
    )


def _build_probes(
    queries: DataFrame,
    tree: PerWorker[KMeansTree],
    shards: _ShardLayout,
    leaf_sizes: list[int],
    k: int,
    visits: int,
) -> DataFrame:
    """Return one row per query and target shard, with the packed ``leaves`` to scan in that shard."""

    def select_leaves(query: np.ndarray) -> np.ndarray:
        bins = tree.get().best_bins(query)
        leaves = list(islice(bins, visits))
        num_candidates = sum(map(leaf_sizes.__getitem__, leaves))
        while num_candidates <= k and (leaf := next(bins, None)) is not None:
            leaves.append(leaf)
            num_candidates += leaf_sizes[leaf]
        return np.sort(np.array(leaves, np.int32))

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            part
            for batch in batches
            for part in pa.table(batch).to_batches(_QUERIES_PER_STEP)
        ):
            leaves_per_query = [
                select_leaves(vector.values.to_numpy()) for vector in chunk["vector"]
            ]
            leaves = np.concatenate(leaves_per_query)
            shard = concat_ranges(shards.first[leaves], shards.count[leaves])
            row = np.repeat(
                row_numbers(np.array(list(map(len, leaves_per_query)))),
                shards.count[leaves],
            )
            starts = np.flatnonzero(run_starts(row) | run_starts(shard))
            packed = to_bytes(
                np.repeat(leaves, shards.count[leaves]), np.append(starts, len(shard))
            )
            probes = chunk.take(row[starts])
            yield pa.record_batch(
                {
                    "query_id": probes["vec_id"],
                    "query": probes["vector"],
                    "shard": shard[starts],
                    "leaves": packed,
                }
            )

    # Traversal is CPU-heavy relative to the input size, so AQE must not coalesce these partitions.
    repartitioned = queries.repartition(
        int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions")), "vec_id"
    )
    return repartitioned.mapInArrow(
        route_queries,
        "query_id bigint, query array<double>, shard bigint, leaves binary",
    )


def _nearest_in_shard(
    probes: pa.Table, shard: pa.Table, k: int, dimensions: int
) -> pa.Table:
    """Return each query's top ``k`` neighbours among the leaves it visits in this shard."""
    shard = shard.sort_by("leaf")
    vectors = _to_matrix(shard["vector"], dimensions)
    queries = _to_matrix(probes["query"], dimensions)
    vec_ids = shard["vec_id"].to_numpy()
    query_ids = probes["query_id"].to_numpy()
    leaf_ids = shard["leaf"].to_numpy()
    visited = probes["leaves"].combine_chunks()
    top_k = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    for start in range(0, len(queries) if len(vectors) else 0, _QUERIES_PER_STEP):
        chunk = slice(start, start + _QUERIES_PER_STEP)
        scores = _leaf_products(queries[chunk], visited[chunk], vectors, leaf_ids)
        scores[query_ids[chunk, None] == vec_ids] = -np.inf
        rows, cols = _top_k_candidates(
            scores, k, np.abs(queries[chunk]) @ np.abs(vectors).max(axis=0)
        )
        rows += start
        # Sum in a fixed order so that floating-point rounding does not depend on a score's position in the matrix.
        exact_scores = sum(
            queries[rows, dim] * vectors[cols, dim] for dim in range(dimensions)
        )
        order = np.lexsort((vec_ids[cols], -exact_scores, rows))
        order = order[concat_ranges(0, np.bincount(rows - start)) < k]
        top_k.append((rows[order], cols[order], exact_scores[order]))
    rows, cols, exact_scores = map(np.concatenate, zip(*top_k, strict=True))
    hits = pa.record_batch(
        {"vec_id": vec_ids[cols], "score": exact_scores, "leaf": leaf_ids[cols]}
    ).to_struct_array()
    return pa.table(
        {
            "query_id": query_ids,
            "best": to_lists(
                hits, lengths_to_offsets(np.bincount(rows, minlength=len(queries)))
            ),
        }
    )


def _leaf_products(
    queries: np.ndarray, visited: pa.Array, vectors: np.ndarray, leaf_ids: np.ndarray
) -> np.ndarray:
    """Compute each query's inner products with the vectors in its visited leaves. All other scores are ``-inf``."""
    leaves, offsets = from_bytes(visited, np.int32)
    order = np.argsort(leaves, kind="stable")
    boundaries = np.flatnonzero(run_starts(leaves[order]))
    query_rows_per_leaf = np.split(row_numbers(np.diff(offsets))[order], boundaries)[1:]
    starts, ends = (
        np.searchsorted(leaf_ids, leaves[order[boundaries]], side).tolist()
        for side in ("left", "right")
    )
    scores = np.full((len(queries), len(vectors)), -np.inf)
    for rows, start, end in zip(query_rows_per_leaf, starts, ends, strict=True):
        scores[rows, start:end] = queries[rows] @ vectors[start:end].T
    return scores


def _top_k_candidates(
    scores: np.ndarray, k: int, magnitudes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of scores that may be in their row's top ``k``, allowing for rounding."""
    kth_index = max(0, scores.shape[1] - k)
    kth_best = np.partition(scores, kth_index, axis=1)[:, kth_index]
    return np.nonzero(
        (scores >= (kth_best - 1e-12 * magnitudes)[:, None]) & (scores > -np.inf)
    )
