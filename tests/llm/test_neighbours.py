"""Tests for tree-based nearest neighbour search against brute-force scoring."""

import math

import numpy as np
import pyarrow as pa
import pytest

from skyledger.llm import queries
from skyledger.llm.neighbours import TreeIndex
from tests.llm.corpora import read_rows, table, with_clashing_columns


def make_vectors_df(spark, rows):
    return table(spark, rows, vec_id=pa.int64(), embedding=pa.list_(pa.float64()))


def exact_neighbours(vectors_by_id, query_ids, k):
    ids = np.array(list(vectors_by_id))
    matrix = np.array(list(vectors_by_id.values()), float)
    top_k = {}
    for query_id in query_ids:
        scores = np.cumsum(matrix * vectors_by_id[query_id], axis=1)[:, -1]
        top_k[query_id] = [
            (ids[row], scores[row])
            for row in np.lexsort((ids, -scores))
            if ids[row] != query_id
        ][:k]
    return top_k


def to_neighbour_lists(result_df):
    neighbours = {}
    for row in result_df.orderBy("query_id", "rank").collect():
        neighbours.setdefault(row.query_id, []).append((row.vec_id, row.score))
        assert row.rank == len(neighbours[row.query_id])
    return neighbours


def recall(actual, expected):
    return np.mean(
        [
            len(set(actual[query]) & set(top_k)) / len(top_k)
            for query, top_k in expected.items()
        ]
    )


def test_clustered_vectors_with_varying_norms_meet_target_recall_in_few_leaves(spark):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(40, 24))[rng.integers(40, size=6000)] + rng.normal(
        0, 0.4, (6000, 24)
    )
    matrix *= rng.lognormal(0, 0.3, (6000, 1))
    vectors_by_id = dict(enumerate(matrix.tolist()))
    vectors_df = make_vectors_df(spark, vectors_by_id.items())
    index = TreeIndex(vectors_df, branching=8, sample_rows=2000, shard_rows=500)
    query_df = vectors_df.filter("vec_id % 10 = 0")
    calibration = index.calibrate(query_df, k=10)
    assert calibration.recall >= 0.95
    assert calibration.visits < index.leaves / 5
    actual = to_neighbour_lists(index.search(query_df, 10, visits=calibration.visits))
    assert (
        recall(actual, exact_neighbours(vectors_by_id, range(0, 6000, 10), 10)) >= 0.94
    )


def test_exhaustive_search_is_exact_with_hot_vector_across_shards(spark):
    rng = np.random.default_rng(2)
    vectors_by_id = {
        n: (
            [3.0, 0.1, 0.7]
            if n % 3 == 0
            else (rng.integers(-3, 4, 3) + [0.5, 0, 0]).tolist()
        )
        for n in range(600)
    }
    vectors_df = make_vectors_df(spark, vectors_by_id.items())
    index = TreeIndex(vectors_df, branching=3, leaf_size=8, shard_rows=32)
    actual = to_neighbour_lists(
        index.search(vectors_df.filter("vec_id % 5 = 0"), 7, visits=index.leaves)
    )
    assert actual == exact_neighbours(vectors_by_id, range(0, 600, 5), 7)


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid = {-1: [1.0, 0.0], 2: [1.0, 0.0], 3: [-1.0, 2.0], 4: [0.0, -1e30]}
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    rows = [
        *valid.items(),
        (2, [1.0, 0.0]),
        (3, [-2.0, 0.0]),
        (None, [5.0, 5.0]),
        *enumerate(invalid, start=10),
    ]
    rows = with_clashing_columns(make_vectors_df(spark, rows))
    assert to_neighbour_lists(
        TreeIndex(rows, leaf_size=1).search(rows, 20, visits=1)
    ) == exact_neighbours(valid, valid, 20)


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [1.0])]])
def test_search_returns_no_rows_without_candidates(spark, rows):
    assert (
        TreeIndex(make_vectors_df(spark, rows))
        .search(make_vectors_df(spark, [(1, [1.0])]), 3)
        .collect()
        == []
    )


def test_query_returns_exact_scores_and_meets_target_recall(spark, table_folders):
    vectors_by_id = {
        row["vec_id"]: row["embedding"]
        for row in read_rows(table_folders["sf0.1"], "embeddings")
    }
    actual = to_neighbour_lists(queries.tree_neighbours(spark, table_folders["sf0.1"]))
    exact_rankings = exact_neighbours(
        vectors_by_id,
        [vec_id for vec_id in vectors_by_id if vec_id % 20 == 0],
        len(vectors_by_id),
    )
    assert actual == {
        query: [hit for hit in ranking if hit in actual[query]]
        for query, ranking in exact_rankings.items()
    }
    assert {len(top_k) for top_k in actual.values()} == {20}
    assert (
        recall(
            actual, {query: ranking[:20] for query, ranking in exact_rankings.items()}
        )
        >= 0.95
    )
