"""Tests for shard assignment against a sequential reference implementation."""

import re
import zlib
from bisect import bisect_left
from collections import Counter

import pytest

from skyledger.llm import queries
from skyledger.llm.sharding import assign_shards, shard_capacities, build_hash_ring
from tests.comparing import collect_by_key
from tests.llm.corpora import (
    documents,
    rows_by_id,
    read_document_texts,
    with_clashing_columns,
)


def assign_shards_sequentially(positions, num_shards, virtual_nodes, slack):
    nodes = build_hash_ring(num_shards, virtual_nodes)
    capacities = shard_capacities(len(positions), num_shards, slack)
    loads = Counter()
    assignments = {}
    for key in sorted(positions, key=positions.get):
        node_index = bisect_left([node.position for node in nodes], positions[key])
        while loads[shard := nodes[node_index % len(nodes)].shard] == capacities[shard]:
            node_index += 1
        assignments[key] = (shard, loads[shard])
        loads[shard] += 1
    return assignments


def assert_balanced_and_contiguous(assignments, num_shards):
    loads = Counter(shard for shard, _ in assignments)
    assert max(loads.values()) - min(loads[shard] for shard in range(num_shards)) <= 1
    assert sorted(assignments) == [
        (shard, slot) for shard in range(num_shards) for slot in range(loads[shard])
    ]


@pytest.mark.parametrize(
    ("keys", "shards", "virtual_nodes", "slack"),
    [(1001, 7, 16, 0), (500, 5, 1, 0.1), (3, 24, 8, 0)],
)
def test_assigns_each_key_to_first_shard_with_capacity(
    spark, configure, keys, shards, virtual_nodes, slack
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(keys).selectExpr("id AS doc_id", "xxhash64(id) AS hash")
    sharded_df = assign_shards(df, shards, virtual_nodes=virtual_nodes, slack=slack)
    assert collect_by_key(
        sharded_df, "doc_id", "shard", "slot"
    ) == assign_shards_sequentially(
        collect_by_key(df, "doc_id", "hash"), shards, virtual_nodes, slack
    )


def test_adding_a_shard_reassigns_few_rows(spark):
    df = spark.range(50_000).toDF("doc_id")
    before_df, after_df = (
        assign_shards(df, num_shards).select("doc_id", "shard")
        for num_shards in (24, 25)
    )
    assert before_df.exceptAll(after_df).count() < 2.5 * 50_000 / 25


def test_assigns_all_rows_despite_edge_cases_and_hot_key(spark):
    rows = [
        (None, None),
        (None, "a"),
        (1, ""),
        (2, "x" * 2_000_000),
        (3, "a"),
        (3, "a"),
    ]
    rows += [(4, str(n)) for n in range(30)]
    corpus_df = with_clashing_columns(documents(spark, rows)).selectExpr(
        "*", "map(1, 2) AS `a.b`", "'old' AS shard"
    )
    sharded_df = assign_shards(corpus_df, 5)
    assert sharded_df.columns == [*corpus_df.columns, "slot"]
    sharded_rows = sharded_df.collect()
    assert Counter((row.doc_id, row.text, row.rank) for row in sharded_rows) == Counter(
        (*row, "extra") for row in rows
    )
    assert_balanced_and_contiguous([(row.shard, row.slot) for row in sharded_rows], 5)


def test_handles_empty_table_and_rejects_zero_shards(spark):
    assert assign_shards(documents(spark, []), 4).collect() == []
    with pytest.raises(ValueError, match="at least one shard"):
        assign_shards(documents(spark, []), 0)


def test_query_balances_all_documents_without_python_udfs(spark, corpus_folder, capsys):
    sharded_df = queries.ring_shards(spark, corpus_folder)
    sharded_df.explain()
    assert not re.search("Python|Arrow|RDD", capsys.readouterr().out)
    result = sharded_df.toArrow()
    texts = {n: text.encode() for n, text in read_document_texts(corpus_folder).items()}
    assert rows_by_id(result, "size", "text_crc32") == {
        n: (len(text) + 8, zlib.crc32(text)) for n, text in texts.items()
    }
    assert_balanced_and_contiguous(
        list(rows_by_id(result, "shard", "slot").values()), 24
    )
