"""Sharding by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Every shard has many virtual nodes on a ring of 64-bit hashes. Rows are placed in the order of their keys'
positions. Each goes clockwise to the first virtual node whose shard is not full.

All rows between two neighbouring nodes take the same way, so the overflow is worked out from one count per
such arc, whatever the number of rows. Each row then finds its shard from its rank on the ring, with
built-in functions alone.
"""

import hashlib
import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.corpus import named, unique_column_name
from skyledger.llm.ranking import int_array_literal, count_below, with_rank


class VirtualNode(NamedTuple):
    """A point on the ring."""

    position: int
    shard: int


class _Run(NamedTuple):
    """Rows that follow each other on the ring and in a shard."""

    first_rank: int
    shard: int
    first_slot: int


def assign_shards(
    rows: DataFrame,
    shards: int,
    key: str = "doc_id",
    virtual_nodes: int = 256,
    slack: float = 0.0,
) -> DataFrame:
    """Add each row's ``shard``, from 0, and its ``slot`` in that shard, from 0 and without gaps.

    With no ``slack``, the shards' row counts are at most one apart. Otherwise a shard may exceed the mean by
    that share, and fewer rows move when rows or shards are added.

    Every row is placed. Null keys share one position. Rows with the same key are ordered by a hash of their
    other values and overflow like any others, so a hot key does not fill one shard, and only rows that are equal
    throughout must pass through one task. Columns named ``shard`` or ``slot`` are replaced, all others are kept,
    and an empty table gives an empty result.
    """
    if shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "There must be at least one shard and one virtual node, and the slack cannot be negative"
        )
    nodes = build_hash_ring(shards, virtual_nodes)
    position, tie, rank, run = (
        unique_column_name(rows, name) for name in ("position", "tie", "rank", "run")
    )
    positioned = rows.withColumns(
        {position: F.xxhash64(named(key)), tie: _content_hash(rows)}
    )
    ranked = with_rank(positioned, [position, tie], rank)

    arcs = ranked.select(
        count_below([node.position for node in nodes], F.col(position)).alias("arc")
    )
    arc_rows = dict(arcs.groupBy("arc").count().collect())
    runs = _assign_arcs_to_shards(
        nodes, arc_rows, shard_capacities(sum(arc_rows.values()), shards, slack)
    )

    placed = ranked.withColumn(
        run, count_below([each.first_rank for each in runs], F.col(rank) + 1) - 1
    )
    shard = F.get(int_array_literal([each.shard for each in runs]), F.col(run)).cast(
        "int"
    )
    slot = F.get(
        int_array_literal([each.first_slot - each.first_rank for each in runs]),
        F.col(run),
    ) + F.col(rank)
    return placed.withColumns({"shard": shard, "slot": slot}).drop(
        position, tie, rank, run
    )


def build_hash_ring(shards: int, virtual_nodes: int) -> list[VirtualNode]:
    """All virtual nodes in clockwise order. Those of a shard do not depend on how many shards there are."""

    def position(shard: int, replica: int) -> int:
        return int.from_bytes(
            hashlib.sha256(f"{shard}/{replica}".encode()).digest()[:8], signed=True
        )

    return sorted(
        VirtualNode(position(shard, n), shard)
        for shard in range(shards)
        for n in range(virtual_nodes)
    )


def shard_capacities(rows: int, shards: int, slack: float) -> list[int]:
    """The most rows that each shard takes: equal shares, as far as possible, of all rows plus the slack."""
    share, rest = divmod(rows + math.ceil(rows * slack), shards)
    return [share + (shard < rest) for shard in range(shards)]


def _assign_arcs_to_shards(
    nodes: Sequence[VirtualNode], arc_rows: Mapping[int, int], capacity: Sequence[int]
) -> list[_Run]:
    """Pour the rows of each arc into the shards that follow it. Nodes once passed as full stay full."""
    runs = []
    loads = [0] * len(capacity)
    rank = 0
    node = 0
    for arc, waiting in sorted(arc_rows.items()):
        node = max(node, arc)
        while waiting:
            shard = nodes[node % len(nodes)].shard
            if taken := min(waiting, capacity[shard] - loads[shard]):
                runs.append(_Run(rank, shard, loads[shard]))
                loads[shard] += taken
                rank += taken
                waiting -= taken
            else:
                node += 1
    return runs


def _content_hash(rows: DataFrame) -> Column:
    hashable = [
        named(name)
        for name, kind in rows.dtypes
        if "map<" not in kind and "variant" not in kind
    ]
    return F.xxhash64(*hashable)
