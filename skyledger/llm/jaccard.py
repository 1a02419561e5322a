"""An exact similarity self-join on sets of word shingles, using rarest-first prefix filtering.

Two sets can only reach the threshold if their prefixes (their rarest shingles) overlap. A naive join on prefix
shingles would emit every pair in a group of duplicates once per shingle. Instead:

1. documents with identical sets are deduplicated to one representative (``shingles``),
2. sets that share a MinHash form a bucket (a "family"), which is split into bounded-size batches ("packs"),
3. families are joined on their prefix shingles, subject to the length and positional filters, and
4. one task filters and verifies each pair of packs (``set_filters``).

Each set is in exactly one pack, so each pair is verified once. Families only affect partitioning, never which
documents are linked. Shingles are compared by hashes of at least 56 bits.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.execution import materialize, materialize_with_metrics
from skyledger.graphs.stars import find_component_roots
from skyledger.llm.arrays import from_bytes
from skyledger.llm.corpus import deduplicate_by_id, select_texts, exclude_documents
from skyledger.llm.set_filters import SetBatch, find_similar_pairs, label_components
from skyledger.llm.shingles import build_shingle_sets

# Token budget per set, used to size packs.
_TOKENS_PER_SET = 512

_ROOTS_SCHEMA = "doc_id bigint, root bigint, links bigint"
_EDGE_COLUMNS = ("doc_id", "root")


class _Links(NamedTuple):
    """The concatenated sets of two packs, with their links stored as pairs of indices into those arrays."""

    doc_ids: np.ndarray
    copies: np.ndarray
    sizes: np.ndarray
    left: np.ndarray
    right: np.ndarray
    overlap: np.ndarray


class JaccardJoin:
    """Links documents whose sets of ``words``-word shingles have a Jaccard similarity of at least ``threshold``.

    Texts are tokenized in full on ASCII whitespace, with A to Z lowercased. A text shorter than ``words`` is one
    shingle; a null or blank text has an empty set and matches nothing. The threshold is inclusive. Rows with a
    null id are dropped, and duplicate ids keep the greatest text. Other columns are ignored, and empty input
    returns empty results.

    ``max_pack_size`` limits how many sets a task compares at once and does not affect the results.
    """

    def __init__(
        self,
        documents: DataFrame,
        words: int = 5,
        threshold: float = 0.8,
        max_pack_size: int = 512,
    ):
        if words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "A shingle needs at least one word, and the threshold must be in (0, 1]"
            )
        self._threshold = Fraction(threshold).limit_denominator(10**6)
        self._pack_sets = max_pack_size
        self._members, self._candidates = build_shingle_sets(
            select_texts(deduplicate_by_id(documents)), words, self._threshold
        )

    def members(self) -> DataFrame:
        """Return each ``doc_id`` with its ``representative``, the smallest id with the same non-empty set."""
        return self._members.select("doc_id", "representative")

    def pairs(self) -> DataFrame:
        """Return all linked representatives: ``left_id``, the larger ``right_id``, ``intersection`` and ``union``."""
        schema = "left_id bigint, right_id bigint, intersection bigint, union bigint"
        sets = self._packed(self._candidates.withColumn("family", F.col("min_hash")))
        return self._compare(sets, self._pack_pairs(sets), _links_to_pairs, schema)

    def classes(self, count_links: bool = True) -> DataFrame:
        """Return each ``doc_id`` with ``n_shingles``, ``component_id`` (the smallest connected id) and ``n_links``.

        Pairs are not emitted: each task returns only a count and a root per set. Counting links still requires
        verifying all of them, which is quadratic in a group of near-duplicates. If ``count_links`` is false,
        ``n_links`` is omitted and such a group takes linear time, since sets known to be connected are not compared.
        """
        sets = self._packed(self._candidates.withColumn("family", F.col("min_hash")))
        if not count_links:
            sets = self._with_large_families_connected(sets)
        local_roots = materialize(
            self._compare(sets, self._pack_pairs(sets), _links_to_roots, _ROOTS_SCHEMA)
        )
        roots = find_component_roots(
            local_roots.select("doc_id", "root").union(sets.select("doc_id", "root")),
            _EDGE_COLUMNS,
        )
        members = self._members.join(
            roots.withColumnRenamed("node", "representative"), "representative", "left"
        )
        columns = [
            "doc_id",
            "size AS n_shingles",
            "coalesce(root, representative) AS component_id",
        ]
        if not count_links:
            return members.selectExpr(*columns)
        link_counts = materialize(
            local_roots.groupBy(F.col("doc_id").alias("representative")).agg(
                F.expr("sum(links) AS links")
            )
        )
        return members.join(link_counts, "representative", "left").selectExpr(
            *columns, "copies - 1 + nvl(links, 0) AS n_links"
        )

    def _packed(self, sets: DataFrame) -> DataFrame:
        """Add the number of ``packs`` in each ``family`` and assign each set to a ``pack``."""
        num_packs = (
            F.sum(F.greatest(F.length("tokens") / (8 * _TOKENS_PER_SET), F.lit(1)))
            / self._pack_sets
        )
        families = materialize(
            sets.groupBy("family").agg(
                F.ceil(num_packs).alias("packs"), F.count("*").alias("sets")
            )
        )
        if "root" not in sets.columns:
            sets = sets.withColumn("root", F.lit(None).cast("bigint"))
        return materialize(
            sets.join(families, "family").withColumn(
                "pack", F.expr("pmod(xxhash64(doc_id), packs)")
            )
        )

    def _with_large_families_connected(self, sets: DataFrame) -> DataFrame:
        """Compare each pack of a multi-pack family with the first, and make each connected component a new family.

        Sets in a component are tagged with their ``root`` and are then compared only with other families.
        """
        large_families = sets.filter("packs > 1")
        star_pairs = large_families.selectExpr(
            "family AS family_a", "0L AS pack_a", "family AS family_b", "pack AS pack_b"
        )
        star_pairs, metrics = materialize_with_metrics(
            star_pairs.distinct(), pairs=F.count("*")
        )
        if not metrics["pairs"]:
            return sets
        roots = find_component_roots(
            self._compare(large_families, star_pairs, _links_to_roots, _ROOTS_SCHEMA),
            _EDGE_COLUMNS,
        )
        roots = roots.selectExpr("node AS doc_id", "root").union(
            roots.selectExpr("root AS doc_id", "root").distinct()
        )
        regrouped = sets.drop("root", "packs", "sets", "pack").join(
            roots, "doc_id", "left"
        )
        return self._packed(
            regrouped.withColumn(
                "family", F.expr("struct(root, if(root IS NULL, family, NULL))")
            )
        )

    def _pack_pairs(self, sets: DataFrame) -> DataFrame:
        """Return the candidate pack pairs that could contain similar sets.

        The tokens from the first shared token onward bound the overlap of two sets, and therefore the size of the
        other set. At the start of the set this is the length filter; at later positions it is the positional filter.
        """
        num = self._threshold.numerator
        denom = self._threshold.denominator
        prefixes = sets.selectExpr(
            "family",
            "packs",
            "size",
            "length(tokens) DIV 8 AS shared",
            "posexplode(prefix)",
        )
        bounds = prefixes.groupBy(F.col("col").alias("token"), "family", "packs").agg(
            F.expr("min(size) AS smallest"),
            F.expr(f"max((shared - pos) * {num + denom} DIV {num} - size) AS partner"),
        )
        bounds = materialize(bounds)
        join_expr = "a.token = b.token AND a.family < b.family AND a.smallest <= b.partner AND b.smallest <= a.partner"
        inter_family = bounds.alias("a").join(bounds.alias("b"), F.expr(join_expr))
        inter_family = inter_family.selectExpr(
            "a.family AS family_a",
            "a.packs AS packs_a",
            "b.family AS family_b",
            "b.packs AS packs_b",
        )
        intra_family = sets.filter("sets > 1 AND root IS NULL").select(
            "family", "packs", "family", "packs"
        )
        return (
            inter_family.union(intra_family)
            .distinct()
            .withColumn("pack_a", F.expr("explode(sequence(0, packs_a - 1))"))
            .repartition("family_a", "pack_a")
            .withColumn(
                "pack_b",
                F.expr(
                    "explode(sequence(if(family_a = family_b, pack_a, 0), packs_b - 1))"
                ),
            )
            .select("family_a", "pack_a", "family_b", "pack_b")
        )

    def _compare(
        self,
        sets: DataFrame,
        pack_pairs: DataFrame,
        format_links: Callable[[_Links], pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        """Join each pack pair to its sets, find their links and convert them to rows with ``format_links``."""
        threshold = self._threshold

        def compare_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for left, right in zip(batch["sets_a"], batch["sets_b"], strict=True):
                    links = _find_links(
                        left.values, right.values if right.is_valid else None, threshold
                    )
                    if len(links.left):
                        yield format_links(links)

        packs = sets.groupBy("family", "pack").agg(
            F.collect_list(F.struct("doc_id", "copies", "size", "tokens"))
        )
        for side in "ab":
            pack_pairs = pack_pairs.join(
                packs.toDF(f"family_{side}", f"pack_{side}", f"sets_{side}"),
                [f"family_{side}", f"pack_{side}"],
            )
        paired_sets = pack_pairs.selectExpr(
            "sets_a",
            "if(family_a = family_b AND pack_a = pack_b, NULL, sets_b) AS sets_b",
        )
        return paired_sets.mapInArrow(compare_partition, schema)


def remove_near_duplicates(
    documents: DataFrame, words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest id in each ``JaccardJoin`` component, preserving all columns."""
    components = JaccardJoin(documents, words, threshold).classes(count_links=False)
    return exclude_documents(
        deduplicate_by_id(documents), components.filter("doc_id != component_id")
    )


def _find_links(
    left: pa.StructArray, right: pa.StructArray | None, threshold: Fraction
) -> _Links:
    def to_set_batch(sets: pa.StructArray) -> SetBatch:
        return SetBatch(
            sets.field("size").to_numpy(), *from_bytes(sets.field("tokens"), np.int64)
        )

    sides = [left] if right is None else [left, right]
    columns = (
        np.concatenate([side.field(name).to_numpy() for side in sides])
        for name in ("doc_id", "copies", "size")
    )
    i, j, overlap = find_similar_pairs(
        to_set_batch(left), None if right is None else to_set_batch(right), threshold
    )
    return _Links(*columns, i, j if right is None else j + len(left), overlap)


def _links_to_pairs(links: _Links) -> pa.RecordBatch:
    ids = np.sort([links.doc_ids[links.left], links.doc_ids[links.right]], axis=0)
    union = links.sizes[links.left] + links.sizes[links.right] - links.overlap
    return pa.record_batch(
        {
            "left_id": ids[0],
            "right_id": ids[1],
            "intersection": links.overlap,
            "union": union,
        }
    )


def _links_to_roots(links: _Links) -> pa.RecordBatch:
    """Return each linked set's root (smallest connected id) and linked document count within this pack pair."""
    num_sets = len(links.doc_ids)
    order = np.argsort(links.doc_ids)
    rank = np.argsort(order)
    roots = links.doc_ids[order][
        label_components(num_sets, rank[links.left], rank[links.right])[rank]
    ]
    degrees = np.bincount(links.left, links.copies[links.right], num_sets)
    degrees = (
        degrees + np.bincount(links.right, links.copies[links.left], num_sets)
    ).astype(np.int64)
    is_linked = degrees > 0
    return pa.record_batch(
        {
            "doc_id": links.doc_ids[is_linked],
            "root": roots[is_linked],
            "links": degrees[is_linked],
        }
    )
