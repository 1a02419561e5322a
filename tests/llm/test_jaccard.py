"""Tests for the Jaccard similarity join against a brute-force comparison of all pairs."""

import re
from collections import Counter
from fractions import Fraction
from itertools import combinations, product
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm import queries
from skyledger.llm.arrays import lengths_to_offsets
from skyledger.llm.jaccard import JaccardJoin, remove_near_duplicates
from skyledger.llm.set_filters import SetBatch, find_similar_pairs
from tests.comparing import assert_same_table, collect_by_key, run_sql
from tests.faults import fail_first_attempt
from tests.llm.corpora import documents, random_text, with_clashing_columns


def shingles(text, shingle_size):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def reference_similar_pairs(texts, shingle_size, threshold):
    sets = [shingles(text, shingle_size) for text in texts]
    sizes = {
        (a, b): (len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(range(len(sets)), 2)
    }
    return {
        pair: (overlap, union)
        for pair, (overlap, union) in sizes.items()
        if overlap and Fraction(overlap, union) >= threshold
    }


def reference_clusters(texts, shingle_size, edges):
    labels, degree = list(range(len(texts))), Counter(
        node for pair in edges for node in pair
    )
    for pair in edges:
        min_label, max_label = sorted(labels[node] for node in pair)
        labels = [min_label if label == max_label else label for label in labels]
    return {
        doc_id: (len(shingles(text, shingle_size)), labels[doc_id], degree[doc_id])
        for doc_id, text in enumerate(texts)
    }


def make_near_duplicate_texts():
    """Generate copies with varying edit counts, a chain of edits, exact duplicates and texts sharing a long passage."""
    rng = Random(4)

    def apply_edits(text, num_edits):
        words = text.split()
        for _ in range(num_edits):
            index = rng.randrange(len(words))
            words[index : index + rng.randint(0, 2)] = rng.choices(
                ["x", "y", random_text(rng, 1)], k=rng.randint(0, 1)
            )
        return " ".join(words)

    base_texts = [random_text(rng, num_words) for num_words in (30, 100, 150, 400)]
    passage = random_text(rng, 120)
    texts = [
        apply_edits(base, rng.randint(0, 5)) for base in base_texts for _ in range(45)
    ] + [base_texts[1].upper()] * 30
    texts.append(random_text(rng, 120))
    for _ in range(40):
        texts.append(apply_edits(texts[-1], 1))
    texts += [f"{random_text(rng, rng.randint(0, 25))}\n{passage}" for _ in range(40)]
    texts += [random_text(rng, rng.randint(0, 6)) for _ in range(40)]
    return rng.sample(texts, len(texts))


SETS = st.lists(
    st.tuples(st.sets(st.integers(0, 12), min_size=1), st.integers(0, 2)),
    min_size=1,
    max_size=8,
)


@given(
    SETS,
    st.none() | SETS,
    st.sampled_from([Fraction(1, 3), Fraction(3, 5), Fraction(17, 20), Fraction(1)]),
)
@settings(deadline=None, max_examples=300)
def test_filters_have_no_false_negatives(left, right, threshold):
    def make_batch(sets):
        sizes = [len(shared) + num_unique for shared, num_unique in sets]
        tokens = [sorted(shared) for shared, _ in sets]
        return SetBatch(
            np.array(sizes),
            np.concatenate(tokens),
            lengths_to_offsets(np.array(list(map(len, tokens)))),
        )

    pairs = (
        product(enumerate(left), enumerate(right))
        if right
        else combinations(enumerate(left), 2)
    )
    expected = [
        (i, j, len(a & b))
        for (i, (a, x)), (j, (b, y)) in pairs
        if len(a & b) >= threshold * (len(a | b) + x + y)
    ]
    assert (
        sorted(
            zip(
                *find_similar_pairs(
                    make_batch(left), right and make_batch(right), threshold
                ),
                strict=True,
            )
        )
        == expected
    )


@pytest.mark.parametrize(
    ("words", "threshold", "pack_sets"),
    [(4, "0.85", 512), (5, "0.8", 8), (1, "0.5", 16)],
)
def test_pairs_and_clusters_match_brute_force(spark, words, threshold, pack_sets):
    texts = make_near_duplicate_texts()
    edges = reference_similar_pairs(texts, words, Fraction(threshold))
    expected_clusters = reference_clusters(texts, words, edges)
    join = JaccardJoin(documents(spark, texts), words, float(threshold), pack_sets)
    assert (
        collect_by_key(
            join.classes(), "doc_id", "n_shingles", "component_id", "n_links"
        )
        == expected_clusters
    )
    assert collect_by_key(
        join.classes(count_links=False), "doc_id", "component_id"
    ) == {doc_id: row[1] for doc_id, row in expected_clusters.items()}
    representatives = set(
        collect_by_key(join.members(), "doc_id", "representative").values()
    )
    expected_pairs = {
        pair: sizes for pair, sizes in edges.items() if set(pair) <= representatives
    }
    assert (
        collect_by_key(join.pairs(), ["left_id", "right_id"], "intersection", "union")
        == expected_pairs
    )


def test_handles_edge_case_rows_threshold_boundary_and_task_retries(spark):
    words = [f"w{i}" for i in range(24)]
    long_text = random_text(Random(1), 300_000)
    rows = [
        (1, None),
        (2, None),
        (3, " \t\n"),
        (4, "A  b"),
        (-5, "a\vB"),
        (6, "a b c"),
        (7, "É b"),
        (8, "é b"),
        (None, "a b"),
    ]
    rows += [
        (10, " ".join(words[:20])),
        (11, " ".join(words[:23])),
        (11, " ".join(words[:23])),
        (11, "a lesser text"),
    ]
    rows += [(2**62, long_text), (13, f"{long_text} end")]
    corpus_df = with_clashing_columns(documents(spark, rows))
    clusters = collect_by_key(
        JaccardJoin(fail_first_attempt(corpus_df), 4, 0.85).classes(),
        "doc_id",
        "component_id",
        "n_links",
    )
    near_duplicates = {
        4: (-5, 1),
        -5: (-5, 1),
        10: (10, 1),
        11: (10, 1),
        13: (13, 1),
        2**62: (13, 1),
    }
    assert (
        clusters
        == {doc_id: (doc_id, 0) for doc_id in (1, 2, 3, 6, 7, 8)} | near_duplicates
    )
    deduped_df = remove_near_duplicates(corpus_df)
    assert (deduped_df.columns, sorted(collect_by_key(deduped_df, "doc_id"))) == (
        corpus_df.columns,
        [-5, 1, 2, 3, 6, 7, 8, 10, 13],
    )


@pytest.mark.parametrize("texts", [[], [None, ""], ["only one text here"]])
def test_handles_input_without_similar_pairs(spark, texts):
    clusters_df = JaccardJoin(documents(spark, texts)).classes()
    assert collect_by_key(
        clusters_df, "doc_id", "n_shingles", "component_id", "n_links"
    ) == reference_clusters(texts, 5, {})


def test_query_matches_reference_sql(spark, corpus_folder):
    expected = run_sql(queries.JACCARD_COMPONENTS_SQL, corpus_folder)
    assert_same_table(
        queries.jaccard_components(spark, corpus_folder).toArrow(), expected
    )
