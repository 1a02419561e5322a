"""Tests for benchmark leak detection against a reference edit distance. Items and their edits are synthetic."""

from random import Random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm import queries
from skyledger.llm.cgk import (
    WindowIndex,
    apply_random_edits,
    estimate_repetitions_for_recall,
)
from skyledger.llm.decontamination import find_leaks, leak_report, remove_contaminated
from skyledger.llm.edit_distance import best_alignment
from skyledger.llm.folding import normalize_texts, folding_table
from tests.comparing import collect_by_key
from tests.llm.corpora import (
    documents,
    random_text,
    rows_by_id,
    read_rows,
    read_document_texts,
    table,
    with_clashing_columns,
)

BENCHMARK_ITEMS = [
    random_text(Random(seed), num_words)
    for seed, num_words in enumerate([8, 12, 20, 40, 60, 300])
]


def make_benchmark_df(spark, rows):
    return table(spark, rows, item_id=pa.int64(), text=pa.string())


def min_edit_distance(pattern, text, match_substring=True):
    columns = np.arange(len(text) + 1)
    row = columns * (not match_substring)
    char_codes = np.array(list(map(ord, text)))
    for i, character in enumerate(pattern, start=1):
        row = np.append(
            i, np.minimum(row[1:] + 1, row[:-1] + (char_codes != ord(character)))
        )
        row = np.minimum.accumulate(row - columns) + columns
    return row.min() if match_substring else row[-1]


@given(st.text("abc", min_size=1, max_size=80), st.text("abc", max_size=120))
@settings(deadline=None)
def test_best_alignment_minimizes_edit_distance_over_substrings(pattern, text):
    alignment = best_alignment(pattern, text, len(pattern))
    assert (
        alignment.distance
        == min_edit_distance(pattern, text)
        == min_edit_distance(pattern, text[alignment.start : alignment.end], False)
    )
    assert (
        alignment.distance == 0
        or best_alignment(pattern, text, alignment.distance - 1) is None
    )


def test_exact_copy_collides_in_every_repetition():
    normalized = normalize_texts(
        [f"Before it, {item}, after it." for item in BENCHMARK_ITEMS], folding_table()
    )
    for seed in range(20):
        item_indices, starts = WindowIndex(
            BENCHMARK_ITEMS, seed, repetitions=1
        ).collisions(normalized.characters)
        assert set(enumerate(normalized.offsets[:-1] + len(" before it "))) <= set(
            zip(item_indices, starts, strict=True)
        )


def test_repetitions_increase_with_edit_rate_and_target_recall(caplog):
    low_edit_reps, baseline_reps, high_recall_reps = (
        estimate_repetitions_for_recall(BENCHMARK_ITEMS, *target, seed=1)
        for target in [(0.02, 0.9), (0.1, 0.9), (0.1, 0.99)]
    )
    assert low_edit_reps < baseline_reps < high_recall_reps
    assert (
        estimate_repetitions_for_recall(BENCHMARK_ITEMS, 0.4, 0.99, seed=1, most=3) == 3
    )
    assert "find only" in caplog.text


def test_meets_target_recall_with_exact_distances_at_max_edit_rate(spark):
    text_rng = Random(1)
    edit_rng = np.random.default_rng(5)
    items = [random_text(text_rng, text_rng.randint(12, 60)) for _ in range(50)]
    edited_items = [
        " ".join(apply_random_edits(items[i % 50], 0.1, edit_rng).split())
        for i in range(400)
    ]
    texts = [
        f"{random_text(text_rng, 30)} {item} {random_text(text_rng, 30)}"
        for item in edited_items
    ]
    texts += [random_text(text_rng, 400) for _ in range(200)]
    leaks = find_leaks(
        documents(spark, texts), make_benchmark_df(spark, enumerate(items))
    ).collect()
    assert len({leak.doc_id for leak in leaks}) >= 0.93 * len(edited_items)
    for leak in leaks:
        assert (leak.doc_id < 400, leak.item_id) == (True, leak.doc_id % 50)
        assert leak.edit_distance == min_edit_distance(
            items[leak.item_id], texts[leak.doc_id]
        )


def test_spans_index_original_text_regardless_of_case_and_punctuation(spark):
    uppercase_text = BENCHMARK_ITEMS[2].upper().replace(" ", "!!\n")
    cjk_text = "".join(chr(0x4E00 + 7 * n) for n in range(60))
    texts = [
        f"\U0001f6eb  «{uppercase_text}» and again {BENCHMARK_ITEMS[2]}",
        f"前言{cjk_text}后记",
        "Is it Two  plus two?",
        "two plus twofold",
    ]
    items = [(1, BENCHMARK_ITEMS[2]), (2, cjk_text), (3, "two plus"), (4, "plus two")]
    leaks = find_leaks(
        documents(spark, texts), make_benchmark_df(spark, items)
    ).collect()
    assert sorted(
        (leak.doc_id, leak.item_id, texts[leak.doc_id][leak.start : leak.end])
        for leak in leaks
    ) == [
        (0, 1, uppercase_text),
        (0, 1, BENCHMARK_ITEMS[2]),
        (1, 2, cjk_text),
        (2, 3, "Two  plus"),
        (2, 4, "plus two"),
        (3, 3, "two plus"),
    ]


def test_fuzzy_matches_short_items_and_never_matches_across_documents(spark):
    texts = [
        "ask: what is the capitol of peru",
        BENCHMARK_ITEMS[3][:100],
        BENCHMARK_ITEMS[3][100:],
    ]
    benchmark_df = make_benchmark_df(
        spark, [(1, "What is the capital of Peru?"), (2, BENCHMARK_ITEMS[3])]
    )
    single_partition_df = (
        documents(spark, texts).coalesce(1).sortWithinPartitions("doc_id")
    )
    assert collect_by_key(
        find_leaks(single_partition_df, benchmark_df),
        "doc_id",
        "item_id",
        "edit_distance",
    ) == {0: (1, 1)}


def test_handles_edge_case_rows_and_multi_block_benchmark(spark):
    long_text = f"{random_text(Random(99), 200_000)} {BENCHMARK_ITEMS[1]}"
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, BENCHMARK_ITEMS[2]),
        (4, BENCHMARK_ITEMS[2]),
        (None, BENCHMARK_ITEMS[2]),
        (5, "clean"),
    ]
    items = [
        (7, BENCHMARK_ITEMS[1]),
        (9, BENCHMARK_ITEMS[2]),
        (8, BENCHMARK_ITEMS[2]),
        (8, BENCHMARK_ITEMS[2]),
        (10, None),
        (11, ""),
        (12, "?!"),
        (None, BENCHMARK_ITEMS[3]),
    ]
    corpus_df = with_clashing_columns(documents(spark, rows))
    items = with_clashing_columns(make_benchmark_df(spark, items))
    report = collect_by_key(
        leak_report(corpus_df, items, block_characters=300),
        "doc_id",
        "contaminated",
        "n_items",
        "item_id",
    )
    assert report == dict.fromkeys([1, 2, 5], (False, 0, None)) | {
        3: (True, 1, 7),
        4: (True, 2, 8),
    }
    clean_df = remove_contaminated(corpus_df, items)
    assert (clean_df.columns, collect_by_key(clean_df, "doc_id", "text")) == (
        corpus_df.columns,
        {1: None, 2: "", 5: "clean"},
    )


def test_finds_very_long_and_repetitive_items(spark):
    items = [random_text(Random(98), 20_000), "la " * 50]
    report_df = leak_report(
        documents(spark, [f"so {items[0]}", "la " * 50_000, "la"]),
        make_benchmark_df(spark, enumerate(items)),
    )
    assert collect_by_key(report_df, "doc_id", "item_id", "edit_distance") == {
        0: (0, 0),
        1: (1, 0),
        2: (None, None),
    }


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        leak_report(
            documents(spark, []), make_benchmark_df(spark, enumerate(BENCHMARK_ITEMS))
        ).count()
        == 0
    )
    assert collect_by_key(
        leak_report(documents(spark, ["a"]), make_benchmark_df(spark, [])),
        "doc_id",
        "contaminated",
    ) == {0: False}


def test_query_flags_only_documents_containing_benchmark_items(spark, corpus_folder):
    items = [row["text"].lower() for row in read_rows(corpus_folder, "benchmark")]
    expected = {
        doc_id: (any(item in text.lower() for item in items),)
        for doc_id, text in read_document_texts(corpus_folder).items()
    }
    assert (True,) in expected.values()
    assert (
        rows_by_id(
            queries.benchmark_leaks(spark, corpus_folder).toArrow(), "contaminated"
        )
        == expected
    )
