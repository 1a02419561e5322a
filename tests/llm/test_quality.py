"""Tests for importance resampling: the sampling distribution and selection of held-out documents."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from skyledger.llm import queries
from skyledger.llm.quality import (
    BUCKET_BITS,
    importance_resample,
    log_ratios,
    ngram_buckets,
    remove_low_quality,
    select_by_quality,
)
from skyledger.sources.tables import read_table
from tests.comparing import collect_by_key
from tests.llm.corpora import (
    documents,
    random_text,
    read_rows,
    table,
    with_clashing_columns,
)


def make_labels_df(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), quality=pa.int32())


def counts(text):
    return np.bincount(
        np.concatenate(ngram_buckets(pa.array([text]))[:2]), minlength=1 << BUCKET_BITS
    )


def test_log_weights_match_per_document_reference(spark):
    rng = Random(1)
    texts = [random_text(rng, rng.randint(0, 80)) + " $$$" * (i % 3) for i in range(60)]
    ratios = log_ratios(sum(map(counts, texts[::3])), sum(map(counts, texts)))
    resampled_df = importance_resample(
        documents(spark, texts), documents(spark, texts[::3]), share=0.25
    )
    assert collect_by_key(resampled_df, "doc_id", "log_weight") == pytest.approx(
        {n: counts(text) @ ratios for n, text in enumerate(texts)}
    )
    assert collect_by_key(resampled_df, "draw", "selected") == {
        draw: draw <= 15 for draw in range(1, 61)
    }


def test_sampling_follows_weights_and_is_independent_of_partitioning(spark):
    corpus_df = documents(spark, ["alpha", "beta"] * 20_000)
    target_df = documents(spark, ["alpha"] * 3000 + ["beta"] * 1000)
    sampled_ids = collect_by_key(
        importance_resample(corpus_df, target_df, share=0.05).filter("selected"),
        "draw",
        "doc_id",
    )
    # Each word yields one unigram and one bigram, so the 3:1 odds apply twice, giving 9:1.
    assert np.mean(
        [doc_id % 2 == 0 for doc_id in sampled_ids.values()]
    ) == pytest.approx(9 / 10, abs=0.03)
    assert (
        collect_by_key(
            importance_resample(corpus_df.repartition(7), target_df, 0.05).filter(
                "selected"
            ),
            "draw",
            "doc_id",
        )
        == sampled_ids
    )


def test_held_out_documents_are_filtered_by_quality(spark, table_folders):
    corpus_df, labels_df = (
        read_table(spark, table_folders["sf0.1"], name)
        for name in ("documents", "labels")
    )
    held_out_df = select_by_quality(corpus_df, labels_df.filter("doc_id % 2 = 0")).join(
        labels_df.filter("doc_id % 2 = 1"), "doc_id"
    )
    selection_rates = dict(
        held_out_df.selectExpr("quality", "int(selected) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert selection_rates[1] > 0.98
    assert selection_rates[0] < 0.08


def test_handles_edge_case_rows_and_labels(spark):
    rng = Random(2)
    rows = [(n, random_text(rng, 300)) for n in range(10, 30)] + [
        (n, "buy buy buy !!! " * 200) for n in (30, 31)
    ]
    rows += [
        (1, None),
        (2, ""),
        (3, random_text(rng, 300_000)),
        rows[0],
        (None, "no id"),
    ]
    labels = [(n, 1) for n in (3, *range(10, 20))] + [
        (30, 0),
        (30, 0),
        (31, None),
        (None, 0),
        (99, 0),
        (20, 7),
    ]
    corpus_df = with_clashing_columns(documents(spark, rows))
    labels = with_clashing_columns(make_labels_df(spark, labels))
    weights = collect_by_key(
        select_by_quality(corpus_df, labels), "doc_id", "log_weight"
    )
    assert (len(weights), weights[1], weights[2], weights[30]) == (
        25,
        0,
        0,
        weights[31],
    )
    filtered_df = remove_low_quality(corpus_df, labels)
    assert (filtered_df.columns, set(collect_by_key(filtered_df, "doc_id"))) == (
        corpus_df.columns,
        {1, 2, 3, *range(10, 30)},
    )


def test_handles_empty_tables(spark):
    assert (
        select_by_quality(
            documents(spark, []), make_labels_df(spark, [(1, 1)])
        ).collect()
        == []
    )
    unlabelled_df = select_by_quality(
        documents(spark, ["a", "b"]), make_labels_df(spark, [])
    )
    assert collect_by_key(unlabelled_df, "doc_id", "log_weight", "selected") == {
        0: (0, True),
        1: (0, True),
    }


def test_query_selection_rate_matches_positive_label_rate(spark, corpus_folder):
    selected = (
        queries.quality_resampling(spark, corpus_folder)
        .toArrow()["selected"]
        .to_pylist()
    )
    assert len(selected) == len(read_rows(corpus_folder, "documents"))
    assert np.mean(selected) == pytest.approx(
        np.mean([row["quality"] for row in read_rows(corpus_folder, "labels")]),
        abs=1e-3,
    )
