"""Tests for the toxicity classifier on unseen text. The toxic words are synthetic."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from skyledger.llm import queries
from skyledger.llm.folding import folding_table
from skyledger.llm.toxicity import ngram_buckets, score_toxicity, train_toxicity_model
from tests.comparing import collect_by_key
from tests.llm.corpora import (
    documents,
    random_text,
    rows_by_id,
    read_rows,
    table,
    with_clashing_columns,
)

_RANDOM = Random(1)
TEXTS = [
    f"{random_text(_RANDOM, 40)} {'' if n % 4 else _RANDOM.choice(['grumpkin', 'zwibbler'])} {random_text(_RANDOM, 9)}"
    for n in range(200)
]


def make_labels_df(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), toxic=pa.int32())


def get_ngram_buckets(text):
    return {
        int(bucket)
        for buckets, _ in ngram_buckets(pa.array([text]), folding_table())
        for bucket in buckets
    }


@pytest.fixture(scope="module")
def model(spark):
    labels = [(n, int(n % 4 == 0)) for n in range(200)] + [
        (0, 0),
        (0, 1),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    return train_toxicity_model(
        with_clashing_columns(documents(spark, TEXTS)),
        with_clashing_columns(make_labels_df(spark, labels)),
    )


def test_ngrams_respect_word_boundaries_and_ignore_case_and_punctuation():
    assert get_ngram_buckets("Ab, CDÉ!") == get_ngram_buckets("ab") | get_ngram_buckets(
        "cdé"
    )
    assert len(get_ngram_buckets("ab cdé")) == len(
        [" ab", "ab ", " ab ", " cd", "cdé", "dé ", " cdé", "cdé ", " cdé "]
    )


def test_features_are_scaled_by_log_count_ratios(model):
    toxic_docs, clean_docs = (
        [
            get_ngram_buckets(text)
            for n, text in enumerate(TEXTS)
            if (n % 4 == 0) == is_toxic
        ]
        for is_toxic in (True, False)
    )

    def smoothed_frequency(bucket, docs):
        return (1 + sum(bucket in doc for doc in docs)) / (1 + sum(map(len, docs)))

    assert model.ratios == pytest.approx(
        [
            np.log(
                smoothed_frequency(bucket, toxic_docs)
                / smoothed_frequency(bucket, clean_docs)
            )
            for bucket in model.buckets
        ]
    )
    assert len(get_ngram_buckets("grumpkin") & set(model.buckets)) > 30


def test_duplicate_documents_and_unmatched_labels_do_not_change_training_sample(
    spark, model
):
    corpus_df = documents(spark, [*enumerate(TEXTS), *[(0, TEXTS[0])] * 100])
    labels_df = make_labels_df(spark, [(n, int(n % 4 == 0)) for n in range(2000)])
    retrained_model = train_toxicity_model(
        corpus_df, labels_df, max_training_rows=len(TEXTS)
    )
    assert retrained_model.buckets.tolist() == model.buckets.tolist()
    assert retrained_model.ratios == pytest.approx(model.ratios)


def test_scores_edge_case_rows_misspellings_and_end_of_long_text(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, "la " * 500_000 + "zwibbler"),
        (4, "You GRUMPKINS!"),
        (4, "You GRUMPKINS!"),
        (None, "la mi"),
    ]
    scores = score_toxicity(
        with_clashing_columns(documents(spark, rows)), model
    ).collect()
    assert sorted(row.doc_id for row in scores if row.score >= 0.7) == [3, 4, 4]
    assert (len(scores), len(set(scores))) == (6, 5)
    assert 0 < dict(scores)[1] == dict(scores)[2] < 0.5


@pytest.mark.parametrize(
    ("known", "base_score"),
    [([], 1 / 2), ([(0, 0), (1, 0)], 1 / 4), ([(0, 1), (1, 0)], 1 / 2)],
)
def test_scores_fall_back_to_class_prior_without_informative_features(
    spark, known, base_score
):
    corpus_df = documents(spark, ["a text", None])
    scores_df = score_toxicity(
        corpus_df, train_toxicity_model(corpus_df, make_labels_df(spark, known))
    )
    assert collect_by_key(scores_df, "doc_id", "score") == pytest.approx(
        {0: base_score, 1: base_score}
    )


def test_handles_empty_table(spark):
    corpus_df = documents(spark, [])
    assert (
        score_toxicity(
            corpus_df, train_toxicity_model(corpus_df, make_labels_df(spark, []))
        ).count()
        == 0
    )


def test_query_detects_toxic_documents_in_held_out_set(spark, table_folders):
    predictions = rows_by_id(
        queries.toxicity_scores(spark, table_folders["sf0.1"]).toArrow(),
        "held_out",
        "predicted",
    )
    held_out = [
        row
        for row in read_rows(table_folders["sf0.1"], "labels")
        if predictions[row["doc_id"]][0]
    ]
    false_positive_rate, recall = (
        np.mean(
            [predictions[row["doc_id"]][1] for row in held_out if row["toxic"] == label]
        )
        for label in (0, 1)
    )
    assert recall > 0.88
    assert false_positive_rate < 0.01
