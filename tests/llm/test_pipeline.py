"""Tests for the corpus pipeline, with cases targeting each stage. The documents and the secret are synthetic."""

from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from skyledger.execution import materialize
from skyledger.session import new_workspace_path, scratch_space
from skyledger.sources.tables import read_table
from tests.comparing import collect_by_key
from tests.llm.corpora import random_text, with_clashing_columns

_RANDOM = Random(1)
ITEM = random_text(_RANDOM, 40)
TAIL = random_text(_RANDOM, 300)
TEXTS = {doc_id: random_text(_RANDOM, 300) for doc_id in range(10, 40)} | {
    1: None,
    2: "",
    3: random_text(_RANDOM, 100_000),
}
TEXTS |= {
    50: "buy buy !!! " * 300,
    51: TEXTS[10],
    52: TEXTS[11] + " more",
    53: f"{random_text(_RANDOM, 300)} {ITEM}",
}
TEXTS |= {54: f"password = made-up-value {TAIL}"}
DROPPED_IDS_BY_STAGE = {
    "quality": {50},
    "near_duplicates": {51, 52},
    "decontamination": {53},
    "secrets": set(),
    "bpe": set(),
}
REDACTED_TEXT = f"password = [REDACTED] {TAIL}"


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    input_folder = tmp_path_factory.mktemp("planted")
    rows = [*TEXTS.items(), (12, TEXTS[12]), (None, "no id")]
    corpus = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": text and "xx",
            "source": text and "test",
            "n_chars": text and len(text) or None,
        }
        for doc_id, text in rows
    ]
    tables = {
        "documents": corpus,
        "labels": [
            {"doc_id": doc_id, "quality": int(doc_id != 50)} for doc_id in TEXTS
        ],
        "benchmark": [{"item_id": 1, "text": ITEM}],
    }
    for name, table in tables.items():
        pq.write_table(pa.Table.from_pylist(table), input_folder / f"{name}.parquet")
    return str(input_folder)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_affects_only_targeted_rows_and_handles_empty_input(
    spark, folder, name, stage
):
    corpus_df = with_clashing_columns(read_table(spark, folder, "documents"))
    result_df = materialize(stage(spark, corpus_df, folder))
    assert (
        collect_by_key(result_df, "doc_id").keys()
        == TEXTS.keys() - DROPPED_IDS_BY_STAGE[name]
    )
    if name != "bpe":
        assert result_df.dtypes == corpus_df.dtypes
        changed_rows = collect_by_key(
            result_df.exceptAll(corpus_df), "doc_id", "text", "n_chars"
        )
        assert changed_rows == (
            {54: (REDACTED_TEXT, len(REDACTED_TEXT))} if name == "secrets" else {}
        )
    assert stage(spark, corpus_df.limit(0), folder).collect() == []


def test_pipeline_returns_expected_tokens_and_removes_intermediate_data(
    spark, folder, tokenizer_folder
):
    tokenizer = Tokenizer.from_file(f"{tokenizer_folder}/word_bpe_49k.json")
    expected_texts = {
        doc_id: text or "" for doc_id, text in TEXTS.items() if doc_id < 50
    } | {54: REDACTED_TEXT}
    expected = {
        doc_id: tokenizer.encode(text, add_special_tokens=False).ids
        for doc_id, text in expected_texts.items()
    }
    with scratch_space(spark):
        assert (
            collect_by_key(corpus_pipeline.run(spark, folder), "doc_id", "token_ids")
            == expected
        )
        workspace_root = Path(new_workspace_path(spark, "unused")).parent
        assert len(list(workspace_root.iterdir())) == 1
