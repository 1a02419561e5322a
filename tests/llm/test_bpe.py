"""Tests for BPE encoding and decoding against the tokenizers library. The edge-case texts are synthetic."""

import hashlib
import json
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from skyledger.llm import queries
from skyledger.llm.arrays import code_points
from skyledger.llm.bpe import decode_documents, encode_documents
from skyledger.llm.merges import BytePairDecoder, BytePairEncoder
from skyledger.llm.word_cache import WordCache, library_encoder, read_tokenizer
from tests.comparing import collect_by_key
from tests.llm.corpora import (
    documents,
    random_text,
    rows_by_id,
    read_document_texts,
    table,
    with_clashing_columns,
)

EDGE_CASE_FRAGMENTS = [
    *"a aa the ing 's 'll 1 23 . , !! - é é ̸ İ Σ ß 中 \U0001f6eb </w> <|endoftext|> <|startoftext|> <| |>".split(),
    *[
        " ",
        "  ",
        "\n",
        "\r\n",
        "\t",
        "\x00",
        "\x1c",
        "\x7f",
        "\x85",
        "\xa0",
        " ",
        "　",
        "​",
        "᠎",
    ],
]
EDGE_CASE_TEXTS = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=30
).map("".join)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def codec(request, tokenizer_folder):
    definition = Path(tokenizer_folder, request.param).read_text()
    caches = [
        WordCache(encoder(definition), capacity_bytes=20_000)
        for encoder in (BytePairEncoder, library_encoder)
    ]
    return Tokenizer.from_str(definition), caches, BytePairDecoder(definition)


def assert_matches_reference_tokenizer(codec, texts):
    tokenizer, caches, decode = codec
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    for cache in caches:
        ids, offsets = cache.encode(pa.array(texts, pa.string()))
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == expected
    assert decode(ids, offsets).to_pylist() == tokenizer.decode_batch(
        expected, skip_special_tokens=False
    )


@given(st.lists(EDGE_CASE_TEXTS, min_size=1, max_size=8))
@settings(deadline=None, max_examples=400)
def test_edge_case_texts_match_reference_tokenizer(codec, texts):
    assert_matches_reference_tokenizer(codec, texts)


def test_very_long_words_match_reference_tokenizer(codec):
    assert_matches_reference_tokenizer(
        codec,
        [
            "a" * 100_001,
            "b" + "ha" * 30_000,
            "".join(Random(1).choices("etaoinqz", k=50_000)),
        ],
    )


def test_splits_exactly_at_byte_pairs_absent_from_vocabulary(tokenizer_folder):
    definition = Path(tokenizer_folder, "word_bpe_49k.json").read_text()
    tokens = [
        token.removesuffix("</w>") for token in json.loads(definition)["model"]["vocab"]
    ]
    vocab_bigrams = {
        token[i : i + 2] for token in tokens for i in range(len(token) - 1)
    }
    encoder = BytePairEncoder(definition)
    assert {
        chr(first) + chr(second) for first, second in np.argwhere(encoder.joinable)
    } == vocab_bigrams
    assert "qz" not in vocab_bigrams
    assert encoder.forced_cuts(code_points(["theqzthe"])[0]).nonzero()[0].tolist() == [
        0,
        4,
    ]


def test_round_trip_preserves_text_of_edge_case_rows(spark, tokenizer_folder):
    rows = [
        (1, None),
        (2, ""),
        (3, random_text(Random(1), 400_000)),
        (4, " Two\n\n"),
        (4, " Two\n\n"),
        (None, "中 <|endoftext|>"),
    ]
    path = f"{tokenizer_folder}/byte_bpe_50k.json"
    encoded_df = encode_documents(with_clashing_columns(documents(spark, rows)), path)
    decoded_df = decode_documents(
        encoded_df.selectExpr("1 AS decoded", "*"), path
    ).filter("n_tokens = size(token_ids)")
    actual = map(tuple, decoded_df.select("decoded", "doc_id").collect())
    assert sorted(actual) == sorted((text or "", doc_id) for doc_id, text in rows)


def test_decode_skips_null_and_unknown_token_ids(spark):
    tokens_df = table(
        spark,
        [(1, None), (2, []), (3, [320, None, -1, 10**6, 49407])],
        doc_id=pa.int64(),
        token_ids=pa.list_(pa.int32()),
    )
    assert collect_by_key(decode_documents(tokens_df), "doc_id", "decoded") == {
        1: "",
        2: "",
        3: "a</w> <|endoftext|>",
    }


def test_handles_empty_input(spark):
    assert decode_documents(encode_documents(documents(spark, []))).collect() == []


def test_rejects_tokenizer_that_cannot_encode_words_independently(
    spark, tokenizer_folder, tmp_path
):
    definition = json.loads(Path(tokenizer_folder, "byte_bpe_50k.json").read_text())
    definition["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "prefixing.json").write_text(json.dumps(definition))
    with pytest.raises(ValueError, match="neighbouring words"):
        read_tokenizer(spark, str(tmp_path / "prefixing.json"))


def test_query_matches_reference_tokenizer(spark, corpus_folder, tokenizer_folder):
    tokenizer = Tokenizer.from_file(f"{tokenizer_folder}/word_bpe_49k.json")
    expected = {}
    for doc_id, text in read_document_texts(corpus_folder).items():
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        payloads = (
            np.array(ids, "<u4").tobytes(),
            tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        expected[doc_id] = (
            len(ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        )
    result = queries.bpe_round_trip(spark, corpus_folder).toArrow()
    assert rows_by_id(result, "n_tokens", "ids_sha256", "decoded_sha256") == expected
