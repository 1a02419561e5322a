"""Round-trip tests for Arrow token files."""

import shutil
import zlib
from itertools import accumulate
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from skyledger.llm import queries
from skyledger.llm.token_files import (
    TokenFile,
    read_documents,
    read_sequences,
    write_token_files,
)
from tests.comparing import collect_by_key
from tests.llm.corpora import (
    documents,
    random_text,
    rows_by_id,
    read_document_texts,
    with_clashing_columns,
)

_RANDOM = Random(1)
ROWS = [
    (None, "no id"),
    (-1, None),
    (0, ""),
    (1, 'say "a"b'),
    (2, "again"),
    (2, "again"),
    (2, "other"),
    (3, random_text(_RANDOM, 5000)),
]
ROWS += [
    (doc_id, random_text(_RANDOM, _RANDOM.randint(0, 12))) for doc_id in range(4, 200)
]


@pytest.fixture(scope="module")
def encode(tokenizer_folder):
    tokenizer = Tokenizer.from_file(f"{tokenizer_folder}/word_bpe_49k.json")
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    """Write several token files, plus an orphan simulating a failed task, and return the folder and manifest."""
    folder = tmp_path_factory.mktemp("token files")
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    corpus_df = with_clashing_columns(documents(session, ROWS))
    manifest = write_token_files(
        corpus_df, str(folder), end_id=1, sequence_length=16, batch_rows=4
    )
    manifest = manifest.orderBy("part").collect()
    shutil.copy(folder / manifest[0].file, folder / "tokens-000000-lost.arrows")
    return folder, manifest


def test_round_trip_preserves_documents_and_order(spark, written, encode):
    expected = [(doc_id, encode(text)) for doc_id, text in ROWS]
    stored_rows = read_documents(spark, str(written[0])).orderBy("start").collect()
    assert [(row.doc_id, row.token_ids) for row in stored_rows] == expected
    assert [row.start + row.n_tokens for row in stored_rows] == list(
        accumulate(len(ids) for _, ids in expected)
    )


def test_fixed_length_sequences_and_masks_are_readable_with_pyarrow_and_by_index(
    spark, written, encode
):
    folder, manifest = written
    assert len(manifest) > 1
    arrow_table = pa.concat_tables(
        pa.ipc.open_stream(folder / entry.file).read_all() for entry in manifest
    )
    assert arrow_table.schema.field("input_ids").type == pa.list_(pa.uint16(), 16)
    ids, masks = (
        np.array(arrow_table[name].to_pylist())
        for name in ("input_ids", "attention_mask")
    )
    assert ids[masks].tolist() == [
        token_id for _, text in ROWS for token_id in encode(text)
    ]

    indices = [
        0,
        5,
        manifest[1].first_sequence - 1,
        manifest[1].first_sequence,
        len(ids) - 1,
    ]
    requested_df = spark.createDataFrame(
        [(index,) for index in [*indices, 5, None, -1, len(ids)]], "sequence bigint"
    )
    fetched = collect_by_key(
        read_sequences(requested_df, str(folder)),
        "sequence",
        "input_ids",
        "attention_mask",
    )
    assert fetched == {
        index: (ids[index].tolist(), masks[index].tolist()) for index in indices
    }


def test_memory_mapped_random_access_is_zero_copy(written):
    folder, (entry, *_) = written
    with pa.memory_map(str(folder / entry.file)) as source:
        mapped_buffer = source.read_buffer()
        source.seek(0)
        token_file = TokenFile(source, entry.batch_offsets, entry.batch_rows)
        arrow_table = pa.ipc.open_stream(mapped_buffer).read_all()
        for sequence in (entry.sequences - 1, 0, 9):
            ids, mask = token_file[sequence]
            assert ids.tolist() == arrow_table["input_ids"][sequence].as_py()
            assert all(
                0 <= address - mapped_buffer.address < mapped_buffer.size
                for address in (ids.ctypes.data, mask.buffers()[1].address)
            )


def test_supports_large_token_ids_and_rejects_overwrite_and_truncated_file(
    spark, tmp_path
):
    corpus_df = documents(spark, ["a a a"] * 4)
    (entry,) = write_token_files(
        corpus_df, str(tmp_path), end_id=70_000, sequence_length=4, batch_rows=1
    ).collect()
    stored_tokens = collect_by_key(
        read_documents(spark, str(tmp_path)), "start", "token_ids"
    )
    assert stored_tokens == dict.fromkeys([0, 4, 8, 12], [320] * 3 + [70_000])
    with pytest.raises(FileExistsError):
        write_token_files(corpus_df, str(tmp_path), end_id=1)
    (tmp_path / entry.file).write_bytes(
        (tmp_path / entry.file).read_bytes()[: entry.batch_offsets[2]]
    )
    with pytest.raises(PythonException, match="tokens of its manifest"):
        read_documents(spark, str(tmp_path)).collect()


def test_handles_empty_table(spark, tmp_path):
    assert (
        write_token_files(documents(spark, []), str(tmp_path), end_id=1).collect() == []
    )
    assert read_documents(spark, str(tmp_path)).collect() == []


def test_query_matches_reference_tokenizer(spark, corpus_folder, encode):
    expected, start = {}, 0
    for doc_id, text in sorted(read_document_texts(corpus_folder).items()):
        ids = encode(text)
        expected[doc_id], start = (
            start,
            len(ids),
            zlib.crc32(np.array(ids, "<u4")),
        ), start + len(ids)
    result = queries.arrow_token_files(spark, corpus_folder).toArrow()
    assert rows_by_id(result, "start", "n_tokens", "ids_crc32") == expected


def test_skewed_doc_id_is_split_across_files_in_order(
    spark, configure, encode, tmp_path
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng, folder = Random(2), str(tmp_path / "tokens")
    rows = [(7 if i % 4 else i, random_text(rng, 30)) for i in range(400)]
    manifest_df = write_token_files(documents(spark, rows), folder, end_id=1)
    assert max(entry.documents for entry in manifest_df.collect()) < len(rows) / 4
    stored_rows = sorted(
        read_documents(spark, folder).collect(), key=lambda row: row.start
    )
    assert [(row.doc_id, row.token_ids) for row in stored_rows] == [
        (n, encode(text)) for n, text in sorted(rows)
    ]
