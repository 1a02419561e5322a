"""Store token ids in Arrow stream files so data loaders can read fixed-length sequences without parsing or copying.

Documents are concatenated in ascending ``doc_id`` order, each terminated by an end-of-document token, and split
into fixed-length sequences. Each file covers one ``doc_id`` range, and only its last sequence is padded. Columns:

* ``input_ids``: a fixed-size list of 16-bit ids, or of 32-bit ids for larger vocabularies,
* ``attention_mask``: a fixed-size list of booleans, false for padding,
* ``doc_ids`` and ``doc_ends``: the documents that end in this sequence, and their exclusive end offsets.

The ``manifest`` Parquet table lists the files in order, with the byte offset of every batch. It is written
last, and each task attempt uses a unique file name, so output from failed attempts is never read.
"""

import uuid
from collections.abc import Iterator, Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from skyledger.execution import materialize
from skyledger.llm.arrays import split_batches_by_bytes, run_starts, to_lists
from skyledger.llm.bpe import id_column, id_type
from skyledger.llm.corpus import select_texts
from skyledger.llm.word_cache import WordCache, library_encoder, read_tokenizer
from skyledger.llm.workers import PerWorker
from skyledger.sources.listing import exists, qualify_path
from skyledger.sources.storage import Storage

_BLOCK_BYTES = 2 << 20
_WRITE_STATS_SCHEMA = "part int, file string, documents bigint, tokens bigint, sequences bigint, batch_rows int"
_SEQUENCES_PER_LOOKUP = 1 << 14
_BOUNDARY_CHARACTERS = 64


class _Layout(NamedTuple):
    sequence_length: int
    batch_rows: int
    dtype: type
    pad_id: int

    def schema(self) -> pa.Schema:
        return pa.schema(
            {
                "input_ids": pa.list_(
                    pa.from_numpy_dtype(self.dtype), self.sequence_length
                ),
                "attention_mask": pa.list_(pa.bool_(), self.sequence_length),
                "doc_ids": pa.list_(pa.int64()),
                "doc_ends": pa.list_(pa.int32()),
            }
        )


def write_token_files(
    documents: DataFrame,
    directory: str,
    end_id: int,
    tokenizer_path: str | None = None,
    sequence_length: int = 2048,
    batch_rows: int = 256,
    pad_id: int = 0,
) -> DataFrame:
    """Encode documents with the tokenizers library, write them to a new ``directory`` and return the manifest.

    One file is written per shuffle partition. Null or empty texts are stored as just ``end_id``, and long texts
    span multiple sequences. Null ids sort first. Rows with duplicate ids are all kept, ordered by text, and may
    span multiple files. Other columns are ignored. Empty input produces an empty manifest.
    """
    spark = documents.sparkSession
    if min(sequence_length, batch_rows) < 1 or min(end_id, pad_id) < 0:
        raise ValueError(
            "Sequences and batches cannot be empty, and ids cannot be negative"
        )
    if exists(spark, f"{directory}/manifest"):
        raise FileExistsError(f"{directory} already holds token files")
    directory, storage, tokenizer_json = (
        qualify_path(spark, directory),
        Storage.of(spark),
        read_tokenizer(spark, tokenizer_path),
    )
    max_token_id = max(
        end_id, pad_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()
    )
    layout = _Layout(
        sequence_length,
        batch_rows,
        np.uint16 if max_token_id < 1 << 16 else np.uint32,
        pad_id,
    )
    encoder = PerWorker(spark, lambda: WordCache(library_encoder(tokenizer_json)))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = split_batches_by_bytes(batches, _BLOCK_BYTES)
        if (first_block := next(blocks, None)) is None:
            return
        partition_id = TaskContext.get().partitionId()
        file_name = f"tokens-{partition_id:06d}-{uuid.uuid4().hex}.arrows"
        with storage.create(f"{directory}/{file_name}") as target:
            writer = _SequenceWriter(target, layout)
            for block in chain([first_block], blocks):
                ids, offsets = encoder.get().encode(block["text"])
                writer.add(
                    block["doc_id"],
                    np.insert(ids, offsets[1:], end_id),
                    np.diff(offsets) + 1,
                )
            entry = writer.close()
        yield pa.record_batch(
            {"part": pa.array([partition_id], pa.int32()), "file": [file_name]} | entry
        )

    # Partitioning on a text prefix lets rows with the same id span files. Full texts would bloat the range bounds.
    text_prefix = F.substring("text", 1, _BOUNDARY_CHARACTERS)
    ordered = (
        select_texts(documents)
        .repartitionByRange("doc_id", text_prefix)
        .sortWithinPartitions("doc_id", "text")
    )
    file_stats = materialize(
        ordered.mapInArrow(
            write_partition, f"{_WRITE_STATS_SCHEMA}, batch_offsets array<bigint>"
        )
    )
    preceding_parts = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    start_offsets = file_stats.select(
        "part",
        F.coalesce(F.sum("tokens").over(preceding_parts), F.lit(0)).alias(
            "first_token"
        ),
        F.coalesce(F.sum("sequences").over(preceding_parts), F.lit(0)).alias(
            "first_sequence"
        ),
    )
    encoder.release()
    return materialize(file_stats.join(start_offsets, "part"), f"{directory}/manifest")


def read_documents(
    spark: SparkSession, directory: str, packed: bool = False
) -> DataFrame:
    """Read each document's ``doc_id``, ``n_tokens`` and ``token_ids``, including the end-of-document token.

    ``start`` is the document's global token offset, excluding padding.
    """
    directory, storage = qualify_path(spark, directory), Storage.of(spark)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with storage.open(f"{directory}/{entry['file']}") as source:
                yield from _iter_document_batches(source, entry, packed)

    manifest = spark.read.parquet(f"{directory}/manifest").select(
        "part", "file", "first_token", "tokens"
    )
    partitioned = manifest.repartitionByRange(max(1, manifest.count()), "part")
    return partitioned.mapInArrow(
        read_files,
        f"doc_id bigint, start bigint, n_tokens bigint, token_ids {id_type(packed)}",
    )


def read_sequences(requested: DataFrame, directory: str) -> DataFrame:
    """Read ``input_ids`` and ``attention_mask`` for each distinct ``sequence`` index in ``requested``.

    Indices are zero-based and global across files; out-of-range indices are ignored. Only batches containing
    requested sequences are read.
    """
    spark = requested.sparkSession
    directory, storage = qualify_path(spark, directory), Storage.of(spark)

    def fetch_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            rows = np.array(entry["wanted"]) - entry["first_sequence"]
            rows = rows[(rows >= 0) & (rows < entry["sequences"])]
            with storage.open(f"{directory}/{entry['file']}") as source:
                file = TokenFile(source, entry["batch_offsets"], entry["batch_rows"])
                for row_indices in np.split(
                    rows, np.flatnonzero(run_starts(rows // file.batch_rows))
                )[1:]:
                    selected = file.batch(row_indices[0] // file.batch_rows).take(
                        row_indices % file.batch_rows
                    )
                    yield pa.record_batch(
                        {
                            "sequence": row_indices + entry["first_sequence"],
                            "input_ids": selected["input_ids"].cast(
                                pa.list_(pa.int32())
                            ),
                            "attention_mask": selected["attention_mask"].cast(
                                pa.list_(pa.bool_())
                            ),
                        }
                    )

    width = _SEQUENCES_PER_LOOKUP
    lookups = requested.groupBy(F.expr(f"sequence DIV {width} AS lookup")).agg(
        F.expr("sort_array(collect_set(CAST(sequence AS bigint))) AS wanted")
    )
    manifest = spark.read.parquet(f"{directory}/manifest").withColumn(
        "lookup",
        F.expr(
            f"explode(sequence(first_sequence DIV {width}, (first_sequence + sequences - 1) DIV {width}))"
        ),
    )
    schema = "sequence bigint, input_ids array<int>, attention_mask array<boolean>"
    return lookups.join(manifest, "lookup").mapInArrow(fetch_sequences, schema)


class TokenFile:
    """Random-access reader for an open token file, given its manifest entry. Zero-copy for memory-mapped files."""

    def __init__(
        self, source: pa.NativeFile, batch_offsets: Sequence[int], batch_rows: int
    ):
        self._source = source
        self._batch_offsets = batch_offsets
        self.batch_rows = batch_rows
        self._schema = pa.ipc.open_stream(source).schema

    def batch(self, index: int) -> pa.RecordBatch:
        """Read the record batch at ``index``."""
        self._source.seek(self._batch_offsets[index])
        messages = pa.ipc.MessageReader.open_stream(self._source)
        return pa.ipc.read_record_batch(
            next(message for message in messages if message.type != "schema"),
            self._schema,
        )

    def __getitem__(self, sequence: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return the token ids and attention mask of a sequence, indexed from the start of this file."""
        batch = self.batch(sequence // self.batch_rows)
        row = sequence % self.batch_rows
        return (
            batch["input_ids"][row].values.to_numpy(),
            batch["attention_mask"][row].values,
        )


class _SequenceWriter:
    """Packs documents into batches of fixed-length sequences, buffering at most one batch between calls."""

    def __init__(self, target: pa.NativeFile, layout: _Layout):
        self._target, self._layout = target, layout
        self._stream = pa.ipc.new_stream(target, layout.schema())
        self._ids = np.zeros(0, layout.dtype)
        self._ends = np.zeros(0, np.int64)
        self._doc_ids = pa.array([], pa.int64())
        self._documents = 0
        self._tokens = 0
        self._sequences = 0
        self._batch_offsets = []

    def add(
        self, doc_ids: pa.Array, token_ids: np.ndarray, lengths: np.ndarray
    ) -> None:
        self._ends = np.concatenate([self._ends, len(self._ids) + np.cumsum(lengths)])
        self._ids = np.concatenate([self._ids, token_ids.astype(self._layout.dtype)])
        self._doc_ids = pa.concat_arrays([self._doc_ids, doc_ids])
        tokens_per_batch = self._layout.batch_rows * self._layout.sequence_length
        while len(self._ids) >= tokens_per_batch:
            self._write_batch(tokens_per_batch)

    def close(self) -> dict[str, Sequence]:
        """Flush buffered tokens, close the stream and return the file's manifest columns."""
        if len(self._ids):
            self._write_batch(len(self._ids))
        self._stream.close()
        return {
            "documents": [self._documents],
            "tokens": [self._tokens],
            "sequences": [self._sequences],
            "batch_rows": pa.array([self._layout.batch_rows], pa.int32()),
            "batch_offsets": [self._batch_offsets],
        }

    def _write_batch(self, n_tokens: int) -> None:
        length = self._layout.sequence_length
        ids = np.pad(
            self._ids[:n_tokens],
            (0, -n_tokens % length),
            constant_values=self._layout.pad_id,
        )
        row_offsets = np.searchsorted(
            self._ends, np.arange(0, len(ids) + 1, length), side="right"
        )
        n_docs = int(row_offsets[-1])
        columns = [
            pa.FixedSizeListArray.from_arrays(pa.array(ids), length),
            pa.FixedSizeListArray.from_arrays(
                pa.array(np.repeat([True, False], [n_tokens, len(ids) - n_tokens])),
                length,
            ),
            to_lists(self._doc_ids[:n_docs], row_offsets),
            to_lists(
                ((self._ends[:n_docs] - 1) % length + 1).astype(np.int32), row_offsets
            ),
        ]
        self._batch_offsets.append(self._target.tell())
        self._stream.write_batch(pa.record_batch(columns, schema=self._layout.schema()))
        self._ids, self._ends, self._doc_ids = (
            self._ids[n_tokens:],
            self._ends[n_docs:] - n_tokens,
            self._doc_ids[n_docs:],
        )
        self._documents += n_docs
        self._tokens += n_tokens
        self._sequences += len(ids) // length


def _iter_document_batches(
    source: pa.NativeFile, entry: dict, packed: bool
) -> Iterator[pa.RecordBatch]:
    start = entry["first_token"]
    pending_ids = np.zeros(0, np.int32)
    for batch in pa.ipc.open_stream(source):
        unpadded_ids = (
            batch["input_ids"].flatten().filter(batch["attention_mask"].flatten())
        )
        ids = np.concatenate([pending_ids, unpadded_ids.to_numpy().astype(np.int32)])
        row_starts = (
            batch["doc_ends"].value_parent_indices().to_numpy()
            * batch["input_ids"].type.list_size
        )
        offsets = np.concatenate(
            [
                [0],
                len(pending_ids) + row_starts + batch["doc_ends"].flatten().to_numpy(),
            ]
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_ids"].flatten(),
                "start": start + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "token_ids": id_column(ids[: offsets[-1]], offsets, packed),
            }
        )
        start = start + offsets[-1]
        pending_ids = ids[offsets[-1] :]
    if start != entry["first_token"] + entry["tokens"]:
        raise OSError(
            f"{entry['file']} does not hold the {entry['tokens']} tokens of its manifest"
        )
