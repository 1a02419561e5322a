"""BPE encoding and decoding of whole documents. Neither needs a shuffle; see ``merges`` for the algorithm.

Token ids are stored as an array of integers or, if ``packed``, as one binary value of little-endian unsigned
32-bit integers, which Spark can hash, store and pass to Python without per-element overhead.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from skyledger.llm.arrays import (
    split_batches_by_bytes,
    from_bytes,
    lengths_to_offsets,
    to_bytes,
    to_lists,
)
from skyledger.llm.corpus import select_texts
from skyledger.llm.merges import BytePairDecoder, BytePairEncoder
from skyledger.llm.word_cache import WordCache, read_tokenizer
from skyledger.llm.workers import PerWorker

_BLOCK_BYTES = 1 << 20


def encode_documents(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    packed: bool = False,
    and_decode: bool = False,
) -> DataFrame:
    """Tokenize each row into ``doc_id``, ``n_tokens`` and ``token_ids``, matching the tokenizers library.

    No special tokens are added, but any that appear literally in the text get their ids. Texts are never truncated.
    A null or empty text has no tokens. Rows are independent, so null and duplicate ids pass through. Other
    columns are ignored, and empty input produces an empty result.

    ``and_decode`` adds the ``decoded`` column of ``decode_documents`` in the same pass, which avoids a second
    Python worker per task.
    """
    spark = documents.sparkSession
    tokenizer_config = read_tokenizer(spark, tokenizer_path)
    encoder = PerWorker.holding(spark, WordCache(BytePairEncoder(tokenizer_config)))
    decoder = (
        PerWorker.holding(spark, BytePairDecoder(tokenizer_config))
        if and_decode
        else None
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_batches_by_bytes(batches, _BLOCK_BYTES):
            ids, offsets = encoder.get().encode(block["text"])
            token_ids = id_column(ids, offsets, packed)
            encoded = pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "n_tokens": np.diff(offsets),
                    "token_ids": token_ids,
                }
            )
            yield (
                encoded.append_column("decoded", decoder.get()(ids, offsets))
                if decoder
                else encoded
            )

    schema = f"doc_id bigint, n_tokens bigint, token_ids {id_type(packed)}"
    return select_texts(documents).mapInArrow(
        encode, f"{schema}, decoded string" if decoder else schema
    )


def decode_documents(
    encoded: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Decode each row's ``token_ids``, packed or not, into a ``decoded`` column that includes special tokens.

    Null or empty ``token_ids`` decode to an empty string, null and unknown ids are skipped, and invalid UTF-8
    becomes U+FFFD. An existing ``decoded`` column is replaced and all other columns are preserved.
    """
    spark = encoded.sparkSession
    decoder = PerWorker.holding(
        spark, BytePairDecoder(read_tokenizer(spark, tokenizer_path))
    )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packed_batches = (
            batch.append_column("decoded", _packed(batch["token_ids"]))
            for batch in batches
        )
        for block in split_batches_by_bytes(packed_batches, _BLOCK_BYTES, "decoded"):
            decoded = decoder.get()(*from_bytes(block["decoded"], "<u4"))
            yield block.set_column(block.num_columns - 1, "decoded", decoded)

    encoded = encoded.drop("decoded")
    return encoded.mapInArrow(
        decode, StructType([*encoded.schema, StructField("decoded", StringType())])
    )


def id_type(packed: bool) -> str:
    """Return the Spark SQL type of a token id column."""
    return "binary" if packed else "array<int>"


def id_column(ids: np.ndarray, offsets: np.ndarray, packed: bool) -> pa.Array:
    """Convert a ragged array of token ids to a binary column if ``packed``, otherwise to a list column."""
    return (to_bytes if packed else to_lists)(ids.astype("<i4", copy=False), offsets)


def _packed(token_ids: pa.Array) -> pa.Array:
    if not pa.types.is_list(token_ids.type):
        return token_ids
    lengths = pc.list_value_length(token_ids).fill_null(0).to_numpy()
    return id_column(
        token_ids.flatten().fill_null(-1).to_numpy(),
        lengths_to_offsets(lengths),
        packed=True,
    )
