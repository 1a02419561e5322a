"""Builders for small test corpora. All texts are synthetic."""

from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

_SYLLABLES = (
    "ba be bi bo bu da de di do ka ke ki ko la le li lo ma me mi mo na ne ni no ra re ri ro sa se si tö ué"
).split()

# Names that the operators use for output or intermediate columns.
CLASHING_NAMES = (
    "count place rank position tie run kept size start end label score rule bucket pack root family n_tokens "
    "token_ids selected log_weight item_id spans shingle digest length_before leaf vector number"
).split()


def random_text(rng: Random, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def documents(spark, texts):
    """Create a DataFrame from ``(doc_id, text)`` pairs, or from plain texts with IDs assigned from 0."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return table(spark, rows, doc_id=pa.int64(), text=pa.string())


def table(spark, rows, **column_types):
    """Create a DataFrame with the given Arrow column types and three partitions."""
    return spark.createDataFrame(
        pa.Table.from_struct_array(pa.array(list(rows), pa.struct(column_types)))
    ).repartition(3)


def with_clashing_columns(df):
    return df.selectExpr(
        "*",
        *[f"'extra' AS {name}" for name in CLASHING_NAMES if name not in df.columns],
    )


def read_rows(folder, name):
    """Read a Parquet table as a list of dicts."""
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def read_document_texts(folder):
    return {row["doc_id"]: row["text"] or "" for row in read_rows(folder, "documents")}


def rows_by_id(arrow_table, *columns):
    """Map each ``doc_id`` in an Arrow table to its values for ``columns``, asserting that IDs are unique."""
    values_by_id = {
        row["doc_id"]: tuple(row[name] for name in columns)
        for row in arrow_table.to_pylist()
    }
    assert len(values_by_id) == arrow_table.num_rows
    return values_by_id
