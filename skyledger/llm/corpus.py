"""Shared transformations for DataFrames with ``doc_id`` and ``text`` columns."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.execution import broadcast_if_small, materialize_with_metrics

# Conservative size estimate for one id in a broadcast hash table.
_BYTES_PER_ID = 64


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias(
        "text"
    )


def select_texts(documents: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``doc_id``, the sanitized ``text`` and any ``extra_cols``."""
    return documents.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), sanitized_text(), *extra_cols
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def deduplicate_by_id(documents: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id``, keeping the row whose text sorts last. Rows with a null id are dropped.

    Ties are broken by a hash of the whole row, so a retried task keeps the same row. Only the ids are
    aggregated, and only rows with duplicate ids are sorted.
    """
    documents = documents.filter("doc_id IS NOT NULL")
    duplicate_ids, duplicate_count = _prepare_join_ids(
        documents.groupBy("doc_id").count().filter("count > 1")
    )
    if not duplicate_count:
        return documents
    rank_col = unique_column_name(documents, "place")
    row_hash = F.xxhash64(F.to_json(F.struct(*map(named, documents.columns))))
    ranked = documents.join(duplicate_ids, "doc_id", "left_semi").withColumn(
        rank_col,
        F.row_number().over(
            Window.partitionBy("doc_id").orderBy(F.desc("text"), row_hash)
        ),
    )
    unique_documents = documents.join(duplicate_ids, "doc_id", "left_anti")
    return align_columns(
        documents,
        unique_documents.union(ranked.filter(F.col(rank_col) == 1).drop(rank_col)),
    )


def exclude_documents(documents: DataFrame, excluded: DataFrame) -> DataFrame:
    """Drop documents whose ``doc_id`` is in ``excluded``. Texts are shuffled only if the ids cannot be broadcast."""
    ids, _ = _prepare_join_ids(excluded)
    return align_columns(documents, documents.join(ids, "doc_id", "left_anti"))


def align_columns(reference_df: DataFrame, df: DataFrame) -> DataFrame:
    """Select the columns of ``reference_df`` from ``df``, in the same order."""
    return df.select(*map(named, reference_df.columns))


def named(name: str) -> Column:
    """Reference a column by its exact name, quoted so that dots are not parsed as nested fields."""
    return F.col("`" + name.replace("`", "``") + "`")


def binary_labels(documents: DataFrame, labels: DataFrame, label_col: str) -> DataFrame:
    """Return one ``label`` per labelled document. Values other than 0 and 1 are ignored; conflicts resolve to 1."""
    parsed_labels = labels.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.col(label_col).try_cast("int").alias("label"),
    )
    resolved_labels = (
        parsed_labels.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.expr("max(label) AS label"))
    )
    return resolved_labels.join(documents, "doc_id", "left_semi")


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample at most ``max_rows`` documents by a hash of the id, returning ``doc_id``, ``text`` and ``label``.

    ``documents`` must already be deduplicated with ``deduplicate_by_id``. The row limit allows the labels to be
    broadcast, which avoids shuffling the corpus for the join.
    """
    sampled_labels = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    return select_texts(
        documents.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id"),
        "label",
    )


def _prepare_join_ids(df: DataFrame) -> tuple[DataFrame, int]:
    ids, metrics = materialize_with_metrics(df.select("doc_id"), ids=F.count("*"))
    return broadcast_if_small(ids, metrics["ids"] * _BYTES_PER_ID), metrics["ids"]
