"""Converts summary rows to serving documents containing the full row, a stable id and source checksums."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.identity import document_id
from skyledger.operators.catalog import SUMMARIES
from skyledger.schemas import LINEAGE_SCHEMA

DOCUMENT_SCHEMA = {
    "document_id": "string",
    "lineage": "struct<{}>".format(
        ",".join(f"{name}:{data_type}" for name, data_type in LINEAGE_SCHEMA.items())
    ),
}


def as_documents(collection: str, summary: DataFrame) -> DataFrame:
    """Add ``document_id`` and a ``lineage`` struct of the two source checksums to summary rows."""
    document_cols = {
        "document_id": document_id(collection, SUMMARIES[collection].key),
        "lineage": F.struct(*LINEAGE_SCHEMA),
    }
    return summary.withColumns(document_cols)


def diff_documents(
    before: DataFrame, after: DataFrame, scope: DataFrame, key_cols: Iterable[str]
) -> DataFrame:
    """Compare documents before and after a load, setting ``action`` to kept, replaced, inserted or deleted.

    ``scope`` must have one row per loaded period. Non-key columns come from ``after``,
    so they are null for deleted documents.
    """
    key_cols = list(key_cols)
    action_sql = """
        CASE WHEN NOT (is_present <=> true) THEN 'deleted'
             WHEN NOT (was_present <=> true) THEN 'inserted'
             WHEN in_scope THEN 'replaced'
             ELSE 'kept'
        END"""
    return (
        after.withColumn("is_present", F.lit(True))
        .join(before.selectExpr(*key_cols, "true AS was_present"), key_cols, "full")
        .join(scope.withColumn("in_scope", F.lit(True)), scope.columns, "left")
        .withColumn("action", F.expr(action_sql))
        .drop("is_present", "was_present", "in_scope")
    )
