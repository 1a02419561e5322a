"""Corpus preprocessing pipeline: quality filtering, deduplication, decontamination, secret redaction and tokenization.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. Its result is
materialized to shared storage, so losing an executor recomputes at most part of one stage.

Every stage drops rows with a null id and deduplicates by id, keeping the maximum text value. All stages except
the last preserve their input columns. Empty input produces empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.execution import apply_materialized_steps
from skyledger.llm.bpe import encode_documents
from skyledger.llm.corpus import deduplicate_by_id, unique_column_name
from skyledger.llm.credentials import redact_credentials
from skyledger.llm.decontamination import remove_contaminated
from skyledger.llm.jaccard import remove_near_duplicates
from skyledger.llm.quality import remove_low_quality
from skyledger.sources.tables import read_table


def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Importance-sample documents, keeping the same fraction as is labeled good. Null and empty texts get a neutral weight."""
    return remove_low_quality(docs, read_table(spark, sf_dir, "labels"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each cluster of exact and near duplicates. Texts with no words are always kept."""
    return remove_near_duplicates(docs, words=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, with up to 10% of it edited. Null and empty texts are kept."""
    return remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and adjust ``n_chars`` by the change in length. Clean and null texts are unchanged."""
    original_length_col = unique_column_name(docs, "length_before")
    redacted_df = redact_credentials(
        docs.withColumn(original_length_col, F.length("text"))
    )
    if "n_chars" in docs.columns:
        redacted_df = redacted_df.withColumn(
            "n_chars",
            F.col("n_chars")
            + F.zeroifnull(F.length("text") - F.col(original_length_col)),
        )
    return redacted_df.drop(original_length_col)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``n_tokens``, ``token_ids`` and a checksum of the decoded text for each document.

    Null and empty texts have no tokens.
    """
    tokenized_df = encode_documents(deduplicate_by_id(docs), and_decode=True)
    return tokenized_df.selectExpr(
        "doc_id", "n_tokens", "token_ids", "sha2(decoded, 256) AS decoded_sha256"
    )


STAGES = [
    ("quality", select_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("secrets", redact_secrets),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, deleting intermediate results once they are no longer needed."""
    steps = [partial(stage, spark, sf_dir=sf_dir) for _, stage in STAGES]
    return apply_materialized_steps(read_table(spark, sf_dir, "documents"), steps)
