"""Queries that run each corpus operator with production settings on the tables in a folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.bpe import encode_documents
from skyledger.llm.corpus import select_texts
from skyledger.llm.credentials import credential_report
from skyledger.llm.decontamination import leak_report
from skyledger.llm.jaccard import JaccardJoin
from skyledger.llm.neighbours import TreeIndex
from skyledger.llm.quality import select_by_quality
from skyledger.llm.sharding import assign_shards
from skyledger.llm.token_files import read_documents, write_token_files
from skyledger.llm.toxicity import score_toxicity, train_toxicity_model
from skyledger.session import new_workspace_path
from skyledger.sources.tables import read_table

# DuckDB reference query for ``jaccard_components``. It compares every pair of documents that share a shingle.
JACCARD_COMPONENTS_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
        unnest(list_transform(range(1, greatest(len(words) - 2, 2)), lambda n: array_to_string(words[n:n + 3], ' ')))
            AS shingle
    FROM split
    WHERE len(words) > 0
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
    SELECT a.doc_id, b.doc_id AS partner
    FROM sized AS a JOIN sized AS b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT reached.doc_id, partner FROM reached JOIN links ON links.doc_id = other
)
SELECT doc_id, (SELECT count(*) FROM shingles WHERE shingles.doc_id = reached.doc_id) AS n_shingles,
    min(other) AS component_id, (SELECT count(*) FROM links WHERE links.doc_id = reached.doc_id) AS n_links
FROM reached
GROUP BY doc_id
"""


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether and where each document contains a benchmark item with at most 10% of its characters edited."""
    return leak_report(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )


def quality_resampling(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's importance weight and selection flag, targeting documents labelled high quality."""
    return select_by_quality(
        read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    )


def jaccard_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's connected component and degree, linking pairs with 4-word shingle Jaccard >= 0.85."""
    return JaccardJoin(
        read_table(spark, folder, "documents"), words=4, threshold=0.85
    ).classes()


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity from 0 to 1, holding out a third of the labels for evaluation."""
    held_out = F.expr("crc32(CAST(doc_id AS string)) % 3 = 1")
    documents = read_table(spark, folder, "documents")
    model = train_toxicity_model(
        documents, read_table(spark, folder, "labels").filter(~held_out)
    )
    return score_toxicity(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        F.expr("CAST(score >= 0.7D AS int) AS predicted"),
    )


def tree_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Search all vectors for the top 20 inner-product neighbours of every 20th vector, at 95% target recall."""
    vectors = read_table(spark, folder, "embeddings")
    return TreeIndex(vectors).search(vectors.filter("vec_id % 20 = 0"), k=20)


def ring_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a slot in one of 24 shards whose row counts differ by at most one.

    The record size, which includes an 8-byte length prefix, and the checksum let readers verify the shard.
    """
    records = select_texts(read_table(spark, folder, "documents")).selectExpr(
        "doc_id", "octet_length(text) + 8L AS size", "crc32(text) AS text_crc32"
    )
    return assign_shards(records, shards=24).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and checksums of its token ids and decoded text."""
    decoded = encode_documents(
        read_table(spark, folder, "documents"), packed=True, and_decode=True
    )
    return decoded.selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def arrow_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all token ids to Arrow files, read them back, and return each document's offset and checksum."""
    output_path = new_workspace_path(spark, "tokens")
    write_token_files(read_table(spark, folder, "documents"), output_path, end_id=1)
    stored = read_documents(spark, output_path, packed=True)
    return stored.selectExpr(
        "doc_id", "start", "n_tokens", "crc32(token_ids) AS ids_crc32"
    )


def linked_credentials(spark: SparkSession, folder: str) -> DataFrame:
    """Report secrets per document: counts by kind, a checksum of strong spans, and all spans as ``kind:start:end``."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    return credential_report(
        read_table(spark, folder, "documents"), whole_matches=True
    ).select(
        "doc_id",
        *map(count_spans, ("assign", "access", "hex")),
        F.sha2(format_spans(F.filter("spans", lambda span: span.strong)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
    )
