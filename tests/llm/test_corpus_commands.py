"""CLI tests for the corpus jobs."""

import pyarrow.parquet as pq

from skyledger.llm.__main__ import main


def test_query_and_tokens_commands_cover_every_document(spark, table_folders, tmp_path):
    input_folder = table_folders["sf0.001"]
    documents_path = f"{table_folders['sf0.001']}/documents.parquet"
    assert (
        main(
            [
                "query",
                "ring_shards",
                "--tables",
                input_folder,
                "--output",
                str(tmp_path / "shards"),
            ]
        )
        == 0
    )
    assert (
        main(
            [
                "tokens",
                documents_path,
                "--end-id",
                "49407",
                "--output",
                str(tmp_path / "tokens"),
            ]
        )
        == 0
    )
    manifest_doc_count = sum(
        pq.read_table(tmp_path / "tokens" / "manifest")["documents"].to_pylist()
    )
    assert (
        pq.read_table(tmp_path / "shards").num_rows
        == manifest_doc_count
        == pq.read_table(documents_path).num_rows
    )


def test_audit_fails_when_replica_is_missing_a_file(spark, table_folders, tmp_path):
    archive = str(tmp_path / "archive")
    assert (
        main(
            [
                "archive",
                f"{table_folders['sf0.001']}/pages.parquet",
                "--output",
                archive,
            ]
        )
        == 0
    )
    assert (
        main(
            [
                "audit",
                archive,
                str(tmp_path / "absent"),
                "--output",
                str(tmp_path / "report"),
            ]
        )
        == 1
    )
