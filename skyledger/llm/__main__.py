"""``python -m skyledger.llm``: command-line interface for corpus queries, token files and archive jobs."""

import inspect
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from skyledger.execution import materialize
from skyledger.llm import queries
from skyledger.llm.fixity import audit_fixity, build_forest
from skyledger.llm.token_files import write_token_files
from skyledger.llm.warc import write_warc
from skyledger.session import build_session, scratch_space

QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit code, which is 1 if an audit finds corruption."""
    parser = ArgumentParser(
        prog="python -m skyledger.llm",
        description="Prepare a text corpus for training.",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    query_parser, tokens_parser, archive_parser, audit_parser = subparsers = [
        commands.add_parser(
            job.__name__.lstrip("_"), help=job.__doc__, description=job.__doc__
        )
        for job in _JOBS
    ]
    for subparser, job in zip(subparsers, _JOBS, strict=True):
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--output", required=True, help="a new folder for the result"
        )
    query_parser.add_argument("name", choices=QUERIES)
    query_parser.add_argument(
        "--tables",
        required=True,
        help="the folder that holds each input table as <name>.parquet",
    )
    tokens_parser.add_argument("documents", help="a Parquet table of doc_id and text")
    tokens_parser.add_argument(
        "--end-id", type=int, required=True, help="the id that closes each document"
    )
    tokens_parser.add_argument(
        "--tokenizer",
        help="a tokenizer file (default: word_bpe_49k.json in TOKENIZER_DIR)",
    )
    tokens_parser.add_argument("--sequence-length", type=int, default=2048)
    archive_parser.add_argument(
        "pages", help="a Parquet table of page_id, url and html"
    )
    audit_parser.add_argument(
        "replicas", nargs="+", help="the folders to compare, the most trusted first"
    )

    arguments = parser.parse_args(argv)
    spark = build_session()
    with scratch_space(spark):
        return int(bool(arguments.job(spark, arguments)))


def _query(spark: SparkSession, arguments: Namespace) -> None:
    """Run a ready-made query over a folder of tables."""
    QUERIES[arguments.name](spark, arguments.tables).write.parquet(arguments.output)


def _tokens(spark: SparkSession, arguments: Namespace) -> None:
    """Write documents as Arrow files of equal-length token sequences."""
    documents = spark.read.parquet(arguments.documents)
    write_token_files(
        documents,
        arguments.output,
        arguments.end_id,
        arguments.tokenizer,
        arguments.sequence_length,
    )


def _archive(spark: SparkSession, arguments: Namespace) -> None:
    """Write web pages as WARC files."""
    write_warc(spark.read.parquet(arguments.pages), arguments.output, datetime.now(UTC))


def _audit(spark: SparkSession, arguments: Namespace) -> bool:
    """Compare replicas of a web archive, and locate any damage."""
    forest = build_forest(spark, {folder: folder for folder in arguments.replicas})
    return (
        not materialize(audit_fixity(forest), arguments.output)
        .filter("status != 'intact'")
        .isEmpty()
    )


_JOBS = (_query, _tokens, _archive, _audit)

if __name__ == "__main__":
    sys.exit(main())
