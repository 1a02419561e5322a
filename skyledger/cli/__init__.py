"""The ``skyledger`` CLI. Every job is a subcommand, so each stage can be run and scheduled independently."""

import logging
import sys
from argparse import Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from skyledger.cli.arguments import build_parser
from skyledger.cli.settings import read_settings
from skyledger.session import build_session, local_settings, scratch_space


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and show or save its result. Return 1 if the job found no input or rejected any of it."""
    arguments = build_parser(read_settings(argv)).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("skyledger").setLevel(logging.INFO)
    spark = build_session(
        local_settings(arguments.local_cores) if arguments.local_cores else None
    )
    with scratch_space(spark):
        return _run(spark, arguments)


def _run(spark: SparkSession, arguments: Namespace) -> int:
    result_df = arguments.command(spark, arguments)
    if arguments.output:
        result_df.write.format(arguments.format).save(arguments.output)
    else:
        result_df.show(arguments.rows, truncate=False)
    if arguments.success and (
        error_message := _failure_message(result_df, arguments.success)
    ):
        print(f"skyledger: {error_message}", file=sys.stderr)
        return 1
    return 0


def _failure_message(report_df: DataFrame, success_condition: str) -> str | None:
    row_count, failure_count = report_df.selectExpr(
        "count(*)", f"count_if(({success_condition}) IS NOT TRUE)"
    ).first()
    if not row_count:
        return "no finished input is in scope"
    return f"{failure_count} of {row_count} did not succeed" if failure_count else None
