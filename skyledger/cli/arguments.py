"""The subcommands' arguments, and what counts as success in each job's report."""

from argparse import ArgumentParser, ArgumentTypeError, RawDescriptionHelpFormatter
from collections.abc import Callable, Mapping
from typing import Any

from skyledger.cli import commands
from skyledger.cli.settings import ParserWithSettings, add_settings_option
from skyledger.functions.calendar import SEASON_MONTHS
from skyledger.operators.catalog import SUMMARIES
from skyledger.operators.dashboard import REPORTS
from skyledger.operators.measures import DELAY_THRESHOLD_MINUTES
from skyledger.plans.landing import SUCCESSFUL_STATUSES
from skyledger.plans.options import DEFAULT_FEED_ID, Rerun
from skyledger.plans.runs import SUCCESSFUL_OUTCOMES
from skyledger.plans.stages import STAGES
from skyledger.queries.index import QUERIES
from skyledger.schemas import FLIGHT_FILE_COLUMN_COUNT
from skyledger.streaming.jobs import STREAMS

_IS_USABLE = "status = 'ok'"
_IS_LANDED = f"status IN {SUCCESSFUL_STATUSES}"
_IS_PUBLISHED = f"outcome IN {SUCCESSFUL_OUTCOMES}"


def build_parser(settings: Mapping[str, Any]) -> ArgumentParser:
    """The parser. Its result has the ``command`` to call, and the ``success`` condition for the rows it returns."""
    parser = ArgumentParser(
        prog="skyledger",
        description="Validated, reconciled airline punctuality analytics.",
    )
    subparsers = parser.add_subparsers(
        required=True, metavar="COMMAND", parser_class=ParserWithSettings
    )

    def add(
        command: Callable,
        *groups: Callable[[ArgumentParser], None],
        success: str | None = None,
    ) -> ArgumentParser:
        name = command.__name__.replace("_", "-")
        summary = _docstring_summary(command)
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, settings=settings
        )
        subparser.allow_abbrev = False
        subparser.set_defaults(command=command, success=success, year=None, month=None)
        for add_group in (*groups, _common):
            add_group(subparser)
        return subparser

    add(commands.try_airports, _path, success=_IS_USABLE)
    add(commands.try_flights, _path, _one_period, _source_columns, success=_IS_USABLE)
    add(
        commands.ingest_airports,
        _store,
        _one_feed,
        _download,
        _rerun,
        success=_IS_LANDED,
    )
    add(
        commands.validate_airports, _store, _any_feed, _job_rules, success=_IS_PUBLISHED
    )
    add(
        commands.ingest_flights,
        _store,
        _period,
        _deliveries,
        _rerun,
        success=_IS_LANDED,
    )
    monthly_job = (_store, _any_feed, _period, _job_rules)
    validate = add(
        commands.validate_flights, *monthly_job, _expected_rows, success=_IS_PUBLISHED
    )
    validate.add_argument(
        "--table",
        help="a Parquet table of raw flights to read instead of the landed files",
    )
    for stage in (
        commands.enrich,
        commands.publish_carriers,
        commands.publish_analytics,
        commands.load_documents,
    ):
        add(stage, *monthly_job, success=_IS_PUBLISHED)
    add(commands.run, _store, _period, _deliveries, _job_rules, success=_IS_PUBLISHED)
    add(
        commands.backfill,
        _store,
        _period,
        _deliveries,
        _job_rules,
        success="outcome = 'served'",
    )
    reissue = add(commands.reissue, *monthly_job, success=_IS_PUBLISHED)
    reissue.add_argument(
        "--table",
        required=True,
        help="a Parquet table of raw flights that holds whole months",
    )
    adopt = add(commands.adopt_airports, *monthly_job, success=_IS_PUBLISHED)
    adopt.add_argument(
        "--table",
        required=True,
        help="a Parquet table of raw airports that holds the whole list",
    )
    add(
        commands.publish_versions,
        _store,
        _one_feed,
        _period,
        _target,
        success=_IS_PUBLISHED,
    )
    add(commands.consolidate, _store, _target)

    add(commands.status, _store, _any_feed, _period)
    add(commands.verify, _store, _any_feed, _period, _some_stage, success="passed")
    add(commands.records, _store, _any_feed, _period).add_argument(
        "stage", choices=STAGES
    )
    add(commands.read, _store, _any_feed, _period).add_argument(
        "name", choices=commands.STAGE_OF_TABLE
    )
    add(commands.unused, _store)
    add(commands.dashboard, _store, _one_feed, _period, _selection)
    add(commands.choices, _store, _one_feed)
    add(commands.find, _store, _one_feed, _documents)
    add(commands.export, _store, _one_feed, _target).add_argument(
        "--year", type=int, help="default: all years"
    )
    add(commands.stream, _tables, _target, _stream)
    compact = add(commands.compact, _tables, _target)
    compact.add_argument(
        "--file-megabytes",
        type=_positive,
        default=128,
        help="the size to aim for (default: 128)",
    )
    add(commands.query, _tables, _query)

    if unknown := set(settings).difference(
        *[subparser.used_settings for subparser in subparsers.choices.values()]
    ):
        parser.error(f"unknown settings: {', '.join(sorted(unknown))}")
    return parser


def _common(parser: ArgumentParser) -> None:
    add_settings_option(parser)
    parser.add_argument(
        "--output",
        help="write the whole result to this new folder instead of showing it",
    )
    parser.add_argument(
        "--format",
        choices=("parquet", "json"),
        default="parquet",
        help="the format of --output",
    )
    parser.add_argument(
        "--rows",
        type=_positive,
        default=100,
        help="how many rows to show (default: %(default)s)",
    )
    parser.add_argument(
        "--local-cores",
        type=_positive,
        help="run on this machine, with settings for small inputs",
    )


def _store(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--store",
        required=True,
        help="the store's root, on any file system that Spark can reach",
    )


def _one_feed(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--feed",
        type=int,
        default=DEFAULT_FEED_ID,
        help="the source's number (default: %(default)s)",
    )


def _any_feed(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--feed", type=int, help="the source's number (default: all feeds)"
    )


def _period(parser: ArgumentParser) -> None:
    parser.add_argument("--year", type=int, help="default: all years")
    parser.add_argument(
        "--month",
        type=int,
        choices=range(1, 13),
        metavar="MONTH",
        help="default: all months",
    )


def _one_period(parser: ArgumentParser) -> None:
    parser.add_argument("--year", type=int, required=True)
    parser.add_argument(
        "--month", type=int, required=True, choices=range(1, 13), metavar="MONTH"
    )


def _rerun(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--rerun",
        choices=[rerun.value for rerun in Rerun],
        default=Rerun.RESUME.value,
        help="skip finished work (default), also accept another source for it, or build it all again",
    )
    parser.add_argument(
        "--dry-run",
        action="store_true",
        help="store nothing, and report new work as pending",
    )


def _job_rules(parser: ArgumentParser) -> None:
    _rerun(parser)
    _source_columns(parser)
    parser.add_argument(
        "--delay-threshold",
        type=_positive,
        default=DELAY_THRESHOLD_MINUTES,
        metavar="MINUTES",
        help="from when a flight counts as delayed (default: %(default)s)",
    )
    parser.add_argument(
        "--max-rejected-share",
        type=_share,
        default=1.0,
        help="refuse months with more bad rows",
    )
    parser.add_argument(
        "--airport-feed",
        type=int,
        default=DEFAULT_FEED_ID,
        help="the feed whose airport list is used",
    )
    parser.add_argument(
        "--allow-repeated-codes",
        action="store_true",
        help="leave repeated airport codes unmatched",
    )


def _download(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--file",
        required=True,
        help="the downloaded list: CSV with 14 fields and no header",
    )
    parser.add_argument(
        "--source-url", required=True, help="where it was downloaded from"
    )
    parser.add_argument("--license", help="the licence to note in the manifest")


def _path(parser: ArgumentParser) -> None:
    parser.add_argument("path", help="a file, or a folder of files")


def _deliveries(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--drop-folder", help="the folder that holds one YYYY-MM folder per month"
    )
    parser.add_argument(
        "--file-pattern",
        default="*.csv",
        help="the source in such a folder (default: %(default)s)",
    )
    parser.add_argument(
        "--deliveries",
        help="instead of a drop folder: a Parquet table of the files of many feeds",
    )
    parser.add_argument(
        "--feed",
        type=int,
        help=f"default: {DEFAULT_FEED_ID} for a drop folder, all feeds of a table",
    )
    _expected_rows(parser)


def _source_columns(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--source-columns",
        type=_positive,
        default=FLIGHT_FILE_COLUMN_COUNT,
        help="how many fields a flight file's header must have (default: %(default)s)",
    )


def _some_stage(parser: ArgumentParser) -> None:
    parser.add_argument("--stage", choices=STAGES, help="default: all stages")


def _expected_rows(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--expected-rows",
        type=int,
        help="an independently known number of records in the month",
    )


def _selection(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--season", choices=SEASON_MONTHS, help="applies only without --month"
    )
    parser.add_argument("--carrier", help="narrows the carrier chart")
    parser.add_argument("--airport", help="narrows the airport chart and the map")
    parser.add_argument("--route", metavar="ORIGIN|DEST", help="narrows the map")
    parser.add_argument(
        "--report",
        choices=REPORTS,
        help="give all columns of this part instead of the overview",
    )


def _documents(parser: ArgumentParser) -> None:
    parser.add_argument("collection", choices=SUMMARIES)
    parser.add_argument(
        "--where",
        default="true",
        help="a Spark SQL condition, such as 'report_year = 2025'",
    )


def _tables(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--tables",
        required=True,
        help="the folder that holds each input table as <name>.parquet",
    )


def _target(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--target", required=True, help="the folder to write the tables to"
    )


def _stream(parser: ArgumentParser) -> None:
    parser.add_argument("name", choices=STREAMS)
    parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep looking for new input, such as every '5 minutes'",
    )


def _query(parser: ArgumentParser) -> None:
    parser.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="one of the queries below"
    )
    parser.formatter_class = RawDescriptionHelpFormatter
    parser.epilog = "queries:\n" + "\n".join(
        f"  {name}: {_docstring_summary(query)}" for name, query in QUERIES.items()
    )


def _docstring_summary(function: Callable) -> str:
    return function.__doc__.splitlines()[0]


def _positive(text: str) -> int:
    if int(text) < 1:
        raise ArgumentTypeError(f"{text} is not positive")
    return int(text)


def _share(text: str) -> float:
    if not 0 <= float(text) <= 1:
        raise ArgumentTypeError(f"{text} is not between 0 and 1")
    return float(text)
