"""Validates raw flights, producing typed flights, quarantined rows and a quality record per feed and month."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.execution import materialize
from skyledger.operators.rejections import compute_validation_metrics
from skyledger.operators.validation import (
    FLIGHT_RULES,
    classify_flights,
    get_quarantined_flights,
)
from skyledger.plans.landing import landed_file_uri
from skyledger.plans.options import DEFAULT_FEED_ID, DEFAULT_OPTIONS, Options
from skyledger.plans.runs import StageRun, build_count_map
from skyledger.plans.stages import FLIGHT_BRONZE, FLIGHT_SILVER, MONTH
from skyledger.plans.store import Store
from skyledger.schemas import PERIOD_SCHEMA, RAW_FLIGHT_SCHEMA, require_columns
from skyledger.sources.file_tasks import read_blocks
from skyledger.sources.flight_csv import (
    parse_source_columns,
    describe_blocks,
    header_rules,
    extract_record_lines,
)
from skyledger.sources.staging import staged


def filter_to_scope(raw: DataFrame, options: Options) -> DataFrame:
    """Filter raw flights to the job's scope. A missing ``feed_id`` column defaults to the requested feed."""
    require_columns(
        raw, [*PERIOD_SCHEMA, "source_sha256", *RAW_FLIGHT_SCHEMA], "Raw flights"
    )
    if "feed_id" not in raw.columns:
        feed_id = DEFAULT_FEED_ID if options.feed_id is None else options.feed_id
        raw = raw.withColumn("feed_id", F.lit(feed_id).cast("bigint"))
    return raw.filter(options.months())


def get_source_versions(raw: DataFrame) -> DataFrame:
    """Return the checksum and raw row count per feed and month. If checksums differ, use the maximum."""
    # Calling max() directly on a string column would force a sort-based aggregate.
    checksum = F.expr("array_max(collect_set(source_sha256)) AS flight_source_sha256")
    return raw.groupBy(*MONTH).agg(checksum, F.expr("count(*) AS input_rows"))


def validate_flight_records(
    store: Store,
    raw: DataFrame,
    options: Options = DEFAULT_OPTIONS,
    expected_rows: int | None = None,
) -> DataFrame:
    """Validate a table of raw flights. ``expected_rows`` is an independently known row count for each month."""
    raw = filter_to_scope(raw, options)
    run = StageRun(store, FLIGHT_SILVER, get_source_versions(raw), options)
    _check_row_count(run, expected_rows)
    return _publish(run, run.stamp(raw.select(*MONTH, *RAW_FLIGHT_SCHEMA)), options)


def validate_landed_flights(
    store: Store, options: Options = DEFAULT_OPTIONS, expected_rows: int | None = None
) -> DataFrame:
    """Validate the landed files. No data is written for a file with an invalid header or row count."""
    manifests = store.records(FLIGHT_BRONZE).filter(options.months())
    requested = manifests.selectExpr(
        *MONTH,
        "sha256 AS flight_source_sha256",
        "row_count AS input_rows",
        "size_bytes",
    )
    run = StageRun(store, FLIGHT_SILVER, requested, options)
    _check_row_count(run, expected_rows)
    if not run.pending_bytes:
        return run.commit()

    uri = landed_file_uri(store, FLIGHT_BRONZE, "flight_source_sha256")
    files = run.pending.select(
        *MONTH, "flight_source_sha256", "size_bytes", uri.alias("file_uri")
    )
    blocks = materialize(describe_blocks(_read_by_month(files)))
    headers = blocks.filter("block_start = 0")
    rules = {
        "landed_file_missing": "missing_columns IS NOT NULL",
        **header_rules(options.source_columns),
        "row_count_mismatch": "parsed_rows = input_rows",
    }
    run.check(
        rules,
        headers.select(*MONTH, "column_count", "duplicate_columns", "missing_columns"),
        blocks.groupBy(*MONTH).agg(F.expr("sum(parsed_rows) AS parsed_rows")),
    )
    if not run.has_work:
        return run.commit()

    # Carry each file's layout and checksum through the read to avoid joining them onto its lines.
    valid_files = headers.select(*files.columns, "layout").join(
        run.pending, list(MONTH), "left_semi"
    )
    return _publish(
        run,
        parse_source_columns(extract_record_lines(_read_by_month(valid_files))),
        options,
    )


def _read_by_month(files: DataFrame) -> DataFrame:
    """Read file blocks grouped by month.

    A directory scan would list one directory per feed and month, and give every task a few files from every month.
    """
    return read_blocks(files, list(PERIOD_SCHEMA), ["feed_id"])


def _check_row_count(run: StageRun, expected_rows: int | None) -> None:
    if expected_rows is not None:
        run.check({"row_count_mismatch": f"input_rows = {expected_rows:d}"})


def _write_accepted_and_rejected(
    run: StageRun, versioned_flights: DataFrame
) -> dict[str, DataFrame]:
    """Validate and write all flights in one pass. Only the few rejected rows are read back and rewritten."""
    classified = classify_flights(
        versioned_flights.select(*MONTH, *RAW_FLIGHT_SCHEMA, *run.stage.version)
    )
    with staged(
        classified, run.store.path(run.stage), ["is_rejected", *PERIOD_SCHEMA]
    ) as files:
        stored = run.write({"rejected_flights": get_quarantined_flights(files.read())})
        return stored | {
            "flights": run.store.adopt(
                run.stage, "flights", run.run_id, files.with_first("false")
            )
        }


def _publish(
    run: StageRun, versioned_flights: DataFrame, options: Options
) -> DataFrame:
    if run.has_work:
        stored = _write_accepted_and_rejected(run, versioned_flights)
        flag_counts = [
            f"count_if({flag}) AS {flag}_rows" for flag in ("cancelled", "diverted")
        ]
        metrics = compute_validation_metrics(
            stored["flights"],
            stored["rejected_flights"],
            MONTH,
            FLIGHT_RULES,
            *flag_counts,
        )
        rules = {
            "stored_count_mismatch": "accepted_rows + rejected_rows = input_rows",
            "too_many_rejected": f"rejected_rows <= {options.max_rejected_share:.12f} * input_rows",
        }
        run.check(rules, metrics)
    return run.commit(
        table_rows=build_count_map(
            {"flights": "accepted_rows", "rejected_flights": "rejected_rows"}
        ),
        rejection_reason_counts=F.expr("coalesce(rejection_reason_counts, map())"),
    )
