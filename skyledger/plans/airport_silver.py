"""Validates airport lists, producing a typed table, a quarantine table and a quality record per feed."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.execution import materialize, measure
from skyledger.functions.rules import passes_all_rules
from skyledger.operators.rejections import compute_validation_metrics
from skyledger.operators.validation import (
    AIRPORT_RULES,
    accept_airports,
    reject_airports,
)
from skyledger.plans.landing import landed_file_name_sql, get_landing_dir
from skyledger.plans.options import DEFAULT_OPTIONS, Options
from skyledger.plans.runs import StageRun, build_count_map
from skyledger.plans.stages import AIRPORT_BRONZE, AIRPORT_SILVER, FEED_SCHEMA
from skyledger.plans.store import Extent, Store
from skyledger.schemas import (
    AIRPORT_SCHEMA,
    RAW_AIRPORT_SCHEMA,
    create_empty_df,
    require_columns,
)
from skyledger.sources.airport_csv import (
    AIRPORT_FILE_COLUMN_COUNT,
    parse_airport_lines,
    compute_shape_metrics,
)
from skyledger.sources.lines import read_lines

# There are only 17,576 valid codes, so collect_set is cheaper than the extra shuffle of a distinct count.
_DISTINCT_CODE_COUNT_SQL = "bigint(size(collect_set(iata)))"


class AirportList(NamedTuple):
    """The accepted airports of one feed, with the checksum and row count from its quality record."""

    rows: DataFrame
    sha256: str | None
    recorded_rows: int


def get_current_airport_list(store: Store, feed_id: int) -> AirportList:
    """Return the feed's validated airport list, or an empty list with no checksum if none exists yet."""
    record = store.records(AIRPORT_SILVER).filter(F.col("feed_id") == feed_id).first()
    if record is None:
        return AirportList(create_empty_df(store.spark, AIRPORT_SCHEMA), None, 0)
    airports = store.scan(
        AIRPORT_SILVER, "airports", Extent([[]], [feed_id], [record.run_id])
    )
    return AirportList(airports, record.airport_source_sha256, record.accepted_rows)


def validate_landed_airports(
    store: Store, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Validate each feed's landed airport list, after checking the file against its manifest."""
    manifests = store.records(AIRPORT_BRONZE).filter(options.feeds())
    requested_feeds = manifests.selectExpr(
        *FEED_SCHEMA,
        "sha256 AS airport_source_sha256",
        "row_count AS input_rows",
        "snapshot_id",
        "column_count",
    )
    run = StageRun(store, AIRPORT_SILVER, requested_feeds, options)
    if not run.has_work:
        return run.commit()

    landed_lines = read_lines(
        store.spark, get_landing_dir(store, AIRPORT_BRONZE), FEED_SCHEMA
    )
    file_name_sql = f"{landed_file_name_sql('airport_source_sha256')} AS file_name"
    pending_lines = materialize(
        run.join_pending(landed_lines, file_name_sql, also_on=["file_name"]).drop(
            "file_name"
        )
    )
    raw = parse_airport_lines(pending_lines)
    rules = {
        "row_count_mismatch": "row_count = input_rows",
        "column_count_mismatch": f"bad_rows = 0 AND column_count = {AIRPORT_FILE_COLUMN_COUNT}",
        "duplicate_codes": _unique_codes_condition(options),
    }
    run.check(
        rules,
        compute_shape_metrics(pending_lines, FEED_SCHEMA),
        _count_airport_codes(accept_airports(raw)),
    )
    return _publish(run, run.stamp(raw))


def validate_airport_records(
    store: Store, raw: DataFrame, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Validate a DataFrame of raw airports as the airport list for ``options.airport_feed_id``."""
    require_columns(raw, [*RAW_AIRPORT_SCHEMA, "source_sha256"], "Raw airports")
    feed_metadata = {"feed_id": options.airport_feed_id} | measure(
        raw.select(
            "source_sha256",
            F.when(passes_all_rules(AIRPORT_RULES), F.trim("iata")).alias("iata"),
        ),
        airport_source_sha256=F.expr("coalesce(max(source_sha256), '')"),
        input_rows=F.count("*"),
        accepted_rows=F.count("iata"),
        distinct_iata_codes=F.expr(_DISTINCT_CODE_COUNT_SQL),
    )
    metadata_columns = {
        name: F.lit(value).cast(AIRPORT_SILVER.record[name])
        for name, value in feed_metadata.items()
    }
    requested_feeds = (
        store.spark.range(1, numPartitions=1).withColumns(metadata_columns).drop("id")
    )
    run = StageRun(
        store,
        AIRPORT_SILVER,
        requested_feeds,
        options,
        {"duplicate_codes": _unique_codes_condition(options)},
    )
    return _publish(run, raw.withColumns(metadata_columns))


def _unique_codes_condition(options: Options) -> str:
    return (
        "true"
        if options.allow_repeated_codes
        else "distinct_iata_codes = accepted_rows"
    )


def _count_airport_codes(airports: DataFrame) -> DataFrame:
    return airports.groupBy(*FEED_SCHEMA).agg(
        F.expr("count(*) AS accepted_rows"),
        F.expr(f"{_DISTINCT_CODE_COUNT_SQL} AS distinct_iata_codes"),
    )


def _publish(run: StageRun, raw: DataFrame) -> DataFrame:
    if run.has_work:
        stored_tables = run.write(
            {
                "airports": accept_airports(raw),
                "rejected_airports": reject_airports(raw),
            }
        )
        stored_metrics = compute_validation_metrics(
            *stored_tables.values(),
            FEED_SCHEMA,
            AIRPORT_RULES,
            f"{_DISTINCT_CODE_COUNT_SQL} AS stored_codes",
        )
        rules = {
            "stored_count_mismatch": "stored_rows = accepted_rows AND stored_rows + rejected_rows = input_rows",
            "stored_code_mismatch": "stored_codes = distinct_iata_codes",
        }
        run.check(
            rules, stored_metrics.withColumnRenamed("accepted_rows", "stored_rows")
        )
    return run.commit(
        table_rows=build_count_map(
            {"airports": "accepted_rows", "rejected_airports": "rejected_rows"}
        ),
        rejection_reason_counts=F.expr("coalesce(rejection_reason_counts, map())"),
    )
