"""Lands delivered files idempotently, byte for byte, with a manifest for each.

Files are partitioned by period and feed, so a run only lists the directories of its own months. Each file is named
by its checksum, and the manifest records the original name. A complete file with no manifest is therefore known to
be correct, and a restart only needs to add the manifest. A superseding file is landed alongside the previous
version, with a newer manifest.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.execution import (
    broadcast_if_small,
    materialize,
    materialize_with_metrics,
    total_bytes,
)
from skyledger.functions.calendar import distinct_periods_agg
from skyledger.operators.deliveries import (
    classify_airport_snapshots,
    classify_flight_deliveries,
)
from skyledger.plans.options import DEFAULT_OPTIONS, Options
from skyledger.plans.stages import AIRPORT_BRONZE, FLIGHT_BRONZE, MONTH, Stage
from skyledger.plans.store import Store, new_run_id
from skyledger.sources.airport_csv import AIRPORT_FILE_COLUMN_COUNT
from skyledger.sources.deliveries import (
    fingerprint_airport_snapshots,
    fingerprint_flight_files,
)
from skyledger.sources.file_tasks import write_files
from skyledger.sources.listing import list_files, period_folders

SUCCESSFUL_STATUSES = ("ingested", "already_ingested", "pending")


def land_flight_files(
    store: Store, files: DataFrame, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Land the first valid delivery for each feed and month. Returns every delivery with its ``status``."""
    files = files.filter(options.months())
    fingerprints, metrics = materialize_with_metrics(
        fingerprint_flight_files(files), periods=distinct_periods_agg()
    )
    deliveries = classify_flight_deliveries(
        fingerprints, store.records(FLIGHT_BRONZE), options.rerun.accepts_other_source
    )
    month_dirs = period_folders(metrics["periods"])
    return _land_files(
        store,
        FLIGHT_BRONZE,
        _apply_dry_run(deliveries, options),
        files,
        "file_id",
        within=month_dirs,
    )


def land_airport_lists(
    store: Store,
    snapshots: DataFrame,
    options: Options = DEFAULT_OPTIONS,
    license_name: str | None = None,
) -> DataFrame:
    """Land the first well-formed snapshot for each feed. Returns every snapshot with its ``status``."""
    snapshots = snapshots.filter(options.feeds())
    fingerprints = materialize(fingerprint_airport_snapshots(snapshots))
    deliveries = classify_airport_snapshots(
        fingerprints, store.records(AIRPORT_BRONZE), options.rerun.accepts_other_source
    )
    metadata = {
        "column_count": F.lit(AIRPORT_FILE_COLUMN_COUNT),
        "license": F.lit(license_name).cast("string"),
    }
    return _land_files(
        store,
        AIRPORT_BRONZE,
        _apply_dry_run(deliveries, options).withColumns(metadata),
        snapshots,
        "snapshot_id",
    )


def get_monthly_outcomes(deliveries: DataFrame) -> DataFrame:
    """Return the ``outcome`` and ``problem`` for each feed and month, based on its latest delivery."""
    months = deliveries.groupBy(*MONTH).agg(
        F.expr("max_by(status, delivered_at) AS status"),
        F.expr("collect_set(status) AS statuses"),
    )
    outcome = """
        CASE WHEN problem IS NOT NULL THEN 'refused'
             WHEN array_contains(statuses, 'ingested') THEN 'written'
             WHEN array_contains(statuses, 'pending') THEN 'pending'
             ELSE 'already_written'
        END"""
    problem = f"if(status IN {SUCCESSFUL_STATUSES}, NULL, status)"
    return months.selectExpr(*MONTH, f"{problem} AS problem", f"{outcome} AS outcome")


def get_landing_dir(store: Store, stage: Stage) -> str:
    """Return the root directory of a landing stage's files, which has one ``name=value`` level per slot column."""
    return store.path(stage, "files")


def landed_file_name_sql(checksum_col: str) -> str:
    """Return a SQL expression that builds a landed file's name from its checksum column."""
    return f"{checksum_col} || '.csv'"


def landed_file_uri(store: Store, stage: Stage, checksum_col: str) -> Column:
    """Build a landed file's URI from its slot columns and checksum column."""
    partition_dirs = [
        F.expr(f"'{name}=' || {name}") for name in (*stage.partition, "feed_id")
    ]
    return F.concat_ws(
        "/",
        F.lit(get_landing_dir(store, stage)),
        *partition_dirs,
        F.expr(landed_file_name_sql(checksum_col)),
    )


def _apply_dry_run(deliveries: DataFrame, options: Options) -> DataFrame:
    """In a dry run, mark the files that would be landed as ``pending``."""
    return (
        deliveries.replace("ingested", "pending", "status")
        if options.dry_run
        else deliveries
    )


def _land_files(
    store: Store,
    stage: Stage,
    deliveries: DataFrame,
    files: DataFrame,
    join_key: str,
    within: list[str] | None = None,
) -> DataFrame:
    """Land the deliveries with status ``ingested``. ``within`` limits the directories searched for existing files."""
    landing_dir = get_landing_dir(store, stage)
    existing_files = list_files(store.spark, landing_dir, within=within).selectExpr(
        "uri AS file_uri"
    )
    missing = (
        store.records(stage)
        .join(existing_files, "file_uri", "left_anti")
        .selectExpr(*stage.slot, "true AS is_lost")
    )
    derived_cols = {
        "status": F.expr(
            "if(is_lost AND status = 'already_ingested', 'landed_file_missing', status)"
        ),
        "file_uri": landed_file_uri(store, stage, "sha256"),
    }
    deliveries = (
        deliveries.join(missing, list(stage.slot), "left")
        .withColumns(derived_cols)
        .drop("is_lost")
    )
    deliveries, metrics = materialize_with_metrics(
        deliveries, manifest_bytes=total_bytes(deliveries, "status = 'ingested'")
    )
    if metrics["manifest_bytes"]:
        manifests = deliveries.filter("status = 'ingested'")
        targets = broadcast_if_small(
            manifests.select(join_key, "file_uri", "sha256"), metrics["manifest_bytes"]
        )
        write_files(files.join(targets, join_key))
        store.append_records(stage, new_run_id(), manifests)
    return deliveries.drop("file_uri")
