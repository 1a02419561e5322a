"""Subcommand handlers. The first line of each docstring is the subcommand's help text."""

from argparse import Namespace
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from skyledger.execution import materialize
from skyledger.operators.selections import create_single_filter
from skyledger.plans import (
    consolidation,
    gold,
    inspection,
    landing,
    reports,
    trials,
    versions,
    workflows,
)
from skyledger.plans.airport_silver import validate_landed_airports
from skyledger.plans.enriched import enrich_flights
from skyledger.plans.flight_silver import (
    validate_flight_records,
    validate_landed_flights,
)
from skyledger.plans.options import DEFAULT_FEED_ID, Options, Rerun
from skyledger.plans.readback import verify_all_months
from skyledger.plans.serving import serve_summaries
from skyledger.plans.stages import MONTH, STAGES, TABLE_STAGES
from skyledger.plans.store import Store
from skyledger.queries.index import QUERIES
from skyledger.schemas import PERIOD_SCHEMA
from skyledger.sources.deliveries import list_drop_folders, read_airport_download
from skyledger.streaming.jobs import STREAMS
from skyledger.streaming.running import run_available_now, start_streams

# A table is read from the first stage that writes it.
STAGE_OF_TABLE = {
    table: stage for stage in reversed(TABLE_STAGES) for table in stage.tables
}


def try_airports(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Preview validation results for an airport list without writing anything."""
    return trials.dry_run_airport_lists(spark, arguments.path)


def try_flights(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Preview validation results for a monthly flight file without writing anything."""
    return trials.dry_run_flight_files(
        spark, arguments.path, arguments.year, arguments.month, arguments.source_columns
    )


def ingest_airports(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Ingest a downloaded airport list into the landing zone and write its manifest."""
    download_df = read_airport_download(
        spark, arguments.file, arguments.feed, arguments.source_url
    )
    options = Options(rerun=Rerun(arguments.rerun), dry_run=arguments.dry_run)
    return landing.land_airport_lists(
        Store(spark, arguments.store), download_df, options, arguments.license
    )


def validate_airports(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Validate landed airport lists, casting valid rows and quarantining invalid ones."""
    return validate_landed_airports(*_build_job_context(spark, arguments))


def ingest_flights(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Ingest each delivered monthly CSV file into the landing zone and write its manifest."""
    options = replace(
        _build_scope_options(arguments),
        rerun=Rerun(arguments.rerun),
        dry_run=arguments.dry_run,
    )
    return landing.land_flight_files(
        Store(spark, arguments.store), _list_delivered_files(spark, arguments), options
    )


def validate_flights(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Validate landed flight files or a raw flights table, casting valid rows and quarantining invalid ones."""
    store, options = _build_job_context(spark, arguments)
    if arguments.table:
        return validate_flight_records(
            store, spark.read.parquet(arguments.table), options, arguments.expected_rows
        )
    return validate_landed_flights(store, options, arguments.expected_rows)


def enrich(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Enrich validated flights with origin and destination airport details."""
    return enrich_flights(*_build_job_context(spark, arguments))


def publish_carriers(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Publish the monthly carrier summary."""
    return gold.publish_carrier_summary(*_build_job_context(spark, arguments))


def publish_analytics(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Publish the other eight summaries as one reconciled bundle."""
    return gold.publish_analytics(*_build_job_context(spark, arguments))


def load_documents(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Load the nine summaries into the serving collections."""
    return serve_summaries(*_build_job_context(spark, arguments))


def run(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Run the full pipeline, from the delivered files and landed airport list to the serving documents."""
    store, options = _build_job_context(spark, arguments)
    return workflows.run_all_stages(
        store, _list_delivered_files(spark, arguments), options=options
    ).orderBy(*MONTH)


def backfill(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Run the full pipeline and report one row per delivered month: served, or rejected with stage and reason."""
    if arguments.dry_run:
        raise SystemExit("skyledger: for a dry run of all stages, use the command run")
    outcomes_df = inspection.summarize_month_outcomes(
        Store(spark, arguments.store), run(spark, arguments)
    )
    return materialize(outcomes_df).orderBy(*MONTH)


def adopt_airports(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Make a raw airports table the current airport list, and rebuild enrichment, summaries and documents."""
    store, options = _build_job_context(spark, arguments)
    return workflows.adopt_airport_list(
        store, spark.read.parquet(arguments.table), options
    ).orderBy(*MONTH)


def publish_versions(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Publish each version of the enriched flights and summaries to a directory named by month and checksums."""
    published_df = versions.publish_versions(
        Store(spark, arguments.store), arguments.target, _build_scope_options(arguments)
    )
    return published_df.orderBy("folder")


def consolidate(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Copy the current data to a new store, excluding superseded versions and aborted runs."""
    return consolidation.consolidate(
        Store(spark, arguments.store), Store(spark, arguments.target)
    )


def reissue(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Reprocess the reissued months in a raw flights table through every stage."""
    store, options = _build_job_context(spark, arguments)
    return workflows.apply_reissues(
        store, spark.read.parquet(arguments.table), options=options
    ).orderBy(*MONTH)


def status(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Show pipeline progress for each landed or validated month."""
    return inspection.get_pipeline_progress(
        Store(spark, arguments.store), _build_scope_options(arguments)
    ).orderBy(*MONTH)


def verify(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Read back landed files and stored tables, and verify them against their manifests and quality records."""
    store = Store(spark, arguments.store)
    active_stages = [
        stage
        for stage in STAGES.values()
        if store.recorded_runs(stage) or not stage.tables
    ]
    stages = [STAGES[arguments.stage]] if arguments.stage else active_stages
    return materialize(
        verify_all_months(store, stages, _build_scope_options(arguments))
    ).orderBy("passed")


def records(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Show the current manifests or quality records for a stage."""
    stage = STAGES[arguments.stage]
    return (
        Store(spark, arguments.store)
        .records(stage)
        .filter(_build_scope_options(arguments).slots(stage))
        .orderBy(*stage.slot)
    )


def read(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Read the current rows of a stored table, such as quarantined flights with their rejection reasons."""
    stage = STAGE_OF_TABLE[arguments.name]
    return Store(spark, arguments.store).read(
        stage, arguments.name, _build_scope_options(arguments).slots(stage)
    )


def unused(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """List the directories of superseded and uncommitted runs, which are not visible to readers."""
    return inspection.find_unused_folders(
        Store(spark, arguments.store), TABLE_STAGES
    ).orderBy("folder")


def dashboard(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Show the dashboard KPIs and chart data for one set of filters."""
    filter_values = {
        name: getattr(arguments, name)
        for name in ("year", "month", "season", "carrier", "airport", "route")
    }
    store = Store(spark, arguments.store)
    filter_df = create_single_filter(spark, **filter_values)
    if arguments.report:
        return reports.dashboard_report(
            store, arguments.report, filter_df, arguments.feed
        ).drop("filter_id")
    return reports.dashboard_panels(store, filter_df, arguments.feed).drop("filter_id")


def choices(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """List the available values for each dashboard filter."""
    return reports.get_filter_choices(
        Store(spark, arguments.store), arguments.feed
    ).orderBy("dimension", "sort_order")


def find(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Fetch documents from a serving collection."""
    return reports.find_documents(
        Store(spark, arguments.store),
        arguments.collection,
        arguments.where,
        arguments.feed,
    )


def export(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Export the serving documents as JSON Lines for import into a document database."""
    return reports.export_documents(
        Store(spark, arguments.store), arguments.target, arguments.feed, arguments.year
    )


def stream(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Run a streaming job to update its output tables, either once or on a trigger interval."""
    tables = STREAMS[arguments.name](spark, arguments.tables, arguments.target)
    if arguments.every:
        start_streams(*tables, interval=arguments.every)
        spark.streams.awaitAnyTermination()
    else:
        run_available_now(*tables)
    return tables[0].read()


def compact(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Run streaming validation on pending input, then compact each month's small flight and quarantine files."""
    (validated_table,) = STREAMS["flight_validation"](
        spark, arguments.tables, arguments.target
    )
    run_available_now(validated_table)
    return validated_table.compact(arguments.file_megabytes << 20).orderBy(
        *PERIOD_SCHEMA, "dataset"
    )


def query(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Run a predefined query on a directory of input tables."""
    return QUERIES[arguments.name](spark, arguments.tables)


def _build_scope_options(arguments: Namespace) -> Options:
    return Options(year=arguments.year, month=arguments.month, feed_id=arguments.feed)


def _build_job_context(
    spark: SparkSession, arguments: Namespace
) -> tuple[Store, Options]:
    return Store(spark, arguments.store), Options(
        year=arguments.year,
        month=arguments.month,
        feed_id=arguments.feed,
        rerun=Rerun(arguments.rerun),
        dry_run=arguments.dry_run,
        delay_threshold_minutes=arguments.delay_threshold,
        source_columns=arguments.source_columns,
        max_rejected_share=arguments.max_rejected_share,
        airport_feed_id=arguments.airport_feed,
        allow_repeated_codes=arguments.allow_repeated_codes,
    )


def _list_delivered_files(spark: SparkSession, arguments: Namespace) -> DataFrame:
    if arguments.deliveries:
        return spark.read.parquet(arguments.deliveries)
    if not arguments.drop_folder:
        raise SystemExit("skyledger: name a --drop-folder or a table of --deliveries")
    feed_id = DEFAULT_FEED_ID if arguments.feed is None else arguments.feed
    listing_args = (
        arguments.year,
        arguments.month,
        arguments.expected_rows,
        arguments.file_pattern,
    )
    return list_drop_folders(spark, arguments.drop_folder, feed_id, *listing_args)
