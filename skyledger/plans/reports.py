"""Queries one feed's documents in the serving layer, reading only the partitions of the required months."""

from collections.abc import Iterable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame

from skyledger.execution import run_in_parallel
from skyledger.operators import dashboard
from skyledger.operators.catalog import SUMMARIES
from skyledger.operators.selections import select_periods
from skyledger.plans.options import DEFAULT_FEED_ID, Options
from skyledger.plans.stages import MONTH, SERVING
from skyledger.plans.store import Snapshot, Store
from skyledger.schemas import PERIOD_SCHEMA


def dashboard_panels(
    store: Store, filters: DataFrame, feed_id: int = DEFAULT_FEED_ID
) -> DataFrame:
    """Return the KPIs and chart data for each filter, such as one built by ``create_single_filter``."""
    return dashboard.build_panels(
        _load_summaries(store, filters, feed_id, dashboard.PANEL_SUMMARIES), filters
    )


def dashboard_report(
    store: Store, name: str, filters: DataFrame, feed_id: int = DEFAULT_FEED_ID
) -> DataFrame:
    """Return one of the dashboard's ``REPORTS`` with all its columns, such as the map's routes with their coordinates."""
    summary_name, build_report = dashboard.REPORTS[name]
    return build_report(
        _load_summaries(store, filters, feed_id, [summary_name])[summary_name], filters
    )


def get_filter_choices(store: Store, feed_id: int = DEFAULT_FEED_ID) -> DataFrame:
    """Return the sorted values available for each dashboard filter."""
    snapshot = _get_serving_snapshot(store, feed_id)
    carriers = snapshot.table("carrier_summary").select(
        *PERIOD_SCHEMA, "reporting_airline"
    )
    routes = snapshot.table("route_summary").selectExpr(
        *PERIOD_SCHEMA, "origin", "destination AS dest"
    )
    return dashboard.filter_domains(
        carriers.unionByName(routes, allowMissingColumns=True)
    )


def find_documents(
    store: Store,
    collection: str,
    condition: Column | str = "true",
    feed_id: int = DEFAULT_FEED_ID,
) -> DataFrame:
    """Return a collection's documents that match ``condition``, sorted by key and without ID or lineage columns."""
    summary = SUMMARIES[collection]
    return (
        _get_serving_snapshot(store, feed_id)
        .table(collection)
        .select(*summary.columns)
        .filter(condition)
        .orderBy(*summary.key)
    )


def export_documents(
    store: Store,
    output_dir: str,
    feed_id: int = DEFAULT_FEED_ID,
    year: int | None = None,
) -> DataFrame:
    """Export each collection to a new directory as JSON Lines, with the ID as ``_id``, for a document database.

    Returns the number of ``documents`` per ``collection``, counted by reading the output back.
    """
    snapshot = _get_serving_snapshot(store, feed_id, year)

    def export_collection(name: str) -> DataFrame:
        documents = snapshot.table(name).selectExpr(
            "document_id AS _id", *SUMMARIES[name].columns, "lineage"
        )
        documents.write.json(f"{output_dir}/{name}", ignoreNullFields=False)
        return store.spark.read.text(f"{output_dir}/{name}").selectExpr(
            f"'{name}' AS collection", "count(*) AS documents"
        )

    return reduce(
        DataFrame.union,
        run_in_parallel(
            store.spark, *[partial(export_collection, name) for name in SUMMARIES]
        ),
    )


def _load_summaries(
    store: Store, filters: DataFrame, feed_id: int, names: Iterable[str]
) -> dict[str, DataFrame]:
    snapshot = _get_serving_snapshot(store, feed_id)
    if (
        snapshot.records.filter("input_rows > 0")
        .select("delay_threshold_minutes")
        .distinct()
        .count()
        > 1
    ):
        raise ValueError(
            "The served months have different delay thresholds, so they cannot be added up"
        )
    filtered_records = snapshot.records.join(
        select_periods(snapshot.records, filters), list(MONTH), "left_semi"
    )
    filtered_snapshot = store.snapshot(SERVING, filtered_records)
    # The trend and year-over-year comparison ignore the filter, so they need every month.
    return {
        name: (snapshot if name == "month_summary" else filtered_snapshot).table(name)
        for name in names
    }


def _get_serving_snapshot(
    store: Store, feed_id: int, year: int | None = None
) -> Snapshot:
    return store.snapshot(
        SERVING,
        store.records(SERVING).filter(Options(year=year, feed_id=feed_id).months()),
    )
