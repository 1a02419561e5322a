"""Audits downloaded airport snapshots before they are used as reference data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.execution import materialize
from skyledger.operators.enrichment import AIRPORT_COLUMN_MAPPING, build_airport_lookup
from skyledger.operators.keys import find_duplicate_keys, with_previous_values
from skyledger.operators.validation import accept_airports
from skyledger.sources.airport_csv import is_well_formed, parse_snapshots


def duplicate_codes(snapshots: DataFrame) -> DataFrame:
    """Find IATA codes duplicated among a snapshot's valid rows, which would cause fan-out when joined to flights."""
    airports = accept_airports(parse_snapshots(snapshots))
    distinct_ids = F.expr("count(DISTINCT airport_id) AS distinct_airport_ids")
    return find_duplicate_keys(
        airports, ["snapshot_id", "iata"], "airport_rows", distinct_ids
    )


def diff_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the lookup entries added, removed or changed between consecutive well-formed snapshots of each feed.

    Each snapshot is parsed once and used in two comparisons: as the new side against the previous snapshot
    and as the old side against the next.
    """
    order_cols = ["retrieved_at", "snapshot_id"]
    well_formed = materialize(
        snapshots.filter(is_well_formed()).select("feed_id", *order_cols)
    )
    diff_keys = ["feed_id", "snapshot_id", "previous_snapshot_id", "iata"]
    diff_sides = (
        with_previous_values(well_formed, ["feed_id"], order_cols)
        .filter("previous IS NOT NULL")
        .selectExpr(
            "feed_id", "snapshot_id", "previous.snapshot_id AS previous_snapshot_id"
        )
        .selectExpr(
            "*",
            "stack(2, snapshot_id, true, previous_snapshot_id, false) AS (list_id, is_new)",
        )
    )
    lookups = build_airport_lookup(
        accept_airports(parse_snapshots(snapshots)), within=["snapshot_id"]
    )
    changed_fields_sql = ", ".join(
        f"if(old.{name} <=> new.{name}, NULL, '{name}')"
        for name in AIRPORT_COLUMN_MAPPING
    )
    return (
        lookups.select(
            F.col("snapshot_id").alias("list_id"),
            "iata",
            F.struct(*AIRPORT_COLUMN_MAPPING).alias("details"),
        )
        .join(diff_sides, "list_id")
        .groupBy(*diff_keys)
        .agg(
            F.expr("max(if(is_new, NULL, details)) AS old"),
            F.expr("max(if(is_new, details, NULL)) AS new"),
        )
        .selectExpr(
            *diff_keys,
            "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change",
            f"if(change = 'changed', concat_ws(',', {changed_fields_sql}), NULL) AS changed_fields",
        )
        .filter("change != 'changed' OR changed_fields != ''")
    )
