"""Selects which delivered files to ingest. Each feed lands one flight file per month and one airport list.

For each key, the already landed file is kept; if there is none, the earliest valid delivery is ingested. With
``supersede``, the latest valid delivery is selected regardless of what is landed. Other valid deliveries are
either duplicates of the selected file or conflicts.

The inputs are fingerprints, never file contents. Each key's file is selected by aggregation and joined back,
which avoids skew when a feed redelivers the same month many times.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.calendar import month_index, period_from_index
from skyledger.functions.rules import Rules, first_violated_rule
from skyledger.schemas import PERIOD_SCHEMA
from skyledger.sources.airport_csv import SHAPE_RULES
from skyledger.sources.deliveries import is_csv

_MONTH_KEY = ["feed_id", *PERIOD_SCHEMA]

_FLIGHT_DELIVERY_RULES: Rules = {
    "missing": "matching_files > 0",
    "ambiguous": "matching_files = 1",
    "empty": "size_bytes > 0",
    "row_count_mismatch": "(expected_rows = row_count) IS NOT FALSE",
}


def resolve_sources(files: DataFrame) -> DataFrame:
    """Report whether the latest delivery for each feed and month contains zero, one or multiple CSV files.

    Also includes months with no delivery between a feed's first and last month.
    """
    latest_deliveries = files.groupBy(*_MONTH_KEY).agg(
        F.expr("max(delivered_at) AS delivered_at")
    )
    csv_matches = (
        files.filter(is_csv())
        .join(latest_deliveries, [*_MONTH_KEY, "delivered_at"], "left_semi")
        .groupBy(*_MONTH_KEY)
        .agg(
            F.expr("count(*) AS matching_files"),
            F.expr(
                "array_join(sort_array(collect_list(file_name)), ', ') AS file_names"
            ),
        )
    )
    month_spine = (
        latest_deliveries.groupBy("feed_id")
        .agg(F.sequence(F.min(month_index()), F.max(month_index())).alias("months"))
        .selectExpr("feed_id", "explode(months) AS month")
        .withColumns(period_from_index("month"))
    )
    return month_spine.join(csv_matches, _MONTH_KEY, "left").selectExpr(
        *_MONTH_KEY,
        "CASE WHEN matching_files = 1 THEN 'ok' WHEN matching_files > 1 THEN 'ambiguous' ELSE 'missing' END"
        " AS status",
        "coalesce(matching_files, 0) AS matching_files",
        "file_names",
    )


def classify_flight_deliveries(
    fingerprints: DataFrame, landed: DataFrame, supersede: bool = False
) -> DataFrame:
    """Return one row per delivery with its ``status``, plus file metadata if it has a single, non-empty CSV file.

    ``landed`` has the ``source_file_name`` and ``sha256`` of the months that are already landed.
    """
    file_struct = "struct(file_id, file_name AS source_file_name, size_bytes, sha256, row_count, expected_rows)"
    deliveries = (
        fingerprints.withColumn("file", F.when(is_csv(), F.expr(file_struct)))
        .groupBy(*_MONTH_KEY, "delivered_at")
        .agg(F.expr("count(file) AS matching_files"), F.expr("max(file) AS file"))
        .withColumn(
            "file", F.expr("if(matching_files = 1 AND file.size_bytes > 0, file, NULL)")
        )
        .select(*_MONTH_KEY, "delivered_at", "matching_files", "file.*")
    )
    identity_cols = ["source_file_name", "sha256"]
    return _assign_ingest_status(
        deliveries,
        landed,
        _FLIGHT_DELIVERY_RULES,
        _MONTH_KEY,
        ["delivered_at"],
        identity_cols,
        supersede,
    )


def classify_airport_snapshots(
    fingerprints: DataFrame, landed: DataFrame, supersede: bool = False
) -> DataFrame:
    """Add a ``status`` to each snapshot. ``landed`` has the ``source_url`` and ``sha256`` of landed lists."""
    order_cols = ["retrieved_at", "snapshot_id"]
    return _assign_ingest_status(
        fingerprints,
        landed,
        SHAPE_RULES,
        ["feed_id"],
        order_cols,
        ["source_url", "sha256"],
        supersede,
    )


def _assign_ingest_status(
    deliveries: DataFrame,
    landed: DataFrame,
    rules: Rules,
    key_cols: list[str],
    order_cols: Sequence[str],
    identity_cols: Sequence[str],
    supersede: bool,
) -> DataFrame:
    deliveries = deliveries.withColumns(
        {
            "fault": first_violated_rule(rules),
            "turn": F.struct(*order_cols),
            "identity": F.struct(*identity_cols),
        }
    )
    agg_func = F.max if supersede else F.min
    selected = (
        deliveries.filter("fault IS NULL")
        .groupBy(*key_cols)
        .agg(agg_func(F.struct("turn", "identity")).alias("chosen"))
    )
    expected_identity = (
        "chosen.identity" if supersede else "coalesce(landed, chosen.identity)"
    )
    status_sql = f"""
        CASE WHEN fault IS NOT NULL THEN fault
             WHEN identity != {expected_identity} THEN 'conflict'
             WHEN turn = chosen.turn AND identity IS DISTINCT FROM landed THEN 'ingested'
             ELSE 'already_ingested'
        END"""
    return (
        deliveries.join(selected, key_cols, "left")
        .join(
            landed.select(*key_cols, F.struct(*identity_cols).alias("landed")),
            key_cols,
            "left",
        )
        .withColumn("status", F.expr(status_sql))
        .drop("fault", "turn", "identity", "chosen", "landed")
    )
