"""Metadata-only audits of stores, using manifests, file listings, run records and served carrier documents.

A ``slot_id`` identifies one month in one store. Listings and documents are aggregated per slot before joining.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.rules import Rules, first_violated_rule
from skyledger.operators.catalog import ANALYTICS_BUNDLE
from skyledger.operators.reconciliation import INVALID_CARRIER_CONDITION
from skyledger.schemas import LINEAGE_SCHEMA

# The output datasets of each stage in the monthly pipeline.
STAGE_DATASETS = {
    "flight_silver": ("flights", "rejected_flights"),
    "enriched": ("enriched_flights",),
    "carrier_gold": ("carrier_summary",),
    "analytics_gold": ANALYTICS_BUNDLE,
}

_MANIFEST_RULES: Rules = {
    "manifest_missing": "folder_uri IS NOT NULL",
    "outside_folder": "startswith(file_uri, folder_uri || '/')",
    "name_mismatch": "file_uri = folder_uri || '/' || source_file_name AND NOT contains(source_file_name, '/')",
    "file_missing": "is_stored",
}

# Row count reconciliation checks, as (expected count, counts that sum to the actual count).
_ROW_COUNT_CHECKS = {
    "manifest_rows": ("manifest.output_rows", ["flight_silver.input_rows"]),
    "silver_split": (
        "flight_silver.input_rows",
        ["flight_silver.output_rows", "flight_silver.rejected_rows"],
    ),
    "enriched_input": ("flight_silver.output_rows", ["enriched.input_rows"]),
    "enriched_output": ("enriched.input_rows", ["enriched.output_rows"]),
    "carrier_input": ("enriched.output_rows", ["carrier_gold.input_rows"]),
    "analytics_input": ("enriched.output_rows", ["analytics_gold.input_rows"]),
}


def audit_manifests(manifests: DataFrame, objects: DataFrame) -> DataFrame:
    """Check that each slot has a manifest referencing an existing file directly under the slot's folder."""
    return (
        manifests.join(
            objects.selectExpr("uri AS file_uri", "true AS is_stored"),
            "file_uri",
            "left",
        )
        .join(objects.select("slot_id").distinct(), "slot_id", "full")
        .select(
            "slot_id",
            F.coalesce(first_violated_rule(_MANIFEST_RULES), F.lit("ok")).alias(
                "status"
            ),
            "file_uri",
        )
    )


def run_status(
    manifests: DataFrame, objects: DataFrame, run_records: DataFrame
) -> DataFrame:
    """Return each stage's ``state`` and the ``action`` a rerun would take, for every slot with a manifest."""
    known_datasets = [
        dataset for datasets in STAGE_DATASETS.values() for dataset in datasets
    ]
    outputs = objects.filter(F.col("dataset").isin(known_datasets))
    existing_datasets = outputs.groupBy("slot_id").agg(
        F.collect_set("dataset").alias("present")
    )
    stages = [
        F.struct(F.lit(name).alias("stage"), F.lit(list(datasets)).alias("datasets"))
        for name, datasets in STAGE_DATASETS.items()
    ]
    same_source_sql = """
        lineage.flight_source_sha256 = source_sha256
        AND (stage = 'flight_silver' OR lineage.airport_source_sha256 = airport_sha256)"""
    state_sql = f"""
        CASE WHEN is_recorded IS NULL THEN if(missing_datasets = size(datasets), 'not_started', 'unrecorded')
             WHEN ({same_source_sql}) IS NOT TRUE THEN 'other_source'
             ELSE if(missing_datasets > 0, 'data_missing', 'complete')
        END"""
    action_sql = """
        CASE WHEN state = 'not_started' OR (state = 'unrecorded' AND stage = 'flight_silver') THEN 'build'
             WHEN state = 'complete' THEN 'skip'
             ELSE 'fail'
        END"""
    return (
        manifests.join(existing_datasets, "slot_id", "left")
        .select("*", F.inline(F.array(*stages)))
        .join(
            run_records.selectExpr(
                "slot_id", "stage", "lineage", "true AS is_recorded"
            ),
            ["slot_id", "stage"],
            "left",
        )
        .withColumn(
            "missing_datasets",
            F.expr("size(array_except(datasets, coalesce(present, array())))"),
        )
        .withColumn("state", F.expr(state_sql))
        .selectExpr(
            "slot_id", "stage", "state", f"{action_sql} AS action", "missing_datasets"
        )
    )


def find_orphaned_objects(
    manifests: DataFrame, objects: DataFrame, run_records: DataFrame
) -> DataFrame:
    """Count the files and bytes orphaned by incomplete uploads and aborted runs, per slot and ``stage``.

    Orphans are source files that no manifest references and outputs of stages with no run record. Files from
    a running job also look orphaned, so check ``last_modified_at``. Files of unknown datasets are ignored.
    """
    stage_cases = " ".join(
        f"WHEN '{name}' THEN '{stage}'"
        for stage, names in STAGE_DATASETS.items()
        for name in names
    )
    stage_files = objects.withColumn(
        "stage",
        F.expr(f"CASE dataset WHEN 'source' THEN 'flight_bronze' {stage_cases} END"),
    )
    uploads = stage_files.filter("dataset = 'source'").join(
        manifests.selectExpr("file_uri AS uri"), "uri", "left_anti"
    )

    def summarize_files(files: DataFrame) -> DataFrame:
        return files.groupBy("slot_id", "stage").agg(
            F.expr("count(*) AS files"),
            F.expr("try_sum(size_bytes) AS size_bytes"),
            F.expr("max(modified_at) AS last_modified_at"),
        )

    output_stats = summarize_files(
        stage_files.filter(F.col("stage").isin(*STAGE_DATASETS))
    )
    return summarize_files(uploads).union(
        output_stats.join(run_records, ["slot_id", "stage"], "left_anti")
    )


def reconcile_stages(manifests: DataFrame, run_records: DataFrame) -> DataFrame:
    """Reconcile input and output row counts across stages, skipping checks where either side has no record."""
    stage_counts = run_records.select(
        "slot_id", "stage", "input_rows", "output_rows", "rejected_rows"
    ).filter(F.col("stage").isin(*STAGE_DATASETS))
    manifest_counts = manifests.selectExpr(
        "slot_id", "'manifest' AS stage", "source_rows AS output_rows"
    )
    stage_aggs = [
        F.expr(
            f"max(struct(input_rows, output_rows, rejected_rows)) FILTER (WHERE stage = '{stage}') AS {stage}"
        )
        for stage in ("manifest", *STAGE_DATASETS)
    ]

    def build_check_sql(name: str, expected: str, actual_cols: list[str]) -> str:
        actual = (
            actual_cols[0]
            if len(actual_cols) == 1
            else f"try_add({', '.join(actual_cols)})"
        )
        applies = " AND ".join(
            f"{column.split('.')[0]} IS NOT NULL" for column in (expected, *actual_cols)
        )
        return f"struct('{name}' AS check_name, {expected} AS expected, {actual} AS actual, {applies} AS applies)"

    checks_sql = ", ".join(
        build_check_sql(name, *operands) for name, operands in _ROW_COUNT_CHECKS.items()
    )
    return (
        stage_counts.unionByName(manifest_counts, allowMissingColumns=True)
        .groupBy("slot_id")
        .agg(*stage_aggs)
        .selectExpr("slot_id", f"inline(array({checks_sql}))")
        .filter("applies")
        .selectExpr(
            "slot_id",
            "check_name",
            "expected",
            "actual",
            "(expected = actual) IS TRUE AS passed",
        )
    )


def verify_served_counts(run_records: DataFrame, served_docs: DataFrame) -> DataFrame:
    """Check that each slot's count of served carrier documents with the recorded lineage matches its run record."""
    by_lineage = served_docs.groupBy(
        "slot_id", *[F.col(f"lineage.{name}").alias(name) for name in LINEAGE_SCHEMA]
    ).count()
    is_current = " AND ".join(f"lineage.{name} = {name}" for name in LINEAGE_SCHEMA)
    return (
        _carrier_records(run_records)
        .join(by_lineage, "slot_id", "left")
        .groupBy("slot_id", F.col("output_rows").alias("expected_rows"))
        .agg(
            F.expr(f"coalesce(sum(if({is_current}, count, 0)), 0) AS served_rows"),
            F.expr(f"coalesce(sum(if({is_current}, 0, count)), 0) AS stale_rows"),
        )
        .withColumn("passed", F.expr("expected_rows <=> served_rows"))
    )


def audit_carriers(served_docs: DataFrame, run_records: DataFrame) -> DataFrame:
    """Count invalid rows and duplicate carriers per slot, and reconcile flight totals with the input row count."""
    count_cols = [
        "carrier_rows",
        "invalid_rows",
        "repeated_carriers",
        "scheduled_flights",
    ]
    actual = (
        served_docs.groupBy("slot_id", "reporting_airline")
        .agg(
            F.expr("count(*) AS carrier_rows"),
            F.expr(f"count_if({INVALID_CARRIER_CONDITION}) AS invalid_rows"),
            F.expr("if(count(reporting_airline) > 1, 1, 0) AS repeated_carriers"),
            F.expr("try_sum(scheduled_flights) AS scheduled_flights"),
        )
        .groupBy("slot_id")
        .agg(*[F.try_sum(name).alias(name) for name in count_cols])
    )
    expected = _carrier_records(run_records).selectExpr(
        "slot_id", "input_rows AS expected_flights"
    )
    passed_sql = "carrier_rows > 0 AND invalid_rows + repeated_carriers = 0 AND scheduled_flights <=> expected_flights"
    return (
        actual.join(expected, "slot_id", "full")
        .fillna(0, count_cols)
        .withColumn("passed", F.expr(passed_sql))
    )


def _carrier_records(run_records: DataFrame) -> DataFrame:
    return run_records.filter("stage = 'carrier_gold'")
