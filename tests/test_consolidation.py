"""Tests for consolidation, which copies files containing only current rows and rewrites the rest."""

import pytest

from skyledger.plans.consolidation import consolidate
from skyledger.plans.flight_silver import validate_flight_records
from skyledger.plans.stages import FLIGHT_SILVER
from skyledger.plans.store import Store
from tests.comparing import collect_by_key
from tests.faults import to_local_path, delete_files, crash_before_records
from tests.test_publishing import SUPERSEDE, months
from tests.test_reads import (
    COPIES,
    run_with_read_count,
    replicate_to_two_feeds,
    replicate_rows,
)


def flight_files(store, month="*"):
    root = to_local_path(store.path(FLIGHT_SILVER, "flights"))
    return {
        path.relative_to(root): path.read_bytes()
        for path in root.glob(f"*/report_month={month}/*/*.parquet")
    }


def get_kept_and_dropped_counts(store, target_store):
    report_df = consolidate(store, target_store, [FLIGHT_SILVER]).filter(
        "table_name = 'flights'"
    )
    return collect_by_key(
        report_df, ["feed_id", "report_month"], "kept_rows", "dropped_rows"
    )


def test_current_files_are_counted_in_both_stores_and_copied_without_decoding(
    spark, store
):
    validate_flight_records(store, replicate_rows(months(spark, 1)))
    target_store = Store(spark, f"{store.root}-tidy")
    counts, rows_read = run_with_read_count(
        spark, lambda: get_kept_and_dropped_counts(store, target_store)
    )
    assert counts == {(0, 1): (2 * COPIES, 0)}
    assert rows_read // (3 * COPIES) == 2
    assert flight_files(target_store) == flight_files(store) != {}


@pytest.mark.scenario
def test_copied_and_rewritten_partitions_form_one_table_preserving_duplicates_and_nulls(
    spark, store
):
    validate_flight_records(
        store, replicate_to_two_feeds(months(spark, 1, 1, 2, 2, 3, dep_delay=None))
    )
    reissued_df = months(spark, 2, source_sha256="second").union(
        months(spark, 3, source_sha256="second", origin=None)
    )
    validate_flight_records(
        store, reissued_df.selectExpr("*", "1L AS feed_id"), SUPERSEDE
    )
    crash_before_records(validate_flight_records, store, months(spark, 4))
    target_store = Store(spark, f"{store.root} 100% tidy")

    expected = {
        (1, 1): (4, 0),
        (2, 1): (4, 0),
        (1, 2): (2, 4),
        (2, 2): (4, 0),
        (1, 3): (0, 2),
        (2, 3): (2, 0),
    }
    assert (
        get_kept_and_dropped_counts(store, target_store)
        == get_kept_and_dropped_counts(store, target_store)
        == expected | {(0, 4): (0, 2)}
    )
    for table in FLIGHT_SILVER.tables:
        current_df = store.read(FLIGHT_SILVER, table)
        target_df = target_store.plain(FLIGHT_SILVER, table).select(current_df.columns)
        assert sorted(map(repr, target_df.collect())) == sorted(
            map(repr, current_df.collect())
        )
    assert flight_files(target_store, month=1) == flight_files(store, month=1)


@pytest.mark.scenario
def test_missing_source_files_fail_without_writing_run_records_to_target(spark, store):
    validate_flight_records(store, months(spark, 1, 2))
    delete_files(store, "flight_silver/flights/*/report_month=2/*/*.parquet")
    target_store = Store(spark, f"{store.root}-tidy")
    with pytest.raises(OSError, match="does not hold the rows"):
        consolidate(store, target_store, [FLIGHT_SILVER])
    assert not target_store.recorded_runs(FLIGHT_SILVER)


@pytest.mark.scenario
def test_falls_back_to_spark_writer_for_hadoop_only_target(spark, store):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.consolidation.link./mounted", f"{store.root}-mounted"
    )
    validate_flight_records(store, months(spark, 1))
    assert get_kept_and_dropped_counts(
        store, Store(spark, "viewfs://consolidation/mounted/tidy")
    ) == {(0, 1): (2, 0)}
