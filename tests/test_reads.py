"""Tests that jobs read only the input rows they need."""

import uuid

import pytest

from skyledger.plans.airport_silver import validate_airport_records
from tests import rows
from tests.faults import crash_before_records
from tests.test_publishing import make_airports_df, months, collect_outcomes

COPIES = 1000


def run_with_read_count(spark, job):
    """Run ``job`` and return its result and the number of input records its tasks read."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        result = job()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return result, sum(
        status_store.lastStageAttempt(stage_id).inputRecords() for stage_id in stage_ids
    )


def replicate_rows(raw_df):
    return (
        raw_df.selectExpr("*", f"explode(sequence(1, {COPIES})) AS copy")
        .drop("copy")
        .coalesce(1)
    )


def replicate_to_two_feeds(raw_df):
    return raw_df.selectExpr("*", "explode(array(1L, 2L)) AS feed_id")


def make_revised_airports_df(spark):
    return rows.make_df(
        spark, "airport_records", [rows.airport("BBB", source_sha256="list-2")]
    )


@pytest.mark.scenario
def test_interrupted_run_is_detected_in_stage_without_periods(spark, store):
    validate_airport_records(store, make_airports_df(spark, "AAA"))
    crash_before_records(
        validate_airport_records, store, make_revised_airports_df(spark)
    )
    assert collect_outcomes(
        validate_airport_records(store, make_revised_airports_df(spark)), "feed_id"
    ) == {0: "unrecorded_data"}
