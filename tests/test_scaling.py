"""Tests for operator scalability on a cluster: physical plan shape and handling of skewed keys."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from skyledger import execution
from skyledger.execution import IterationState, run_in_parallel, materialize
from skyledger.functions.rules import passes_all_rules
from skyledger.operators.keys import with_row_numbers, with_previous_values
from skyledger.plans import runs
from skyledger.plans.flight_silver import (
    filter_to_scope,
    get_source_versions,
    validate_flight_records,
)
from skyledger.plans.options import DEFAULT_OPTIONS
from skyledger.plans.stages import FLIGHT_SILVER
from skyledger.queries import analyses, audits, dashboard, summaries, validation
from skyledger.queries.index import QUERIES
from skyledger.session import CHECKPOINT_SETTING, scratch_space, get_shared_dir
from skyledger.sources.flight_csv import describe_headers, header_rules
from skyledger.sources.storage import Storage
from tests import rows
from tests.faults import to_local_path

RELATIONAL_MODULES = {
    module.__name__ for module in (validation, summaries, dashboard, audits, analyses)
}

# The JVM never JIT-compiles methods over 8,000 bytes, making them several times slower. Leave headroom for more rules.
MAX_METHOD_BYTES = 6000


@pytest.fixture
def plan(capsys, configure):
    """Return a function that captures a DataFrame's physical plan with automatic broadcast joins disabled."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")

    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [name for name, query in QUERIES.items() if query.__module__ in RELATIONAL_MODULES],
)
def test_relational_queries_avoid_python_udfs_and_use_equi_joins(
    spark, table_folders, plan, name
):
    physical_plan = plan(QUERIES[name](spark, table_folders["awkward"]))
    assert not re.search(
        "Python|InPandas|InArrow|CartesianProduct|NestedLoop", physical_plan
    )
    broadcast_inputs = re.findall(
        r"\) BroadcastExchange\nInput \[\d+\]: (.*)", physical_plan
    )
    assert all("_iata#" in columns for columns in broadcast_inputs)


def test_carrier_summary_pre_aggregates_before_single_shuffle_and_prunes_columns(
    spark, table_folders, plan
):
    physical_plan = plan(summaries.carrier_summary(spark, table_folders["sf0.001"]))
    assert re.findall(r"\) (HashAggregate|Exchange)\n", physical_plan) == [
        "HashAggregate",
        "Exchange",
        "HashAggregate",
    ]
    assert "city_name" not in physical_plan


def test_enrichment_does_not_shuffle_flights(spark, table_folders, plan):
    physical_plan = plan(validation.enriched_flights(spark, table_folders["sf0.001"]))
    assert set(re.findall(r"hashpartitioning\((\w+)#", physical_plan)) == {"iata"}


@pytest.mark.parametrize(
    "name",
    ["flights_accepted", "flights_rejected", "enriched_flights", "route_summary"],
)
def test_validation_codegen_stays_below_jit_method_size_limit(
    spark, table_folders, configure, capsys, name
):
    configure("spark.sql.adaptive.enabled", "false")
    QUERIES[name](spark, table_folders["sf0.001"]).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < MAX_METHOD_BYTES


def test_header_is_parsed_once_for_all_rules(spark, plan):
    files_df = materialize(
        rows.make_df(spark, "flight_files", [rows.flight_file(1, rows.flight_csv([]))])
    )
    valid_df = describe_headers(files_df, "file_text").where(
        passes_all_rules(header_rules())
    )
    assert plan(valid_df).count("regexp_extract_all") == 1


def test_reissued_month_filter_is_pushed_down_to_scan(spark, table_folders, plan):
    physical_plan = plan(analyses.reissue_impact(spark, table_folders["awkward"]))
    assert re.search(
        r"PushedFilters: .*EqualTo\(report_year,2023\),EqualTo\(report_month,12\)",
        physical_plan,
    )


@pytest.mark.scenario
def test_small_feeds_share_one_file_per_task_and_month_filter_prunes_partitions(
    spark, store
):
    flights_df = rows.make_df(
        spark, "flight_records", [rows.flight(month=1), rows.flight(month=2)]
    )
    validate_flight_records(
        store,
        flights_df.selectExpr(
            "*", "explode(sequence(1L, 200L)) AS feed_id"
        ).repartition(8),
    )
    february_df = store.read(FLIGHT_SILVER, "flights", "report_month = 2")
    data_files = [uri for uri in february_df.inputFiles() if "/flights/" in uri]
    assert len(data_files) == 8
    assert all("/report_month=2/" in uri for uri in data_files)
    assert february_df.count() == 200


def test_slots_are_broadcast_only_within_size_limit(spark, store, plan, monkeypatch):
    raw_df = filter_to_scope(
        rows.make_df(spark, "flight_records", [rows.flight()] * 3), DEFAULT_OPTIONS
    )
    run = runs.StageRun(
        store, FLIGHT_SILVER, get_source_versions(raw_df), DEFAULT_OPTIONS
    )
    assert "BroadcastHashJoin" in plan(run.stamp(raw_df))

    monkeypatch.setattr(execution, "BROADCAST_LIMIT_BYTES", 10)
    assert "Broadcast" not in plan(run.stamp(raw_df))
    assert run.stamp(raw_df).count() == 3


def test_with_previous_values_spreads_skewed_key_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skewed_df = spark.range(3000).selectExpr("if(id < 2000, 0, id DIV 10) AS key", "id")
    lagged_df = with_previous_values(skewed_df, ["key"], ["id"])
    expected = F.expr("if(id = 0 OR (id >= 2000 AND id % 10 = 0), NULL, id - 1)")
    assert (
        lagged_df.where(F.col("previous.id").eqNullSafe(expected)).count()
        == lagged_df.count()
        == 3000
    )

    range_counts_df = (
        spark.read.parquet(*lagged_df.inputFiles()).groupBy("range_id").count()
    )
    assert range_counts_df.select(F.max("count")).first()[0] < 1000


def test_with_row_numbers_handles_skewed_key_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    numbered_df = with_row_numbers(
        spark.range(3000).selectExpr("if(id < 2000, 0, id DIV 10) AS key", "id"),
        ["key"],
        ["id"],
    )
    matches_expected = "if(key = 0, place = id + 1 AND places = 2000, place = id % 10 + 1 AND places = 10)"
    assert numbered_df.where(matches_expected).count() == numbered_df.count() == 3000


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    files = materialize(spark.range(5)).inputFiles()
    assert files
    assert all(
        to_local_path(uri).resolve().is_relative_to(spark.conf.get(CHECKPOINT_SETTING))
        for uri in files
    )


def test_scratch_space_cleans_up_only_its_own_files(spark):
    def write_intermediate_file():
        return to_local_path(materialize(spark.range(1)).inputFiles()[0])

    existing_file = write_intermediate_file()
    with scratch_space(spark):
        scratch_files = [
            write_intermediate_file(),
            *run_in_parallel(spark, write_intermediate_file),
        ]
        assert all(path.exists() for path in scratch_files)
    assert [
        path.exists()
        for path in (existing_file, *scratch_files, write_intermediate_file())
    ] == [True, False, False, True]


@pytest.mark.parametrize(
    "master", ["yarn", "spark://master.invalid:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_shared_checkpoint_dir(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_dir(session)


def test_dashboard_filter_joins_on_year_and_month(spark, table_folders, plan):
    physical_plan = plan(dashboard.route_traffic(spark, table_folders["awkward"]))
    assert re.search(r"hashpartitioning\(cycle_year#\d+, report_month#", physical_plan)


def test_validation_reads_source_columns_once(spark, store):
    rows_read = spark.sparkContext.accumulator(0)

    def count_reads(distances):
        rows_read.add(len(distances))
        return distances

    raw_df = materialize(
        rows.make_df(
            spark, "flight_records", [rows.flight()] * 9 + [rows.flight(origin=None)]
        )
    )
    validate_flight_records(
        store,
        raw_df.withColumn("distance", F.pandas_udf(count_reads, "string")("distance")),
    )
    assert rows_read.value == 10


def test_full_pipeline_triggers_bounded_number_of_spark_jobs(spark, table_folders):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "all stages")
    try:
        QUERIES["load_serving_store"](spark, table_folders["awkward"]).collect()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(sc.statusTracker().getJobIdsForGroup("all stages")) <= 100


def test_iteration_state_retains_only_latest_checkpoint(spark):
    iteration, (state_df, files) = IterationState(), (spark.range(3), [])
    for _ in range(3):
        state_df, metrics = iteration.advance(
            state_df.selectExpr("id + 1 AS id"), total=F.sum("id")
        )
        files.append(to_local_path(state_df.inputFiles()[0]))
    assert ([path.exists() for path in files], metrics["total"]) == (
        [False, False, True],
        12,
    )


def test_s3_options_are_derived_from_hadoop_conf():
    # The access key and endpoints are dummy values.
    hadoop_conf = {
        "fs.s3a.access.key": "made-up",
        "fs.s3a.endpoint": "a.invalid",
        "fs.s3a.bucket.own.endpoint": "b.invalid",
    }
    spark_conf = SimpleNamespace(
        getAll=lambda: [("spark.master", "yarn")]
        + [(f"spark.hadoop.{k}", v) for k, v in hadoop_conf.items()]
    )
    storage = Storage.of(
        SimpleNamespace(sparkContext=SimpleNamespace(getConf=lambda: spark_conf))
    )
    assert storage.s3_options("own") == {
        "access_key": "made-up",
        "endpoint_override": "b.invalid",
    }
    assert storage.s3_options("other")["endpoint_override"] == "a.invalid"
