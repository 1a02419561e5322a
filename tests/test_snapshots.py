"""Tests that reading the current snapshot avoids a shuffle. The flight data is synthetic."""

from skyledger import execution
from skyledger.plans.flight_silver import validate_flight_records
from skyledger.plans.options import Options, Rerun
from skyledger.plans.stages import FLIGHT_SILVER
from tests import rows


def test_snapshot_read_shuffles_only_above_broadcast_limit(
    spark, store, configure, capsys, monkeypatch
):
    original = [rows.flight(month=1), rows.flight(month=2)]
    reissued = [rows.flight(month=2, source_sha256="second")]
    for records in (original, reissued):
        validate_flight_records(
            store,
            rows.make_df(spark, "flight_records", records),
            Options(rerun=Rerun.SUPERSEDE),
        )
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")

    for limit, expect_shuffle in ((execution.BROADCAST_LIMIT_BYTES, False), (10, True)):
        monkeypatch.setattr(execution, "BROADCAST_LIMIT_BYTES", limit)
        flights_df = store.read(FLIGHT_SILVER, "flights")
        flights_df.explain()
        assert ("SortMergeJoin" in capsys.readouterr().out) is expect_shuffle
        assert sorted(
            flight.flight_source_sha256 for flight in flights_df.collect()
        ) == ["first-2025-1", "second"]
