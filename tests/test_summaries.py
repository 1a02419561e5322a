"""Tests for summaries and dashboard reports, using datasets small enough to verify by hand."""

import hashlib
import json

import pytest

from skyledger.functions.identity import document_id
from skyledger.operators import dashboard
from skyledger.operators.catalog import SUMMARIES
from skyledger.operators.enrichment import enrich_with_airports, compute_match_coverage
from skyledger.operators.measures import with_additive_measures
from skyledger.operators.selections import create_single_filter
from skyledger.operators.summaries import COUNT_MEASURES, RATE_MEASURES
from skyledger.operators.validation import accept_airports, accept_flights
from skyledger.schemas import PERIOD_SCHEMA, to_ddl
from tests import rows
from tests.comparing import collect_by_key

AIRPORTS = [rows.airport(code) for code in ("AAA", "BBB", "CCC")]
FLIGHTS = [
    rows.flight(dep_delay=20, arr_delay=15),
    rows.flight(dep_delay=0, arr_delay=14),
    rows.flight(dest="CCC", dep_delay=-5, arr_delay=-8),
    rows.flight(origin="BBB", dest="AAA", dep_delay=15, arr_delay=None, diverted=1),
    rows.flight(
        reporting_airline="X2",
        dep_delay=30,
        arr_delay=99,
        cancelled=1,
        cancellation_code=" B",
    ),
    rows.flight(
        reporting_airline="X2",
        origin="BBB",
        dest="ZZZ",
        dep_delay=None,
        arr_delay=None,
        cancelled=1,
    ),
]
# One delayed flight in January, three on-time flights in December and one cancelled flight in July.
UNEVEN_MONTHLY_FLIGHTS = [
    rows.flight(2024, 1, arr_delay=40),
    *[rows.flight(2024, 12)] * 3,
    rows.flight(2024, 7, cancelled=1),
    rows.flight(2025, 1, arr_delay=20),
]


def make_enriched_flights_df(spark, flights=FLIGHTS, airports=AIRPORTS):
    accepted_airports_df = accept_airports(
        rows.make_df(spark, "airport_records", airports)
    )
    return enrich_with_airports(
        accept_flights(rows.make_df(spark, "flight_records", flights)),
        accepted_airports_df,
    )


def summary(spark, name, flights=FLIGHTS, airports=AIRPORTS, threshold=15):
    return SUMMARIES[name].build(
        with_additive_measures(
            make_enriched_flights_df(spark, flights, airports), threshold
        ),
        PERIOD_SCHEMA,
    )


def test_every_summary_matches_its_declared_schema(spark):
    measures_df = with_additive_measures(make_enriched_flights_df(spark))
    for spec in SUMMARIES.values():
        assert spec.build(measures_df, PERIOD_SCHEMA).dtypes == list(
            spec.columns.items()
        )


def test_diverted_flights_count_as_operated_and_cancelled_flights_have_no_delay(spark):
    metric_columns = (*COUNT_MEASURES, "average_arrival_delay_minutes", *RATE_MEASURES)
    assert collect_by_key(
        summary(spark, "carrier_summary"), "reporting_airline", *metric_columns
    ) == {
        "X1": (4, 4, 3, 1, 0, 7.0, 1 / 3, 0.0),
        "X2": (2, 0, 0, 0, 2, None, None, 1.0),
    }


def test_delay_threshold_is_inclusive_and_must_be_positive(spark):
    assert summary(spark, "month_summary", threshold=14).first().delayed_flights == 2
    with pytest.raises(ValueError, match="must be positive"):
        summary(spark, "month_summary", threshold=0)


def test_cancellation_codes_are_trimmed_and_default_to_unknown(spark):
    shares = collect_by_key(
        summary(spark, "cancellation_summary"),
        "cancellation_code",
        "cancellation_share",
    )
    assert shares == {"B": 0.5, "UNKNOWN": 0.5}


def test_rows_without_results_are_ranked_but_have_null_scores(spark):
    route_scores = collect_by_key(
        summary(spark, "route_score"), ["origin", "destination"], "route_score"
    )
    assert route_scores == {
        ("AAA", "BBB"): 65.83,
        ("AAA", "CCC"): 80.0,
        ("BBB", "AAA"): None,
        ("BBB", "ZZZ"): None,
    }
    airport_scores = collect_by_key(
        summary(spark, "airport_score"), "airport", "airport_score"
    )
    assert airport_scores == {"AAA": 70.67, "BBB": 53.0, "CCC": 65.0, "ZZZ": None}


def test_duplicate_airport_code_is_unmatched_and_causes_no_join_fanout(spark):
    coverage = compute_match_coverage(
        make_enriched_flights_df(spark, airports=[*AIRPORTS, rows.airport(" CCC")]),
        PERIOD_SCHEMA,
    ).first()
    assert (
        coverage.flight_rows,
        coverage.origin_matched_rows,
        coverage.destination_matched_rows,
    ) == (6, 6, 4)


def test_winter_is_grouped_by_calendar_year_and_weighted_by_flight_count(spark):
    seasons_df = summary(spark, "season_summary", UNEVEN_MONTHLY_FLIGHTS)
    metric_columns = (
        "included_months",
        "arrival_delay_rate",
        "average_arrival_delay_minutes",
    )
    assert collect_by_key(seasons_df, ["report_year", "season"], *metric_columns) == {
        (2024, "winter"): (2, 0.25, 10.0),
        (2024, "summer"): (1, None, None),
        (2025, "winter"): (1, 1.0, 20.0),
    }


@pytest.mark.parametrize(
    ("selection", "flights", "mean_delay"),
    [
        ({}, 6, 12.0),
        ({"year": 2024, "month": "all", "season": "winter"}, 4, 10.0),
        ({"year": 2024, "month": 7, "season": "winter"}, 1, None),
        ({"month": 1, "carrier": "nobody"}, 2, 30.0),
        ({"year": 1999}, 0, None),
    ],
)
def test_period_kpis_apply_only_period_filters(spark, selection, flights, mean_delay):
    monthly_df = summary(spark, "month_summary", UNEVEN_MONTHLY_FLIGHTS)
    (kpis,) = dashboard.period_kpis(
        monthly_df, create_single_filter(spark, **selection)
    ).collect()
    assert (kpis.scheduled_flights, kpis.average_arrival_delay_minutes) == (
        flights,
        mean_delay,
    )


def test_unknown_filter_name_raises(spark):
    with pytest.raises(ValueError, match="filter_airline"):
        create_single_filter(spark, airline="X1")


def test_top_route_without_coordinates_is_dropped_after_ranking(spark):
    flights = [*FLIGHTS, rows.flight(origin="BBB", dest="ZZZ")]
    routes_df = dashboard.busiest_routes(
        summary(spark, "route_summary", flights), create_single_filter(spark), limit=3
    )
    assert collect_by_key(routes_df, "traffic_rank", "origin", "destination") == {
        1: ("AAA", "BBB"),
        3: ("AAA", "CCC"),
    }


def test_airport_performance_uses_earliest_known_name(spark):
    monthly_dfs = [
        summary(
            spark,
            "airport_summary",
            [rows.flight(month=month)],
            [rows.airport(code, airport_name=name)],
        )
        for month, code, name in [
            (3, "AAA", "Renamed"),
            (2, "AAA", "Original"),
            (1, "CCC", "Other"),
        ]
    ]
    airports_df = dashboard.airport_performance(
        monthly_dfs[0].union(monthly_dfs[1]).union(monthly_dfs[2]),
        create_single_filter(spark),
    )
    assert collect_by_key(airports_df, "airport", "airport_name") == {
        "AAA": "Original",
        "BBB": "BBB",
    }


def test_document_id_matches_sha256_of_canonical_json(spark):
    codes = [
        "AAA",
        "",
        " a",
        'Q"\\/',
        "\b\t\n\f\r\x00\x1f\x7f",
        "Zoë",
        "\u2028\uffff",
        "\U0001f6eb",
        "it's",
    ]
    key_schema = SUMMARIES["airport_score"].key
    airports_df = spark.createDataFrame(
        [(-1, 12, code) for code in codes], to_ddl(key_schema)
    )
    ids_df = airports_df.withColumn("id", document_id("airport_score", key_schema))

    def compute_expected_id(code):
        payload = {
            "collection": "airport_score",
            "keys": {"report_year": -1, "report_month": 12, "airport": code},
        }
        return hashlib.sha256(
            json.dumps(payload, sort_keys=True, separators=(",", ":")).encode()
        ).hexdigest()

    assert collect_by_key(ids_df, "airport", "id") == {
        code: compute_expected_id(code) for code in codes
    }


def test_lookup_is_limited_to_first_ten_thousand_documents(spark):
    documents_df = spark.range(12 * 900).selectExpr(
        "2025 AS report_year",
        "int(id % 12 + 1) AS report_month",
        "format_string('%03d', id DIV 12) AS airport",
    )
    page = collect_by_key(
        dashboard.look_up_airports(documents_df, create_single_filter(spark)),
        "sort_order",
        "report_month",
        "airport",
    )
    # The first 11 months contain 9,900 documents, so the page ends at December's 100th airport.
    assert (len(page), page[1], page[10_000]) == (10_000, (1, "000"), (12, "099"))
