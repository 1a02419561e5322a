"""Builders for small test inputs. All flights, airports, files and checksums are synthetic."""

import hashlib
from datetime import UTC, date, datetime, timedelta

import pyarrow as pa

from skyledger.schemas import (
    FLIGHT_FILE_COLUMN_COUNT,
    FLIGHT_HEADERS,
    RAW_AIRPORT_SCHEMA,
    RAW_FLIGHT_SCHEMA,
)

_INT = pa.int32()
_LONG = pa.int64()
_TEXT = pa.string()
_TIME = pa.timestamp("us", "UTC")
_PERIOD = {"report_year": _INT, "report_month": _INT}
_LINEAGE = {
    "lineage": pa.struct(
        {"flight_source_sha256": _TEXT, "airport_source_sha256": _TEXT}
    )
}
_FLIGHTS = _PERIOD | dict.fromkeys(["source_sha256", *RAW_FLIGHT_SCHEMA], _TEXT)
CARRIER_COUNTS = [
    f"{kind}_flights"
    for kind in ("scheduled", "operated", "arrival_result", "delayed", "cancelled")
]
CARRIER_RATIOS = [
    "average_arrival_delay_minutes",
    "arrival_delay_rate",
    "cancellation_rate",
]

SCHEMAS = {
    "flight_records": _FLIGHTS,
    "flight_reissues": _FLIGHTS,
    "airport_records": dict.fromkeys([*RAW_AIRPORT_SCHEMA, "source_sha256"], _TEXT),
    "airport_reissues": dict.fromkeys([*RAW_AIRPORT_SCHEMA, "source_sha256"], _TEXT),
    "flight_files": {
        "file_id": _LONG,
        "feed_id": _LONG,
        **_PERIOD,
        "delivered_at": _TIME,
    }
    | {"file_name": _TEXT, "expected_rows": _LONG, "file_text": _TEXT},
    "airport_files": {"snapshot_id": _LONG, "feed_id": _LONG, "retrieved_at": _TIME}
    | {"source_url": _TEXT, "file_text": _TEXT},
    "dashboard_filters": {"filter_id": _LONG, "filter_year": _INT}
    | {
        f"filter_{name}": _TEXT
        for name in ("month", "season", "carrier", "airport", "route")
    },
    "bronze_manifests": {
        "slot_id": _LONG,
        **_PERIOD,
        "size_bytes": _LONG,
        "source_rows": _LONG,
        "ingested_at": _TIME,
    }
    | dict.fromkeys(
        [
            "folder_uri",
            "source_file_name",
            "file_uri",
            "source_sha256",
            "airport_sha256",
        ],
        _TEXT,
    ),
    "stored_objects": {
        "uri": _TEXT,
        "slot_id": _LONG,
        "dataset": _TEXT,
        "size_bytes": _LONG,
        "modified_at": _TIME,
    },
    "run_records": {"slot_id": _LONG, "stage": _TEXT, **_LINEAGE, "processed_at": _TIME}
    | dict.fromkeys(["input_rows", "output_rows", "rejected_rows"], _LONG),
    "served_carriers": {"slot_id": _LONG, "reporting_airline": _TEXT, **_LINEAGE}
    | dict.fromkeys(CARRIER_COUNTS, _LONG)
    | dict.fromkeys(CARRIER_RATIOS, pa.float64()),
}

_UNUSED_HEADERS = [
    f"Extra{i}" for i in range(FLIGHT_FILE_COLUMN_COUNT - len(FLIGHT_HEADERS) - 1)
]
VALID_HEADER = [*FLIGHT_HEADERS.values(), *_UNUSED_HEADERS, ""]


def make_arrow_table(name, rows):
    return pa.Table.from_pylist(list(rows), pa.schema(SCHEMAS[name]))


def make_df(spark, name, rows):
    return spark.createDataFrame(make_arrow_table(name, rows))


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def make_timestamp(hours):
    return datetime(2025, 1, 1, tzinfo=UTC) + timedelta(hours=hours)


def flight(year=2025, month=1, day=6, **changes):
    """Build a raw flight record with valid defaults, overridden by ``changes``."""
    flight_date = date(year, month, day)
    defaults = {
        "source_sha256": f"first-{year}-{month}",
        "source_year": year,
        "source_month": month,
        "day_of_month": day,
        "day_of_week": flight_date.isoweekday(),
        "flight_date": flight_date,
        "reporting_airline": "X1",
        "dot_id": 1,
        "flight_number": 100,
        "origin_airport_id": 1,
        "origin": "AAA",
        "origin_city_name": "Aton, AA",
        "origin_state": "AA",
        "dest_airport_id": 2,
        "dest": "BBB",
        "dest_city_name": "Beton, BB",
        "dest_state": "BB",
        "crs_dep_time": "0905",
        "dep_time_blk": "0900-0959",
        **dict.fromkeys(
            ["dep_delay", "dep_del15", "arr_delay", "arr_delay_minutes", "arr_del15"],
            "0.00",
        ),
        "cancelled": "0.00",
        "cancellation_code": None,
        "diverted": "0.00",
        "flights": "1.00",
        "distance": "500.00",
    }
    return {"report_year": year, "report_month": month} | _as_text(defaults | changes)


def airport(iata="AAA", **changes):
    """Build a raw airport record with valid defaults, overridden by ``changes``."""
    identifiers = [1, f"{iata} Field", "Aton", "Aland", iata, "QAAA"]
    values = [*identifiers, 10.5, -20.25, 100, -5, "A", "Aland/Aton", "airport", "Test"]
    return _as_text(
        dict(zip(RAW_AIRPORT_SCHEMA, values, strict=True))
        | {"source_sha256": "list-1"}
        | changes
    )


def flight_csv(flights, header=VALID_HEADER, line_end="\n"):
    column_by_header = {
        header_name: name for name, header_name in FLIGHT_HEADERS.items()
    }
    records = [
        [row.get(column_by_header.get(header_name)) for header_name in header]
        for row in flights
    ]
    return "".join(
        _csv_line(fields, null="") + line_end
        for fields in [[header_name or None for header_name in header], *records]
    )


def airport_csv(airports, line_end="\n"):
    return "".join(
        _csv_line([row[name] for name in RAW_AIRPORT_SCHEMA], null=r"\N") + line_end
        for row in airports
    )


def flight_file(
    file_id,
    text,
    feed_id=1,
    year=2025,
    month=1,
    hour=None,
    name="flights.csv",
    expected_rows=None,
):
    delivered_at = make_timestamp(file_id if hour is None else hour)
    values = [file_id, feed_id, year, month, delivered_at, name, expected_rows, text]
    return dict(zip(SCHEMAS["flight_files"], values, strict=True))


def airport_file(
    snapshot_id, text, feed_id=1, hour=None, url="https://lists.invalid/airports.dat"
):
    values = [
        snapshot_id,
        feed_id,
        make_timestamp(snapshot_id if hour is None else hour),
        url,
        text,
    ]
    return dict(zip(SCHEMAS["airport_files"], values, strict=True))


def _as_text(fields):
    return {
        name: None if value is None else str(value) for name, value in fields.items()
    }


def _csv_line(fields, null):
    return ",".join(
        null if field is None else '"' + field.replace('"', '""') + '"'
        for field in fields
    )
