"""Source column names and types. Schemas are declared explicitly and never inferred from data."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

# Ordered mapping of column name to SQL type.
Columns = Mapping[str, str]

# The monthly partition a file came from, regardless of the dates in its rows.
PERIOD_SCHEMA = {"report_year": "int", "report_month": "int"}

# Fields used from a monthly on-time file: (column name, CSV header name, type after validation).
_FLIGHT_FIELDS = (
    ("source_year", "Year", "int"),
    ("source_month", "Month", "int"),
    ("day_of_month", "DayofMonth", "int"),
    ("day_of_week", "DayOfWeek", "int"),
    ("flight_date", "FlightDate", "date"),
    ("reporting_airline", "Reporting_Airline", "string"),
    ("dot_id", "DOT_ID_Reporting_Airline", "int"),
    ("flight_number", "Flight_Number_Reporting_Airline", "int"),
    ("origin_airport_id", "OriginAirportID", "int"),
    ("origin", "Origin", "string"),
    ("origin_city_name", "OriginCityName", "string"),
    ("origin_state", "OriginState", "string"),
    ("dest_airport_id", "DestAirportID", "int"),
    ("dest", "Dest", "string"),
    ("dest_city_name", "DestCityName", "string"),
    ("dest_state", "DestState", "string"),
    ("crs_dep_time", "CRSDepTime", "string"),
    ("dep_time_blk", "DepTimeBlk", "string"),
    ("dep_delay", "DepDelay", "double"),
    ("dep_del15", "DepDel15", "double"),
    ("arr_delay", "ArrDelay", "double"),
    ("arr_delay_minutes", "ArrDelayMinutes", "double"),
    ("arr_del15", "ArrDel15", "double"),
    ("cancelled", "Cancelled", "boolean"),
    ("cancellation_code", "CancellationCode", "string"),
    ("diverted", "Diverted", "boolean"),
    ("flights", "Flights", "double"),
    ("distance", "Distance", "double"),
)
FLIGHT_FILE_COLUMN_COUNT = 110
FLIGHT_HEADERS = {name: header for name, header, _ in _FLIGHT_FIELDS}
SOURCE_FLIGHT_SCHEMA = {name: dtype for name, _, dtype in _FLIGHT_FIELDS}
RAW_FLIGHT_SCHEMA = dict.fromkeys(SOURCE_FLIGHT_SCHEMA, "string")

# An accepted flight's source year and month match its reporting period, so they are dropped as redundant.
FLIGHT_SCHEMA = {
    name: dtype
    for name, dtype in SOURCE_FLIGHT_SCHEMA.items()
    if name not in ("source_year", "source_month")
}

# Natural key of a flight. It is not unique in the source data, and every duplicate is counted.
FLIGHT_KEY = ("flight_date", "reporting_airline", "flight_number", "origin", "dest")

# Fields of a headerless airport CSV, in file order, with their types after validation.
AIRPORT_SCHEMA = {
    "airport_id": "int",
    "airport_name": "string",
    "city": "string",
    "country": "string",
    "iata": "string",
    "icao": "string",
    "latitude": "double",
    "longitude": "double",
    "altitude": "int",
    "utc_offset": "double",
    "dst": "string",
    "tz_name": "string",
    "facility_type": "string",
    "data_source": "string",
}
RAW_AIRPORT_SCHEMA = dict.fromkeys(AIRPORT_SCHEMA, "string")

REJECTION_SCHEMA = {"rejection_reasons": "array<string>"}
LINEAGE_SCHEMA = {"flight_source_sha256": "string", "airport_source_sha256": "string"}


class SchemaError(ValueError):
    """Raised when required columns are missing, duplicated or of the wrong type."""


def to_ddl(schema: Columns) -> str:
    """Format the schema as a DDL string for Spark readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in schema.items())


def create_empty_df(spark: SparkSession, schema: Columns) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it are optimized away."""
    return spark.range(1).limit(0).selectExpr(*null_column_exprs(schema))


def null_column_exprs(schema: Columns) -> list[str]:
    """Return a typed NULL SQL expression for each column in the schema."""
    return [f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in schema.items()]


def require_columns(df: DataFrame, required: Iterable[str], label: str) -> None:
    """Raise SchemaError listing the duplicated or missing required columns, before any Spark job runs."""
    actual, required = df.columns, sorted(required)
    if duplicates := [name for name in required if actual.count(name) > 1]:
        raise SchemaError(f"{label} repeat columns: {', '.join(duplicates)}")
    if missing := [name for name in required if name not in actual]:
        raise SchemaError(f"{label} lack columns: {', '.join(missing)}")


def require_types(actual: Columns, expected: Columns, label: str) -> None:
    """Raise SchemaError if any expected column is missing or has a different type."""
    mismatches = [
        f"{name} is {actual.get(name, 'absent')}, not {dtype}"
        for name, dtype in expected.items()
        if actual.get(name) != dtype
    ]
    if mismatches:
        raise SchemaError(f"{label}: {'; '.join(mismatches)}")
