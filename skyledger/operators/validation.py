"""Splits raw flights and airports into typed, accepted rows and rejected rows with their rejection reasons.

Validation is row-level, so it adds no shuffle and works unchanged on streams. Columns outside the source
schema, such as the period or a file id, pass through.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.rules import (
    Rules,
    violates_any_rule,
    violated_rules,
    exclude_from_codegen,
    passes_all_rules,
)
from skyledger.functions.text import (
    ONE,
    ZERO,
    blank,
    convert,
    has_valid_format,
    read_as,
)
from skyledger.schemas import (
    AIRPORT_SCHEMA,
    FLIGHT_SCHEMA,
    PERIOD_SCHEMA,
    SOURCE_FLIGHT_SCHEMA,
    Columns,
    require_columns,
)

_FLAG_COLUMNS = ("cancelled", "diverted")
_FLIGHT_CAST_EXPRS = [
    name if data_type == "string" else f"{convert(name, data_type)} AS {name}"
    for name, data_type in FLIGHT_SCHEMA.items()
]

# Returns a SQL expression that parses a string column as the given SQL type.
_ColumnParser = Callable[[str, str], str]


def _is_not_blank(column: str) -> str:
    return f"trim({column}) != ''"


def _is_blank_or_parseable(
    column: str, data_type: str, parse: _ColumnParser = read_as
) -> str:
    return (
        f"({parse(column, data_type)} IS NOT NULL OR trim({column}) = '') IS NOT FALSE"
    )


def _check_if_parseable(
    column: str, data_type: str, condition: str, parse: _ColumnParser = read_as
) -> str:
    """Apply ``condition`` only to parseable values. Parse failures have their own rule, so each is reported once."""
    return f"({parse(column, data_type)} {condition}) IS NOT FALSE"


def _build_flight_rules(parse: _ColumnParser) -> Rules:
    """Map each flight rejection reason, in reporting order, to the condition that a valid row must satisfy."""

    def is_integer(column: str) -> str:
        return f"{parse(column, 'int')} IS NOT NULL"

    def is_binary_flag(column: str) -> str:
        return f"{column} <=> {ZERO} OR {parse(column, 'double')} IN (0, 1)"

    def is_zero_or_optional_double(column: str) -> str:
        return (
            f"{column} <=> {ZERO} OR {_is_blank_or_parseable(column, 'double', parse)}"
        )

    return {
        "invalid_year": is_integer("source_year"),
        "unexpected_year": _check_if_parseable(
            "source_year", "int", "= report_year", parse
        ),
        "invalid_month": is_integer("source_month"),
        "unexpected_month": _check_if_parseable(
            "source_month", "int", "= report_month", parse
        ),
        "invalid_day_of_month": is_integer("day_of_month"),
        "invalid_day_of_week": is_integer("day_of_week"),
        "invalid_flight_date": f"{parse('flight_date', 'date')} IS NOT NULL",
        "missing_reporting_airline": _is_not_blank("reporting_airline"),
        "missing_origin": _is_not_blank("origin"),
        "missing_destination": _is_not_blank("dest"),
        "invalid_dot_id_reporting_airline": is_integer("dot_id"),
        "invalid_flight_number_reporting_airline": is_integer("flight_number"),
        "invalid_originairportid": is_integer("origin_airport_id"),
        "invalid_destairportid": is_integer("dest_airport_id"),
        "invalid_cancelled": is_binary_flag("cancelled"),
        "invalid_diverted": is_binary_flag("diverted"),
        "invalid_depdelay": _is_blank_or_parseable("dep_delay", "double", parse),
        "invalid_depdel15": is_zero_or_optional_double("dep_del15"),
        "invalid_arrdelay": _is_blank_or_parseable("arr_delay", "double", parse),
        "invalid_arrdelayminutes": is_zero_or_optional_double("arr_delay_minutes"),
        "invalid_arrdel15": is_zero_or_optional_double("arr_del15"),
        "invalid_flights": f"flights <=> {ONE} OR {parse('flights', 'double')} > 0",
        "invalid_distance": f"{parse('distance', 'double')} >= 0",
    }


FLIGHT_RULES = _build_flight_rules(read_as)

# Accepts the same rows as FLIGHT_RULES but is cheaper: the format is checked once per row, so it cannot
# report a specific rejection reason.
_FLIGHT_ACCEPTANCE_RULES = {
    **_build_flight_rules(convert),
    "grammar": has_valid_format(SOURCE_FLIGHT_SCHEMA),
}

# Maps each airport rejection reason, in reporting order, to the condition that a valid row must satisfy.
AIRPORT_RULES: Rules = {
    "invalid_airport_id": f"{read_as('airport_id', 'int')} > 0",
    "missing_name": _is_not_blank("airport_name"),
    "missing_iata": _is_not_blank("iata"),
    "invalid_iata": blank("iata") + r" OR trim(iata) RLIKE r'\A[A-Z]{3}\z'",
    "missing_latitude": _is_not_blank("latitude"),
    "invalid_latitude": _is_blank_or_parseable("latitude", "double"),
    "latitude_out_of_range": _check_if_parseable(
        "latitude", "double", "BETWEEN -90 AND 90"
    ),
    "missing_longitude": _is_not_blank("longitude"),
    "invalid_longitude": _is_blank_or_parseable("longitude", "double"),
    "longitude_out_of_range": _check_if_parseable(
        "longitude", "double", "BETWEEN -180 AND 180"
    ),
    "invalid_altitude": _is_blank_or_parseable("altitude", "int"),
    "invalid_timezone": _is_blank_or_parseable("utc_offset", "double"),
    "invalid_type": "lower(trim(facility_type)) = 'airport'",
}


def cast_flights(raw: DataFrame) -> DataFrame:
    """Cast raw flights to the source schema without dropping rows. Unparseable values become null."""
    require_columns(raw, SOURCE_FLIGHT_SCHEMA, "Raw flights")
    cast_exprs = [
        f"{read_as(name, data_type)} AS {name}"
        for name, data_type in SOURCE_FLIGHT_SCHEMA.items()
    ]
    return raw.selectExpr(
        *_get_passthrough_columns(raw, SOURCE_FLIGHT_SCHEMA), *cast_exprs
    )


def accept_flights(raw: DataFrame) -> DataFrame:
    """Return the flights that pass every rule, cast to the flight schema. String columns are not trimmed."""
    require_columns(raw, PERIOD_SCHEMA | SOURCE_FLIGHT_SCHEMA, "Raw flights")
    return raw.filter(passes_all_rules(_FLIGHT_ACCEPTANCE_RULES)).selectExpr(
        *_get_passthrough_columns(raw, SOURCE_FLIGHT_SCHEMA), *_FLIGHT_CAST_EXPRS
    )


def accept_flights_all_columns(raw: DataFrame) -> DataFrame:
    """Return the same rows as ``accept_flights``, with a query plan tuned for callers that read every column."""
    return accept_flights(raw.filter(exclude_from_codegen(F.lit(True))))


def classify_flights(raw: DataFrame) -> DataFrame:
    """Validate in one pass, returning every flight with ``is_rejected``, the typed columns and a ``rejected`` array.

    The typed columns are only meaningful for accepted flights. For rejected flights, ``rejected`` holds the raw
    source values.
    """
    require_columns(raw, PERIOD_SCHEMA | SOURCE_FLIGHT_SCHEMA, "Raw flights")
    # Select the flag last. Spark would generate a variant of it for every subset of the casts aliased after it.
    cast_exprs = [
        F.expr(f"{convert(name, data_type)} AS typed_{name}")
        for name, data_type in FLIGHT_SCHEMA.items()
        if data_type != "string"
    ]
    return raw.select(
        "*",
        *cast_exprs,
        exclude_from_codegen(violates_any_rule(_FLIGHT_ACCEPTANCE_RULES)).alias(
            "is_rejected"
        ),
    ).selectExpr(
        *_get_passthrough_columns(raw, SOURCE_FLIGHT_SCHEMA),
        "is_rejected",
        *[
            name if data_type == "string" else f"typed_{name} AS {name}"
            for name, data_type in FLIGHT_SCHEMA.items()
        ],
        f"if(is_rejected, array({', '.join(SOURCE_FLIGHT_SCHEMA)}), NULL) AS rejected",
    )


def get_quarantined_flights(classified: DataFrame) -> DataFrame:
    """Derive the ``reject_flights`` output from classified flights. Reasons are computed for rejected rows only."""
    source_exprs = [
        f"rejected[{index}] AS {name}"
        for index, name in enumerate(SOURCE_FLIGHT_SCHEMA)
    ]
    rejected = (
        classified.filter("is_rejected")
        .drop("is_rejected", *FLIGHT_SCHEMA)
        .selectExpr("* EXCEPT (rejected)", *source_exprs)
    )
    return _with_rejection_reasons(rejected, FLIGHT_RULES)


def accept_cancellations(raw: DataFrame) -> DataFrame:
    """Return the accepted flights that were cancelled. Filtering on the flag first lets most rows skip validation."""
    return accept_flights(raw.filter(convert("cancelled", "boolean")))


def reject_flights(raw: DataFrame) -> DataFrame:
    """Return the flights that violate any rule, unchanged, with every reason in ``rejection_reasons``."""
    require_columns(raw, PERIOD_SCHEMA | SOURCE_FLIGHT_SCHEMA, "Raw flights")
    return _with_rejection_reasons(
        raw.filter(exclude_from_codegen(violates_any_rule(_FLIGHT_ACCEPTANCE_RULES))),
        FLIGHT_RULES,
    )


def accept_airports(raw: DataFrame) -> DataFrame:
    """Return the airports that pass every rule, with numeric columns cast and string columns trimmed."""
    require_columns(raw, AIRPORT_SCHEMA, "Raw airports")
    cast_exprs = [
        (
            f"trim({name}) AS {name}"
            if data_type == "string"
            else f"{convert(name, data_type)} AS {name}"
        )
        for name, data_type in AIRPORT_SCHEMA.items()
    ]
    return raw.filter(passes_all_rules(AIRPORT_RULES)).selectExpr(
        *_get_passthrough_columns(raw, AIRPORT_SCHEMA), *cast_exprs
    )


def reject_airports(raw: DataFrame) -> DataFrame:
    """Return the airports that violate any rule, unchanged, with every reason in ``rejection_reasons``."""
    require_columns(raw, AIRPORT_SCHEMA, "Raw airports")
    return _with_rejection_reasons(
        raw.filter(violates_any_rule(AIRPORT_RULES)), AIRPORT_RULES
    )


def compute_flight_quality(raw: DataFrame, by: Iterable[str]) -> DataFrame:
    """Count accepted and rejected flights per ``by`` group in one pass, without materializing the rows."""
    require_columns(raw, PERIOD_SCHEMA | SOURCE_FLIGHT_SCHEMA, "Raw flights")
    flag_counts = [
        f"count_if(is_accepted AND {convert(flag, 'boolean')}) AS {flag}_rows"
        for flag in _FLAG_COLUMNS
    ]
    return _count_validation_results(raw, _FLIGHT_ACCEPTANCE_RULES, by, *flag_counts)


def compute_airport_quality(raw: DataFrame, by: Iterable[str]) -> DataFrame:
    """Count accepted and rejected airports per ``by`` group, without materializing the rows.

    A list with fewer ``distinct_iata_codes`` than accepted rows has duplicate codes and is unusable.
    """
    require_columns(raw, AIRPORT_SCHEMA, "Raw airports")
    distinct_codes_sql = (
        "count(DISTINCT if(is_accepted, trim(iata), NULL)) AS distinct_iata_codes"
    )
    return _count_validation_results(raw, AIRPORT_RULES, by, distinct_codes_sql)


def _count_validation_results(
    raw: DataFrame, rules: Rules, by: Iterable[str], *extra_aggs: str
) -> DataFrame:
    agg_exprs = [
        "count(*) AS input_rows",
        "count_if(is_accepted) AS accepted_rows",
        "count_if(NOT is_accepted) AS rejected_rows",
        *extra_aggs,
    ]
    return (
        raw.withColumn("is_accepted", ~violates_any_rule(rules))
        .groupBy(*by)
        .agg(*map(F.expr, agg_exprs))
    )


def _with_rejection_reasons(rejected: DataFrame, rules: Rules) -> DataFrame:
    return rejected.withColumn("rejection_reasons", violated_rules(rules))


def _get_passthrough_columns(raw: DataFrame, source_schema: Columns) -> list[str]:
    return [f"`{name}`" for name in raw.columns if name not in source_schema]
