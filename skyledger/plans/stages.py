"""Stage definitions: output tables and commit record schemas."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from skyledger.operators.catalog import ANALYTICS_BUNDLE, SUMMARIES
from skyledger.operators.documents import DOCUMENT_SCHEMA
from skyledger.operators.enrichment import COVERAGE_CONDITIONS, ENRICHMENT_SCHEMA
from skyledger.operators.summaries import COUNT_MEASURES
from skyledger.schemas import (
    AIRPORT_SCHEMA,
    FLIGHT_SCHEMA,
    LINEAGE_SCHEMA,
    PERIOD_SCHEMA,
    RAW_AIRPORT_SCHEMA,
    RAW_FLIGHT_SCHEMA,
    REJECTION_SCHEMA,
    Columns,
)

FEED_SCHEMA = {"feed_id": "bigint"}
MONTH = FEED_SCHEMA | PERIOD_SCHEMA
SEASON_KEY = ("feed_id", "report_year", "season")

_COUNT_MAP_TYPE = "map<string,bigint>"
_RUN_SCHEMA = {
    "run_id": "string",
    "input_run_ids": "array<string>",
    "input_rows": "bigint",
    "table_rows": _COUNT_MAP_TYPE,
}
_FLIGHT_LINEAGE_SCHEMA = {"flight_source_sha256": "string"}
_THRESHOLD_SCHEMA = {"delay_threshold_minutes": "int"}


@dataclass(frozen=True)
class Table:
    """An output table of a stage. Its rows also include the stage's ``slot`` and ``version`` columns."""

    columns: Columns

    sorted_by: tuple[str, ...] = ()
    """Sort order of a feed's rows within a file, which enables data skipping on key lookups."""

    bulky: bool = False
    """Whether the table is as large as the input and is therefore written in read order, without sorting."""

    seasonal: bool = False
    """Whether each month stores a snapshot of its whole season as of its run. Readers get the latest snapshot."""


@dataclass(frozen=True)
class Stage:
    """A pipeline step whose output is published per logical partition.

    ``slot`` is the key of a logical partition: the unit that is built, validated and replaced atomically, such as
    one month of one feed. ``version`` identifies its inputs. ``figures`` are the stage-specific commit record fields.
    """

    name: str
    slot: Columns
    version: Columns
    figures: Columns
    tables: Mapping[str, Table] = field(default_factory=dict)

    guards_source: bool = False
    """Whether rebuilding a committed partition from a different version must be explicitly requested."""

    rebuilds_unrecorded: bool = False
    """Whether partitions with uncommitted data are rebuilt rather than rejected."""

    @property
    def partition(self) -> list[str]:
        """The ``slot`` columns used for directory partitioning. Feeds share files, as their cardinality can be high."""
        return [name for name in self.slot if name in PERIOD_SCHEMA]

    @property
    def record(self) -> Columns:
        """The schema of the stage's commit records."""
        run_schema = _RUN_SCHEMA if self.tables else {}
        return {
            **self.slot,
            **self.version,
            **run_schema,
            **self.figures,
            "processed_at": "timestamp",
        }

    def stored_columns(self, table: str) -> Columns:
        """Return the stored schema of a table, including the ``slot`` and ``version`` columns."""
        return {**self.slot, **self.version, **self.tables[table].columns}


def _build_count_schema(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "bigint")


def _build_summary_tables(
    names: Iterable[str], extra_columns: Columns
) -> dict[str, Table]:
    return {
        name: Table(
            {**extra_columns, **SUMMARIES[name].columns},
            sorted_by=tuple(
                column for column in SUMMARIES[name].key if column not in PERIOD_SCHEMA
            ),
            seasonal="report_month" not in SUMMARIES[name].key,
        )
        for name in names
    }


def _build_gold_stage(
    name: str, lineage_schema: Columns, tables: Iterable[str]
) -> Stage:
    metrics_schema = _build_count_schema(*COUNT_MEASURES) | {
        "table_flights": _COUNT_MAP_TYPE,
        "formulas": "map<string,string>",
    }
    return Stage(
        name,
        MONTH,
        {**lineage_schema, **_THRESHOLD_SCHEMA},
        metrics_schema,
        _build_summary_tables(tables, {}),
    )


def _build_serving_stage(name: str, collections: Iterable[str]) -> Stage:
    metrics_schema = _build_count_schema(
        "inserted_documents", "replaced_documents", "deleted_documents"
    )
    return Stage(
        name,
        MONTH,
        LINEAGE_SCHEMA | _THRESHOLD_SCHEMA,
        metrics_schema,
        _build_summary_tables(collections, DOCUMENT_SCHEMA),
    )


FLIGHT_BRONZE = Stage(
    name="flight_bronze",
    slot=MONTH,
    version={"source_file_name": "string", "sha256": "string"},
    figures=_build_count_schema("size_bytes", "row_count")
    | {"delivered_at": "timestamp", "file_uri": "string"},
)

AIRPORT_BRONZE = Stage(
    name="airport_bronze",
    slot=FEED_SCHEMA,
    version={"source_url": "string", "sha256": "string"},
    figures=_build_count_schema("snapshot_id", "size_bytes", "row_count")
    | {
        "column_count": "int",
        "retrieved_at": "timestamp",
        "license": "string",
        "file_uri": "string",
    },
)

FLIGHT_SILVER = Stage(
    name="flight_silver",
    slot=MONTH,
    version=_FLIGHT_LINEAGE_SCHEMA,
    figures=_build_count_schema(
        "accepted_rows", "rejected_rows", "cancelled_rows", "diverted_rows"
    )
    | {"rejection_reason_counts": _COUNT_MAP_TYPE},
    tables={
        "flights": Table(FLIGHT_SCHEMA, bulky=True),
        "rejected_flights": Table(RAW_FLIGHT_SCHEMA | REJECTION_SCHEMA),
    },
    guards_source=True,
    rebuilds_unrecorded=True,
)

AIRPORT_SILVER = Stage(
    name="airport_silver",
    slot=FEED_SCHEMA,
    version={"airport_source_sha256": "string"},
    figures=_build_count_schema(
        "snapshot_id", "accepted_rows", "rejected_rows", "distinct_iata_codes"
    )
    | {"rejection_reason_counts": _COUNT_MAP_TYPE},
    tables={
        "airports": Table(AIRPORT_SCHEMA, sorted_by=("iata",)),
        "rejected_airports": Table(RAW_AIRPORT_SCHEMA | REJECTION_SCHEMA),
    },
)

ENRICHED = Stage(
    name="enriched",
    slot=MONTH,
    version=LINEAGE_SCHEMA,
    figures=_build_count_schema("airport_rows", "flight_rows", *COVERAGE_CONDITIONS),
    tables={"enriched_flights": Table(FLIGHT_SCHEMA | ENRICHMENT_SCHEMA, bulky=True)},
)

CARRIER_GOLD = _build_gold_stage("carrier_gold", LINEAGE_SCHEMA, ["carrier_summary"])
ANALYTICS_GOLD = _build_gold_stage("analytics_gold", LINEAGE_SCHEMA, ANALYTICS_BUNDLE)
SERVING = _build_serving_stage("serving", SUMMARIES)

# For stores without airport reference data: summaries that don't need it, and route documents without names.
PERIOD_GOLD = _build_gold_stage(
    "period_gold",
    _FLIGHT_LINEAGE_SCHEMA,
    ["month_summary", "season_summary", "cancellation_summary"],
)
ROUTE_SERVING = _build_serving_stage("route_serving", ["route_summary"])

LANDING_STAGES = (FLIGHT_BRONZE, AIRPORT_BRONZE)
GOLD_STAGES = (CARRIER_GOLD, ANALYTICS_GOLD, PERIOD_GOLD)
SERVING_STAGES = (SERVING, ROUTE_SERVING)
TABLE_STAGES = (FLIGHT_SILVER, AIRPORT_SILVER, ENRICHED, *GOLD_STAGES, *SERVING_STAGES)
STAGES = {stage.name: stage for stage in (*LANDING_STAGES, *TABLE_STAGES)}
