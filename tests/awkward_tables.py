"""Generate small versions of all input tables with many edge cases. All data, valid or malformed, is synthetic."""

from random import Random

import pyarrow.parquet as pq

from skyledger.operators.bookkeeping import STAGE_DATASETS
from skyledger.schemas import AIRPORT_SCHEMA, SOURCE_FLIGHT_SCHEMA
from tests import rows

AIRPORT_CODES = ["AAA", "BBB", "CCC", "DDD", "EEE", "FFF"]
EDGE_CASE_CODES = [
    " AAA",
    "bbb",
    "ZZZ",
    "A|B",
    "Zoë",
    "\U0001f6eb",
    "Ａ",
    'Q"\\/',
    "\t",
    "A\x7f\x1f",
    "REJ",
    "DUP",
]
EDGE_CASE_VALUES = {
    "int": [
        None,
        "",
        " ",
        "07",
        "+7",
        " 7\t",
        "7.0",
        "1e2",
        "-3",
        "2147483648",
        "٧",
        "x",
    ],
    "double": [
        None,
        "",
        "  ",
        "\t",
        *"15 14.99 1.5e1 .5 5. 20d 3F".split(),
        " -4 ",
        "-0.0",
        "1,2",
        "91",
        "x",
    ],
    "boolean": [None, "", "1", "0", "1e0", " 1.0 ", "2", "true", "0.5"],
    "date": [
        None,
        "",
        "2024",
        "2024-2",
        "2024-2-29",
        "2023-02-29",
        "2024-03-10T07",
        " 2024-3-1 x",
        "03/10/2024",
    ],
    "string": [
        None,
        "",
        "  ",
        " B ",
        "b",
        "UNKNOWN",
        "2400",
        "2460",
        "0000",
        "905",
        'say "hi", go',
    ],
}
# Strings that Spark's casts accept even though they are not valid integers, numbers or dates.
OUT_OF_GRAMMAR_VALUES = {
    "int": ["\x017", "7\x7f", "+"],
    "double": ["0x1p4", "\x011", "1\x00", "-NaN"],
    "boolean": ["0x1p0", "\x1f0"],
    "date": [
        "202501",
        "2025011",
        "20250-01-05",
        "-2025-01-05",
        "+2025-01-05",
        "\x012025-01-05",
    ],
    "string": [],
}
NON_FINITE_VALUES = ["NaN", "nan", "Inf", "-Infinity"]
MONTHS = [
    (2023, 11),
    (2023, 12),
    (2024, 1),
    (2024, 3),
    (2024, 11),
    (2024, 12),
    (2025, 1),
    (2025, 2),
    (2025, 3),
]


def generate_tables(seed):
    """Generate the rows of every table, keyed by table name."""
    rng = Random(seed)
    return {
        "flight_records": _generate_flight_records(rng),
        "flight_reissues": _generate_flight_reissues(rng),
        "airport_records": _generate_airports(rng)
        + [rows.airport("DUP"), rows.airport(" DUP", source_sha256="list-2")],
        "flight_files": _generate_flight_files(rng),
        "airport_files": _generate_airport_files(rng),
        "dashboard_filters": _generate_filters(rng),
        **_generate_metadata_tables(rng),
        "airport_reissues": _generate_revised_airports(),
    }


def write(folder, tables):
    """Write ``tables`` to ``folder`` as Parquet. Omitted tables are written empty."""
    for name in rows.SCHEMAS:
        pq.write_table(
            rows.make_arrow_table(name, tables.get(name, [])),
            folder / f"{name}.parquet",
        )
    return folder


def _flights(rng, year, month, count, **overrides):
    flights = []
    for _ in range(count):
        cancelled = rng.random() < 0.2
        fields = {
            "reporting_airline": rng.choice(
                ["X1", "X1", "X1", "X2", "X3", "x1", "X1 "]
            ),
            "flight_number": rng.choice([100, 100, "0100", 200]),
            "origin": rng.choice(AIRPORT_CODES * 6 + EDGE_CASE_CODES),
            "dest": rng.choice(AIRPORT_CODES * 6 + EDGE_CASE_CODES),
            "crs_dep_time": rng.choice(
                ["0000", "0230", "0600", "1200", "1201", "1800", "2359", "2400"]
            ),
            "dep_delay": rng.choice([None, -5, 0, 14, 15, 40, 200]),
            "arr_delay": rng.choice([None, -9, 0, 5, 14, 15, 60, 180]),
            "cancelled": int(cancelled),
            "cancellation_code": (
                rng.choice(["A", "B", "C", "D", "E", None]) if cancelled else None
            ),
            "diverted": int(rng.random() < 0.1),
            "distance": rng.choice([0, 100, 100, 700, 1500]),
        }
        if rng.random() < 0.5:
            name, dtype = rng.choice(list(SOURCE_FLIGHT_SCHEMA.items()))
            fields[name] = rng.choice(EDGE_CASE_VALUES[dtype])
        flight = rows.flight(
            year, month, rng.choice([1, 2, 10, 28]), **fields | overrides
        )
        flights += [flight] * rng.choice([1, 1, 1, 2])
    return flights


def _generate_flight_records(rng):
    flights = [
        flight for year, month in MONTHS for flight in _flights(rng, year, month, 120)
    ]
    for year, month in MONTHS:
        flights += [
            rows.flight(year, month, flight_number=7, arr_delay=30)
        ] * rng.choice([9, 10, 12])
    for name, dtype in SOURCE_FLIGHT_SCHEMA.items():
        flights += [
            rows.flight(2024, 3, **{name: text}) for text in EDGE_CASE_VALUES[dtype]
        ]
    for name in (
        "dep_delay",
        "arr_delay",
        "arr_delay_minutes",
        "flights",
        "distance",
        "cancelled",
    ):
        flights += [
            rows.flight(2023, 11, reporting_airline="X9", **{name: text})
            for text in NON_FINITE_VALUES
        ]
    for name, dtype in SOURCE_FLIGHT_SCHEMA.items():
        flights += [
            rows.flight(2024, 3, **{"cancelled": 1, name: text})
            for text in OUT_OF_GRAMMAR_VALUES[dtype]
        ]
    flights += _flights(rng, 2024, 1, 3, source_sha256="greater")
    flights += _flights(rng, 2024, 4, 5, cancelled=1)
    flights += _flights(rng, 2024, 7, 5, origin=None) + _flights(
        rng, 2025, 4, 5, flights=0
    )
    rng.shuffle(flights)
    return flights


def _generate_flight_reissues(rng):
    return [
        *_flights(rng, 2023, 12, 5, source_sha256="second", origin=" "),
        *_flights(rng, 2024, 2, 40, source_sha256="second"),
        *[rows.flight(2024, 3, source_sha256="second")] * 2,
        *_flights(rng, 2024, 11, 20),
        *_flights(rng, 2025, 1, 60, source_sha256=""),
    ]


def _generate_airports(rng):
    airports = [
        rows.airport(code, latitude=n * 3 - 5, longitude=(-1) ** n * 179)
        for n, code in enumerate(AIRPORT_CODES)
    ]
    airports += [
        rows.airport("rej"),
        rows.airport("POL", latitude=-90, longitude=180, facility_type=" AirPort "),
    ]
    airports += [
        rows.airport("NAN", latitude="NaN"),
        rows.airport("TAB\t"),
        rows.airport("NUL", city=r"\N "),
    ]
    for letter in "ABCDEFGHIJKLMNOPQRSTUVWXYZ":
        name, dtype = rng.choice(list(AIRPORT_SCHEMA.items()))
        airports.append(
            rows.airport(
                **{"iata": f"QQ{letter}", name: rng.choice(EDGE_CASE_VALUES[dtype])}
            )
        )
    return airports


def _generate_revised_airports():
    """Generate renamed, relocated, reformatted, duplicated, newly invalid and corrected airports; omit the rest."""
    changes = {
        "AAA": {"airport_name": "New name", "latitude": -5, "longitude": 179},
        "BBB": {},
        "CCC": {"airport_name": " CCC Field", "latitude": "1.0", "longitude": "179d"},
        "DDD": {},
        " DDD": {},
        "EEE": {"latitude": "0x1p4"},
        "DUP": {},
    }
    return [
        rows.airport(code, source_sha256="revised", **fields)
        for code, fields in changes.items()
    ]


def _generate_flight_files(rng):
    header = rows.VALID_HEADER
    drifted_headers = [
        header[::-1],
        header[1:],
        [*header, "More"],
        ["Dest", *header[1:]],
        [*header[:-2], "", ""],
    ]
    headers = [header] * 6 + drifted_headers
    corruptions = [
        lambda text: "",
        lambda text: "\ufeff" + text,
        lambda text: "\n" + text,
        lambda text: text + " \t\n",
        lambda text: text + text,
        lambda text: text.split("\n")[0],
        lambda text: text.rstrip("\r\n"),
        lambda text: text[: text.rindex(',"') + 2],
        lambda text: text[: text.rindex(',"') + 4],
        lambda text: text.replace("Aton", "A\rton"),
        lambda text: text.rstrip("\r\n") + ",surplus" * 30_000 + "\n",
    ]
    names = ["flights.csv"] * 8 + [
        "../_ö [1]*.csv",
        "FLIGHTS.CSV",
        "flights.csv ",
        "notes.txt",
    ]
    files = []
    for feed_id in (-1, 1, 2, 3, 4, 5, 2**40):
        for year, month in rng.sample(MONTHS[:6], 5):
            text = ""
            for _ in range(rng.choice([1, 1, 2, 4])):
                if not text or rng.random() < 0.5:
                    flights = _flights(rng, year, month, 8)
                    text = rows.flight_csv(
                        flights, rng.choice(headers), rng.choice(["\n", "\r\n"])
                    )
                    text = rng.choice(corruptions)(text) if rng.random() < 0.6 else text
                delivery = {"hour": rng.randrange(4), "name": rng.choice(names)}
                delivery["expected_rows"] = rng.choice(
                    [None, None, None, 3, text.count("\n") - 1]
                )
                files.append(
                    rows.flight_file(len(files), text, feed_id, year, month, **delivery)
                )
    return files


def _generate_airport_files(rng):
    corruptions = [
        lambda text: "",
        lambda text: "<html>gone</html>",
        lambda text: "\ufeff" + text,
        lambda text: text + "\n",
        lambda text: text + text,
        lambda text: text.rstrip("\r\n"),
        lambda text: text.rstrip('"\r\n'),
        lambda text: text.replace('"Aton"', ""),
        lambda text: text.replace('"Aton"', "A,ton", 1),
    ]
    files = []
    for feed_id in range(8):
        text = ""
        for _ in range(5):
            if not text or rng.random() < 0.7:
                text = rows.airport_csv(
                    _generate_airports(rng), rng.choice(["\n", "\r\n"])
                )
                text = rng.choice(corruptions)(text) if rng.random() < 0.6 else text
            url = rng.choice(["https://a.invalid"] * 3 + ["https://b.invalid"])
            files.append(
                rows.airport_file(len(files), text, feed_id, rng.randrange(3), url)
            )
    return files


def _generate_filters(rng):
    choices = {
        "filter_year": [None, None, 2023, 2024, 2025, 1999],
        "filter_month": [
            None,
            "",
            "all",
            "all",
            "ALL",
            "1",
            " 03",
            "12",
            "13",
            "3.0",
            " ",
        ],
        "filter_season": [
            None,
            None,
            "",
            "winter",
            "spring",
            "summer",
            "autumn",
            "Winter",
        ],
        "filter_carrier": [None, None, "", "X1", "X1 ", "none"],
        "filter_airport": [None, None, "", "AAA", "bbb", " "],
        "filter_route": [
            None,
            None,
            None,
            "",
            "AAA|BBB",
            "AAA|A|B",
            "A|B|AAA",
            "AAA",
            "|",
        ],
    }
    filters = [
        {name: rng.choice(values) for name, values in choices.items()}
        for _ in range(80)
    ]
    return [
        {"filter_id": filter_id, **fields}
        for filter_id, fields in enumerate([{}, *filters])
    ]


def _generate_metadata_tables(rng):
    def perturb(value, *alternatives):
        return value if rng.random() < 0.85 else rng.choice([None, *alternatives])

    def make_lineage():
        return perturb(
            {
                "flight_source_sha256": perturb("f", "F"),
                "airport_source_sha256": perturb("a", "b"),
            }
        )

    tables = {
        name: []
        for name in (
            "bronze_manifests",
            "stored_objects",
            "run_records",
            "served_carriers",
        )
    }
    for slot_id in range(150):
        slot, folder = {"slot_id": slot_id}, f"store_%/{slot_id}"
        name = perturb("f.csv", "F.csv", "deep/f.csv")
        file_uri = perturb(
            f"{folder}/{name}", f"{folder}0/{name}", f"storeX%/{slot_id}/{name}"
        )
        manifest = {
            "report_year": 2025,
            "report_month": 1,
            "folder_uri": folder,
            "source_file_name": name,
        }
        manifest |= {
            "file_uri": file_uri,
            "source_sha256": perturb("f"),
            "airport_sha256": perturb("a"),
        }
        tables["bronze_manifests"] += [
            slot | manifest | {"source_rows": perturb(22, 0)}
        ] * bool(perturb(1))
        tables["stored_objects"] += [
            slot | {"uri": f"{folder}/f.csv", "dataset": "source"}
        ] * bool(perturb(1))

        counts = {
            "flight_silver": (22, 20, 2),
            "enriched": (20, 20, None),
            "carrier_gold": (20, 2, None),
        }
        for stage, datasets in (STAGE_DATASETS | {"Enriched": ["Flights"]}).items():
            for dataset in datasets if perturb(1) else []:
                uris = [
                    f"{folder}/{dataset}/{part}" for part in range(perturb(2, 1) or 0)
                ]
                tables["stored_objects"] += [
                    slot | {"uri": uri, "dataset": dataset} for uri in uris
                ]
            names = ("input_rows", "output_rows", "rejected_rows")
            row_counts = zip(names, counts.get(stage, (20, 9, None)), strict=True)
            record = {"stage": stage, "lineage": make_lineage()} | {
                name: perturb(count, 1) for name, count in row_counts
            }
            tables["run_records"] += [slot | record] * bool(perturb(1))

        for carrier in (
            perturb(["X1", "X2"], ["X1", "X1"], [" ", "X2"], [None, None]) or []
        ):
            metrics = dict(
                zip(
                    rows.CARRIER_COUNTS + rows.CARRIER_RATIOS,
                    [10, 8, 6, 3, 2, 4.5, 0.5, 0.2],
                    strict=True,
                )
            )
            if rng.random() < 0.4:
                metrics[rng.choice(list(metrics))] = rng.choice([None, 0, -1, 7])
            tables["served_carriers"].append(
                slot
                | metrics
                | {"reporting_airline": carrier, "lineage": make_lineage()}
            )
    return tables
