"""Round-trip tests for CSV sources. All input, valid or malformed, is synthetic."""

from collections import Counter
from random import Random

from pyspark.sql import functions as F

from skyledger.functions import csv
from skyledger.schemas import PERIOD_SCHEMA, RAW_AIRPORT_SCHEMA, RAW_FLIGHT_SCHEMA
from skyledger.sources.airport_csv import read_airport_files
from skyledger.sources.flight_csv import (
    parse_source_columns,
    describe_headers,
    read_flight_folders,
)
from tests import rows
from tests.comparing import collect_by_key


def random_field_text(rng):
    return "".join(rng.choices(' ,,""\\#;\'\tabÄ\U0001f6eb', k=rng.randint(1, 8)))


def test_flights_round_trip_with_any_column_order_across_input_splits(
    spark, tmp_path, configure
):
    rng, expected = Random(1), []
    for month, bom, line_end in [(1, "", "\n"), (2, "\ufeff", "\r\n")]:
        flights = [
            {
                name: rng.choice([None, random_field_text(rng)])
                for name in RAW_FLIGHT_SCHEMA
            }
            for _ in range(150)
        ]
        header = rng.sample(rows.VALID_HEADER, len(rows.VALID_HEADER))
        folder = tmp_path / "report_year=2025" / f"report_month={month}"
        folder.mkdir(parents=True)
        (folder / "On time (1987 +%).csv").write_bytes(
            (bom + rows.flight_csv(flights, header, line_end)).encode()
        )
        (folder / "drifted.csv").write_bytes(
            rows.flight_csv(flights, header[1:]).encode()
        )
        expected += [(2025, month, *flight.values()) for flight in flights]

    configure("spark.sql.files.maxPartitionBytes", "16k")
    flights_df = read_flight_folders(spark, str(tmp_path)).select(
        *PERIOD_SCHEMA, *RAW_FLIGHT_SCHEMA
    )
    assert Counter(map(tuple, flights_df.collect())) == Counter(expected)


def test_airports_round_trip_and_malformed_files_are_rejected_entirely(spark, tmp_path):
    rng = Random(2)
    airports = [
        {
            name: rng.choice([None, "", random_field_text(rng)])
            for name in RAW_AIRPORT_SCHEMA
        }
        for _ in range(100)
    ]
    text = rows.airport_csv(airports, "\r\n")
    for name, content in {
        "good.csv": text,
        "gap.csv": text + "\n" + text,
        "long.csv": text + "," * 14,
    }.items():
        (tmp_path / name).write_bytes(content.encode())

    airports_df, rejected_df = read_airport_files(spark, str(tmp_path))
    assert Counter(map(tuple, airports_df.collect())) == Counter(
        ("good.csv", *airport.values()) for airport in airports
    )
    assert collect_by_key(rejected_df, "file_name", "row_count", "bad_rows") == {
        "gap.csv": (201, 1),
        "long.csv": (101, 1),
    }


def test_parses_fields_from_edge_case_lines(spark):
    expected = {
        " \t": [],
        ",": ["", ""],
        ' a ,"b,""c""",""': [" a ", 'b,"c"', ""],
        'a,"left, open': ["a", "left, open"],
        '5" tall,b': ['5" tall', "b"],
        '"' + 'x""' * 50_000 + '"': ['x"' * 50_000],
    }
    lines_df = spark.createDataFrame([(line,) for line in expected], "line string")
    assert (
        collect_by_key(
            lines_df.withColumn("fields", csv.fields(F.col("line"))), "line", "fields"
        )
        == expected
    )


def test_trailing_newline_does_not_add_empty_line(spark):
    expected = {
        "": [],
        "\n": [""],
        "a": ["a"],
        "\ufeffa\r\n": ["a"],
        "a\n\n": ["a", ""],
        "a\rb\nc": ["a\rb", "c"],
    }
    texts_df = spark.createDataFrame([(text,) for text in expected], "text string")
    split_df = texts_df.withColumns(
        {
            "lines": csv.split_lines(F.col("text")),
            "line_count": csv.line_count(F.col("text")),
        }
    )
    assert collect_by_key(split_df, "text", "lines") == expected
    assert collect_by_key(split_df, "text", "line_count") == {
        text: len(lines) for text, lines in expected.items()
    }


def test_special_characters_are_preserved_and_lines_are_parsed_independently(
    spark, tmp_path
):
    fields = [
        variant
        for text in ("a￿b", "\x00", "\x00a\x00", "#", "$1\\", " \x85")
        for variant in (text, f'"{text}"')
    ]
    expected = [value for field in fields for value in (field.strip('"'), "clean")]
    folder = tmp_path / "flights" / "report_year=2025" / "report_month=1"
    folder.mkdir(parents=True)

    def make_csv_lines(num_columns):
        return "".join(
            ",".join([value] * num_columns) + "\n"
            for field in fields
            for value in (field, "clean")
        )

    (folder / "flights.csv").write_text(rows.flight_csv([]) + make_csv_lines(110))
    flights_df = read_flight_folders(spark, str(tmp_path / "flights")).select(
        *RAW_FLIGHT_SCHEMA
    )
    assert Counter(map(tuple, flights_df.collect())) == Counter(
        (value,) * 28 for value in expected
    )
    (tmp_path / "airports.csv").write_text(make_csv_lines(14))
    airports_df = read_airport_files(spark, str(tmp_path / "airports.csv"))[0].select(
        *RAW_AIRPORT_SCHEMA
    )
    assert Counter(map(tuple, airports_df.collect())) == Counter(
        (value,) * 14 for value in expected
    )


def test_truncated_lines_parse_consistently_regardless_of_length(spark):
    expected_by_ending = {
        '"': None,
        '""': None,
        "": None,
        '"a,b': "a,b",
        '"a""': 'a"',
        '"a"b': "ab",
    }
    cases = [
        (f"x,{'y' * width},{ending}", width, ending)
        for width in (1, 21_000, 500_000)
        for ending in expected_by_ending
    ]
    lines_df = spark.createDataFrame(cases, "line string, width int, ending string")
    parsed_df = parse_source_columns(
        describe_headers(
            lines_df.withColumn("header", F.lit(rows.flight_csv([]))), "header"
        )
    )
    actual = collect_by_key(
        parsed_df.filter("length(source_month) = width"),
        ["width", "ending"],
        "day_of_month",
        "day_of_week",
    )
    assert actual == {
        (width, ending): (expected_by_ending[ending], None)
        for _, width, ending in cases
    }
