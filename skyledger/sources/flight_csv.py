"""Validate the headers of monthly flight files, and parse files with different column orders in a single scan."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.execution import materialize
from skyledger.functions import csv
from skyledger.functions.rules import Rules, passes_all_rules
from skyledger.schemas import (
    FLIGHT_FILE_COLUMN_COUNT,
    FLIGHT_HEADERS,
    PERIOD_SCHEMA,
    Columns,
    to_ddl,
    create_empty_df,
)
from skyledger.sources.lines import read_lines
from skyledger.sources.listing import list_existing_folders

_REQUIRED_HEADERS_SQL = "array({})".format(
    ", ".join(f"'{header}'" for header in FLIGHT_HEADERS.values())
)


def header_rules(expected_column_count: int = FLIGHT_FILE_COLUMN_COUNT) -> Rules:
    """Return the header validation rules, which apply to the output of ``describe_headers``."""
    return {
        "duplicate_columns": "size(duplicate_columns) = 0",
        "missing_columns": "size(missing_columns) = 0",
        "wrong_column_count": f"column_count = {expected_column_count:d}",
    }


def describe_headers(files: DataFrame, text_column: str) -> DataFrame:
    """Replace ``text_column``, which starts with a header line, with metadata about that header.

    Adds ``column_count``, the sorted arrays ``duplicate_columns`` and ``missing_columns``, and the ``layout``
    used by ``parse_source_columns``, which is only valid if no columns are missing. Empty column names never
    count as duplicates.
    """
    layout = F.struct(
        csv.build_field_pattern(F.col("ascending")).alias("picker"),
        F.expr(
            "transform(positions, position -> CAST(array_position(ascending, position) - 1 AS int)) AS places"
        ),
    )
    # The explode blocks predicate pushdown. With a plain projection, Spark would split the header again for each name.
    with_header_names = files.select(
        "*",
        F.explode(F.array(csv.fields(csv.header_line(F.col(text_column))))).alias(
            "names"
        ),
    )
    return (
        with_header_names.selectExpr(
            "*", "explode(array(sort_array(array_remove(names, '')))) AS sorted_names"
        )
        .selectExpr(
            "*",
            "size(names) AS column_count",
            """array_distinct(filter(sorted_names, (name, place) -> name = get(sorted_names, place + 1)))
               AS duplicate_columns""",
            f"sort_array(array_except({_REQUIRED_HEADERS_SQL}, names)) AS missing_columns",
            f"transform({_REQUIRED_HEADERS_SQL}, name -> CAST(array_position(names, name) - 1 AS int)) AS positions",
        )
        .withColumn("ascending", F.sort_array("positions"))
        .withColumn("layout", layout)
        .drop(text_column, "names", "sorted_names", "positions", "ascending")
    )


def describe_files(
    spark: SparkSession,
    root: str,
    partition_columns: Columns,
    within: Iterable[str] | None = None,
) -> DataFrame:
    """Return ``file_name``, ``parsed_rows`` and ``describe_headers`` metadata for each non-empty file under ``root``.

    ``parsed_rows`` counts the non-empty lines after the header. Only the header is split into fields.
    """
    lines = read_lines(spark, root, partition_columns, within).withColumn(
        "place", F.monotonically_increasing_id()
    )
    files = lines.groupBy(*partition_columns, "file_name").agg(
        F.expr("min_by(line, if(in_first_split, place, NULL)) AS header"),
        F.count_if(~csv.is_blank_line(F.col("line"))).alias("parsed_rows"),
    )
    record_count = F.col("parsed_rows") - F.when(
        csv.is_blank_line(F.col("header")), 0
    ).otherwise(1)
    return describe_headers(files.withColumn("parsed_rows", record_count), "header")


def read_record_lines(
    spark: SparkSession,
    root: str,
    partition_columns: Columns,
    within: Iterable[str] | None = None,
) -> DataFrame:
    """Read every non-empty ``line`` after the header of each file under ``root``, with its ``file_name``.

    Large files are split across tasks. The CSV reader is used only to skip each file's header. Its delimiter
    and quote character are set to the line separator, which cannot occur within a line, so lines stay intact.
    """
    folders = list_existing_folders(spark, root, within)
    if not folders:
        return create_empty_df(
            spark, {**partition_columns, "file_name": "string", "line": "string"}
        )
    reader = spark.read.schema(to_ddl({"line": "string", **partition_columns}))
    if partition_columns:
        reader = reader.option("basePath", root)
    lines = reader.csv(
        folders, header=True, sep="\n", quote="\n", escape="\n", lineSep="\n"
    )
    return lines.select(
        *partition_columns,
        F.col("_metadata.file_name"),
        csv.strip_carriage_return(F.col("line")).alias("line"),
    )


def describe_blocks(blocks: DataFrame) -> DataFrame:
    """Replace ``text`` from ``read_blocks`` with ``parsed_rows``, plus header metadata for each file's first block."""
    header = F.when(
        F.col("block_start") == 0,
        csv.strip_carriage_return(F.substring_index("text", "\n", 1)),
    )
    with_row_counts = blocks.withColumns(
        {"parsed_rows": F.size(_split_block_records()), "header": header}
    )
    return describe_headers(with_row_counts.drop("text"), "header")


def extract_record_lines(blocks: DataFrame) -> DataFrame:
    """Explode the output of ``read_blocks`` into one row per non-empty ``line``, skipping each file's header."""
    return blocks.withColumn("line", F.explode(_split_block_records())).select(
        *blocks.drop("text", "block_start").columns,
        csv.strip_carriage_return(F.col("line")).alias("line"),
    )


def parse_source_columns(lines: DataFrame) -> DataFrame:
    """Replace ``line`` and its file's ``layout`` with the source columns as strings. Unused fields are not parsed."""
    raw_fields = csv.extract_fields(
        F.col("line"), F.col("layout.picker"), len(FLIGHT_HEADERS)
    )
    values = F.transform(
        raw_fields,
        lambda field: F.when(~field.isin("", '"', '""'), csv.unquoted(field)),
    )
    column_exprs = [
        f"get(fields, layout.places[{index}]) AS {name}"
        for index, name in enumerate(FLIGHT_HEADERS)
    ]
    # The explode blocks predicate pushdown. With a plain projection, Spark would reparse the line for each filter.
    parsed = lines.select("*", F.explode(F.array(values)).alias("fields"))
    return parsed.selectExpr("* EXCEPT (line, layout, fields)", *column_exprs)


def read_flight_folders(spark: SparkSession, root: str) -> DataFrame:
    """The raw flights of all files with a sound header in ``root/report_year=Y/report_month=M``.

    Each row has its ``file_name`` and the period of its folder.
    """
    layouts = (
        describe_files(spark, root, PERIOD_SCHEMA)
        .filter(passes_all_rules(header_rules()))
        .select(*PERIOD_SCHEMA, "file_name", "layout")
    )
    return parse_source_columns(
        read_record_lines(spark, root, PERIOD_SCHEMA).join(
            materialize(layouts), [*PERIOD_SCHEMA, "file_name"]
        )
    )


def _split_block_records() -> Column:
    def is_record(line: Column, index: Column) -> Column:
        return ((index > 0) | (F.col("block_start") > 0)) & ~csv.is_blank_line(line)

    return F.filter(F.split("text", "\n"), is_record)
