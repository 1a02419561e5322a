"""Parse airport files: headerless CSV with fields mapped to columns by position."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.execution import materialize
from skyledger.functions import csv
from skyledger.functions.rules import Rules, violates_any_rule, passes_all_rules
from skyledger.schemas import RAW_AIRPORT_SCHEMA
from skyledger.sources.lines import read_lines

AIRPORT_FILE_COLUMN_COUNT = len(RAW_AIRPORT_SCHEMA)
NULL_MARKER = r"\N"

# Rules for a well-formed file. ``row_count`` counts all lines; ``bad_rows`` counts those without exactly 14 fields.
SHAPE_RULES: Rules = {"empty": "row_count > 0", "malformed": "bad_rows = 0"}


def with_shape_metrics(snapshots: DataFrame) -> DataFrame:
    """Add ``row_count``, ``bad_rows`` and the 1-based ``first_bad_row`` for each ``file_text``."""
    return snapshots.withColumn(
        "is_bad", F.transform(csv.split_lines(F.col("file_text")), _is_malformed)
    ).selectExpr(
        "* EXCEPT (is_bad)",
        "CAST(size(is_bad) AS bigint) AS row_count",
        "CAST(size(array_remove(is_bad, false)) AS bigint) AS bad_rows",
        "nullif(array_position(is_bad, true), 0) AS first_bad_row",
    )


def is_well_formed() -> Column:
    """Return whether ``file_text`` satisfies ``SHAPE_RULES``."""
    return (F.col("file_text") != "") & ~F.exists(
        csv.split_lines(F.col("file_text")), _is_malformed
    )


def parse_snapshots(snapshots: DataFrame) -> DataFrame:
    """Parse each well-formed ``file_text`` into raw airport records with their ``snapshot_id``.

    Each file is a single row, so its lines are rebalanced before parsing to keep a large file from causing task skew.
    """
    lines = F.explode(csv.split_lines(F.col("file_text"))).alias("line")
    return parse_airport_lines(
        snapshots.filter(is_well_formed())
        .select("snapshot_id", lines)
        .hint("rebalance")
    )


def compute_shape_metrics(lines: DataFrame, file_key: Iterable[str]) -> DataFrame:
    """Aggregate lines into ``row_count`` and ``bad_rows`` per file."""
    bad_rows = F.count_if(_is_malformed(F.col("line"))).alias("bad_rows")
    return lines.groupBy(*file_key).agg(F.expr("count(*) AS row_count"), bad_rows)


def parse_airport_lines(lines: DataFrame) -> DataFrame:
    """Replace ``line`` with the airport columns as strings. Unquoted empty fields and ``NULL_MARKER`` become null."""
    raw_fields = csv.split_raw_fields(F.col("line"))
    values = F.transform(
        raw_fields,
        lambda field: F.when(
            field != "", F.nullif(csv.unquoted(field), F.lit(NULL_MARKER))
        ),
    )
    # The explode blocks predicate pushdown. With a plain projection, Spark would reparse the line for each filter.
    parsed = lines.select("*", F.explode(F.array(values)).alias("fields"))
    column_exprs = [
        f"get(fields, {position}) AS {name}"
        for position, name in enumerate(RAW_AIRPORT_SCHEMA)
    ]
    return parsed.selectExpr("* EXCEPT (line, fields)", *column_exprs)


def read_airport_files(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Return raw airport records from the well-formed files in ``root``, and shape metrics for the rejected files.

    Both DataFrames include ``file_name``. Zero-byte files appear in neither, because Spark does not list them.
    """
    lines = read_lines(spark, root, {}).select("file_name", "line")
    shape_metrics = materialize(compute_shape_metrics(lines, ["file_name"]))
    valid_lines = lines.join(
        shape_metrics.filter(passes_all_rules(SHAPE_RULES)), "file_name", "left_semi"
    )
    return parse_airport_lines(valid_lines), shape_metrics.filter(
        violates_any_rule(SHAPE_RULES)
    )


def _is_malformed(line: Column) -> Column:
    return ~csv.has_field_count(line, AIRPORT_FILE_COLUMN_COUNT)
