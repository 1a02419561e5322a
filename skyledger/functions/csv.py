"""Column expressions for parsing the source files' CSV dialect.

Each record is one line, terminated by LF or CRLF. Double-quoted fields may contain commas and doubled quotes;
an unterminated quoted field runs to the end of the line. Whitespace-only lines are blank and have no fields.
A leading byte-order mark (BOM) is ignored.

Lines are parsed independently using only regular expressions, so there is no parser state between lines and no
restriction on characters or line length.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear and avoid stack overflows on arbitrarily long lines.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT})?+[^,]*+'


def line_count(text: Column) -> Column:
    """Count the lines in a file's text, including empty ones. A trailing newline does not add a line."""
    newline_count = F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n")))
    return newline_count.cast("bigint") + F.when(
        (text == "") | text.endswith("\n"), 0
    ).otherwise(1)


def split_lines(text: Column) -> Column:
    """Split a file's text into lines, dropping the line terminators."""
    body = F.regexp_replace(text, r"\A\uFEFF|\r?\n\z", "")
    return F.when(text == "", F.array()).otherwise(F.split(body, r"\r?\n"))


def header_line(text: Column) -> Column:
    """Return the first line of a file's text."""
    return F.regexp_replace(F.substring_index(text, "\n", 1), r"\A\uFEFF|\r\z", "")


def strip_carriage_return(line: Column) -> Column:
    """Strip the trailing CR left by splitting CRLF text on LF."""
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def has_field_count(line: Column, num_fields: int) -> Column:
    """Check whether a line has exactly ``num_fields`` fields."""
    return line.rlike(
        rf"\A{_FIELD}(?:,{_FIELD}){{{num_fields - 1}}}\z"
    ) & ~is_blank_line(line)


def fields(line: Column) -> Column:
    """Parse a line with any number of fields into an array of unquoted values."""
    return F.when(is_blank_line(line), F.array()).otherwise(
        F.transform(split_raw_fields(line), unquoted)
    )


def split_raw_fields(line: Column) -> Column:
    """Split a line into raw fields, preserving quotes."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(f",({_FIELD})"), 1)


def build_field_pattern(positions: Column) -> Column:
    """Build a regex that captures only the fields at the given zero-based positions, which must be ascending."""

    def skip_and_capture(position: Column, index: Column) -> Column:
        skip_count = position - F.coalesce(F.get(positions, index - 1) + 1, F.lit(0))
        return F.concat(
            F.lit(f"(?:{_FIELD},?+){{"),
            skip_count.cast("string"),
            F.lit(f"}}+({_FIELD}),?+"),
        )

    return F.concat(
        F.lit(r"(?s)\A"),
        F.array_join(F.transform(positions, skip_and_capture), ""),
        F.lit(".*+"),
    )


def extract_fields(line: Column, pattern: Column, num_fields: int) -> Column:
    """Extract the fields captured by a ``build_field_pattern`` regex, preserving quotes. Missing fields are empty."""
    # A line cannot contain a line feed, so LF is a safe delimiter.
    return F.split(
        F.regexp_replace(
            line,
            pattern,
            F.lit("\n".join(f"${group + 1}" for group in range(num_fields))),
        ),
        "\n",
    )


def unquoted(field: Column) -> Column:
    """Unquote a field, keeping any text after the closing quote."""
    return F.when(
        field.startswith('"'), F.regexp_replace(field, r'\A"|"("?)', "$1")
    ).otherwise(field)


def is_blank_line(line: Column) -> Column:
    """Check whether a line is empty or contains only whitespace."""
    return ~line.rlike(r"[^\x00-\x20]")
