"""SQL fragments that parse raw strings without failing the job on malformed input."""

from collections.abc import Mapping
from itertools import batched

# 0 and 1 as formatted in the source files. String comparison is several times cheaper than numeric parsing.
ZERO, ONE = "'0.00'", "'1.00'"

# Spark's casts also accept hexadecimal numbers, signed NaN, control characters as padding, and years with a sign or
# up to seven digits, which overflow a timestamp. These patterns reject all of those forms.
_NUMBERS = r"\A(?:[\x20-9]*+|(?:(?![+-]NaN)[^xX\x00-\x08\x0E-\x1F\x7F])*+)\z"
_DATE = r"\A\s*+\d{4}(?:-\d\d?+(?:-\d\d?+(?s:[ T].*+)?+)?+)?+\s*+\z"

_NUMBERS_PER_MATCH = 6


def blank(column: str) -> str:
    """Check whether a column is null, empty or contains only spaces."""
    return f"({column} IS NULL OR trim({column}) = '')"


def has_valid_format(column_types: Mapping[str, str]) -> str:
    """Build a predicate that rejects formats only Spark's lenient casts accept. Passing values may still fail to cast.

    Numeric columns are checked in batches, which is much cheaper than one regex match per column. Batches must stay
    small, because Spark's optimizer duplicates a constraint for every subset of its columns that a plan aliases.
    """
    numeric_cols = [
        name
        for name, kind in column_types.items()
        if kind in ("int", "double", "boolean")
    ]
    checks = [
        f"{name} RLIKE r'{_DATE}'"
        for name, kind in column_types.items()
        if kind == "date"
    ]
    checks += [
        f"concat_ws(' ', {', '.join(batch)}) RLIKE r'{_NUMBERS}'"
        for batch in batched(numeric_cols, _NUMBERS_PER_MATCH)
    ]
    return " AND ".join(checks) or "true"


def read_as(column: str, kind: str) -> str:
    """Parse a string column as SQL type ``kind``, or return null if invalid. Surrounding whitespace is ignored."""
    return f"if({has_valid_format({column: kind})}, {convert(column, kind)}, NULL)"


def convert(column: str, kind: str) -> str:
    """Like ``read_as``, but assumes the value has already passed ``has_valid_format``.

    Sources encode booleans as numbers, so ``1.00`` parses as true and the string ``true`` as null.
    """
    if kind == "string":
        return column
    if kind == "boolean":
        number = convert(column, "double")
        return f"CASE WHEN {column} <=> {ZERO} OR {number} <=> 0 THEN false WHEN {number} <=> 1 THEN true END"
    return f"try_cast({column} AS {kind})"


def trimmed_or_unknown(column: str) -> str:
    """Trim surrounding spaces, replacing null or blank values with ``UNKNOWN``."""
    return f"coalesce(nullif(trim({column}), ''), 'UNKNOWN')"
