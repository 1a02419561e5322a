"""Deterministic ids for serving documents."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.schemas import Columns

# JSON short escape sequences, keyed by UTF-16 code unit.
_SHORT_ESCAPES = {
    "0008": r"\b",
    "0009": r"\t",
    "000a": r"\n",
    "000c": r"\f",
    "000d": r"\r",
    "0022": r"\"",
    "005c": r"\\",
}


def document_id(collection: str, key_schema: Columns) -> Column:
    """Return the SHA-256 of ``{"collection":...,"keys":{...}}`` serialized as compact ASCII JSON with sorted keys.

    The id depends only on the collection and the key, so it is stable across reloads and a client in any
    language can compute it.
    """
    member_exprs = [
        f"""'"{name}":' || {_json_string(name) if key_schema[name] == "string" else name}"""
        for name in sorted(key_schema)
    ]
    keys_sql = " || ',' || ".join(member_exprs)
    return F.expr(
        f"""sha2('{{"collection":"{collection}","keys":{{' || {keys_sql} || '}}}}', 256)"""
    )


def _json_string(column: str) -> str:
    """Build SQL for an ASCII JSON string. Escapes by code unit because ``to_json`` leaves non-ASCII text unescaped."""
    short_escape_cases = " ".join(
        f"WHEN unit = '{code_unit}' THEN r'{escape}'"
        for code_unit, escape in _SHORT_ESCAPES.items()
    )
    code_units = (
        f"regexp_extract_all(lower(hex(encode({column}, 'UTF-16BE'))), '....', 0)"
    )
    escaped_unit = rf"""
        CASE {short_escape_cases}
            WHEN unit >= '0020' AND unit <= '007e' THEN chr(CAST(conv(unit, 16, 10) AS int))
            ELSE r'\u' || unit
        END"""
    escaped = f"array_join(transform({code_units}, unit -> {escaped_unit}), '')"
    return f"""'"' || if({column} RLIKE '[^0-9A-Za-z ]', {escaped}, {column}) || '"'"""
