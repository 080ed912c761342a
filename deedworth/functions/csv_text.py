"""Strict validation and parsing of CSV lines.

Spark's CSV reader silently repairs stray quotes. These expressions reject them, so malformed lines can be
quarantined with their original text.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# A field either contains no double quotes, or is enclosed in them with inner quotes escaped by doubling. Possessive
# quantifiers prevent a stack overflow on very long fields.
ANY_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'


def _build_int_range_pattern(limit: int) -> str:
    """Build a regex for 0 to ``limit``: fewer digits, a common prefix then a smaller digit, or ``limit`` itself."""
    digits = str(limit)
    same_length_patterns = [
        f"{digits[:index]}[0-{int(digit) - 1}][0-9]{{{len(digits) - index - 1}}}"
        for index, digit in enumerate(digits)
        if digit != "0"
    ]
    return f"0*(?:[0-9]{{1,{len(digits) - 1}}}+|{'|'.join(same_length_patterns)}|{digits})(?![0-9])"


# The atomic group prevents backtracking into this field when the match fails later in the line.
_INTEGER = (
    rf"(?>\+?{_build_int_range_pattern(2**63 - 1)}|-{_build_int_range_pattern(2**63)})"
)
# Matches an empty field or a 64-bit integer, optionally quoted.
INTEGER_FIELD = rf'(?:{_INTEGER}|"{_INTEGER}?")?'


def without_byte_order_mark(line: Column) -> Column:
    """Strip a leading byte order mark (BOM) from the line."""
    return regexp_replace(line, rf"\A{BYTE_ORDER_MARK}", "")


def matches_field_patterns(line: Column, patterns: Sequence[str]) -> Column:
    """Check whether the line has exactly one matching field per pattern. Several times cheaper than splitting it."""
    return line.rlike(rf"\A{','.join(patterns)}\z")


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields, or return null if its quoting is malformed. Whitespace is preserved."""
    is_well_formed = line.rlike(rf"\A{ANY_FIELD}(?:,{ANY_FIELD})*+\z")
    raw_fields = regexp_extract_all(
        concat(line, lit(",")), lit(rf"\G({ANY_FIELD}),"), 1
    )
    return when(~line.contains('"'), split(line, ",")).when(
        is_well_formed, transform(raw_fields, _unquote)
    )


def _unquote(field: Column) -> Column:
    inner = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )
