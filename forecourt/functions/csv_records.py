"""Strict validation and parsing of single-line CSV records against a declared schema.

Spark's CSV reader is lenient: it accepts stray quotes, a plus sign and non-ASCII digits, and
`from_csv` truncates a line at U+FFFF. This can silently corrupt sales records, so lines are
validated and split with regular expressions derived from the schema.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    nullif,
    regexp_replace,
    replace,
    split,
    when,
)
from pyspark.sql.types import DataType, IntegerType, LongType, StringType, StructType

# Possessive quantifiers keep matching linear and avoid JVM stack overflows on long fields.
_IN_QUOTES = '[^"]*+(?:""[^"]*+)*+'
_UNQUOTED = '[^",]*+'
_ANY_FIELD = f'(?:"{_IN_QUOTES}"|{_UNQUOTED})'
_INTEGER_BITS = {IntegerType(): 32, LongType(): 64}


def is_valid_record(line: Column, schema: StructType) -> Column:
    """Return true if the line has the schema's field count, valid quoting and in-range integers."""
    return _matches_fully(
        line, ",".join(_field_pattern(field.dataType) for field in schema)
    )


def reject_reason(line: Column, schema: StructType) -> Column:
    """Return the first check that an invalid line fails: 'quoting', 'field_count' or 'number'."""
    return (
        when(~_matches_fully(line, f"{_ANY_FIELD}(?:,{_ANY_FIELD})*+"), "quoting")
        .when(
            ~_matches_fully(line, ",".join([_ANY_FIELD] * len(schema))), "field_count"
        )
        .otherwise("number")
    )


def split_record(line: Column) -> Column:
    """Split a correctly quoted line into an array of unquoted fields."""
    # Lines never contain a line feed, so it is safe to use as a temporary field delimiter.
    field_and_comma = f'(?:"({_IN_QUOTES})"|({_UNQUOTED})),'
    newline_delimited = regexp_replace(
        concat(line, lit(",")), field_and_comma, "$1$2\n"
    )
    unquoted_fields = split(replace(newline_delimited, lit('""'), lit('"')), "\n")
    return when(line.contains('"'), unquoted_fields).otherwise(split(line, ","))


def cast_fields(fields: Column, schema: StructType) -> list[Column]:
    """Cast an array of fields to the schema's columns. Empty fields become null."""
    empty_string = lit("")
    return [
        nullif(fields[i], empty_string)
        .cast(schema_field.dataType)
        .alias(schema_field.name)
        for i, schema_field in enumerate(schema)
    ]


def _matches_fully(line: Column, pattern: str) -> Column:
    return line.rlike(rf"\A{pattern}\z")


def _field_pattern(data_type: DataType) -> str:
    if data_type == StringType():
        return _ANY_FIELD
    limit = 2 ** (_INTEGER_BITS[data_type] - 1)
    int_pattern = (
        f"(?:{_bounded_digits_pattern(limit - 1)}|-{_bounded_digits_pattern(limit)})?"
    )
    return f'(?:{int_pattern}|"{int_pattern}")'


def _bounded_digits_pattern(limit: int) -> str:
    """Build a regex for unsigned integers up to `limit`: shorter, equal, or lower at some digit."""
    digits = str(limit)
    lower_patterns = [
        f"{digits[:i]}[0-{int(digit) - 1}][0-9]{{{len(digits) - i - 1}}}"
        for i, digit in enumerate(digits)
        if digit != "0"
    ]
    alternatives = "|".join([f"[0-9]{{0,{len(digits) - 1}}}+", digits, *lower_patterns])
    return f"(?=[0-9])0*+(?:{alternatives})"
