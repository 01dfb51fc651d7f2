"""Strict parsing of strings into typed values.

Spark's casts are lenient: '2020' casts to a date and '1' to a boolean. Each parser here accepts
one format and returns null for anything else, whether or not ANSI mode is enabled.
"""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, count, lit, when

from trialtide.functions.logic import ColumnOrName, as_column

_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"


def _parse(column: ColumnOrName, form: str, data_type: str) -> Column:
    column = as_column(column)
    return when(column.rlike(rf"\A(?:{form})\z"), column.try_cast(data_type))


def parse_boolean(column: ColumnOrName) -> Column:
    """Parse 'true' or 'false', ignoring case."""
    return _parse(column, "(?i)true|false", "boolean")


def parse_digits(column: ColumnOrName) -> Column:
    """Parse an unsigned integer of up to 18 digits."""
    return _parse(column, r"\d{1,18}", "bigint")


def parse_integer(column: ColumnOrName) -> Column:
    """Parse an integer of up to 18 digits with an optional minus sign."""
    return _parse(column, r"-?\d{1,18}", "bigint")


def parse_decimal(column: ColumnOrName) -> Column:
    """Parse a double with an optional minus sign and fractional part."""
    return _parse(column, r"-?\d++(?:\.\d++)?", "double")


def parse_number(column: ColumnOrName) -> Column:
    """Parse a double with optional surrounding whitespace, sign, fractional part and exponent."""
    return _parse(
        column, r"\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+", "double"
    )


def parse_date(column: ColumnOrName) -> Column:
    """Parse a yyyy-MM-dd date."""
    return _parse(column, _DATE_PATTERN, "date")


def parse_partial_date(column: ColumnOrName) -> Column:
    """Parse a yyyy-MM-dd or yyyy-MM date, defaulting to the first day of the month."""
    return _parse(column, r"(?!0000)\d{4}-\d{2}(?:-\d{2})?", "date")


def parse_timestamp(column: ColumnOrName) -> Column:
    """Parse yyyy-MM-dd HH:mm:ss as a timestamp without a time zone."""
    return _parse(column, _DATE_PATTERN + r" \d{2}:\d{2}:\d{2}", "timestamp_ntz")


Parser = Callable[[ColumnOrName], Column]

# Expected CSV format for each declared data type.
_TYPE_PATTERNS = {
    "boolean": "(?i)true|false",
    "int": r"-?\d++",
    "bigint": r"-?\d++",
    "double": r"-?\d++(?:\.\d++)?(?:[eE][+-]?\d++)?",
    "date": _DATE_PATTERN,
    "timestamp_ntz": _DATE_PATTERN + r" \d{2}:\d{2}:\d{2}(?:\.\d{1,6})?",
}


def parsers_for(schema: Mapping[str, str]) -> dict[str, Parser]:
    """Return a strict parser for each column in the schema."""
    return {
        name: (
            partial(_parse, form=_TYPE_PATTERNS[data_type], data_type=data_type)
            if data_type != "string"
            else as_column
        )
        for name, data_type in schema.items()
    }


# Candidate types for schema inference, narrowest first.
PARSERS = {
    "boolean": parse_boolean,
    "bigint": parse_integer,
    "double": parse_decimal,
    "date": parse_date,
    "timestamp": parse_timestamp,
}


def inferred_type(column: ColumnOrName) -> Column:
    """Aggregate to the first type in `PARSERS` that parses every non-null value, else 'string'."""
    n_values = count(column)
    matches = (
        when(count(parse(column)) == n_values, name) for name, parse in PARSERS.items()
    )
    return coalesce(*matches, lit("string"))
