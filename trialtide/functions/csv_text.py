"""Column expressions for parsing CSV records stored in a string column.

`from_csv` requires a fixed schema and silently repairs malformed quoting. Manually maintained files
have neither a fixed schema nor reliable quoting, so records are validated and split with regexes.
Possessive quantifiers keep matching linear in time and avoid stack growth on long fields.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    btrim,
    concat,
    concat_ws,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    substring,
    transform,
    when,
)

from trialtide.functions.logic import ColumnOrName, as_column
from trialtide.functions.text import ascii_lower

MISSING = "NA"

_QUOTED_CONTENT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
_FIELD_PATTERN = rf'"{_QUOTED_CONTENT_PATTERN}"|[^",]*+'
_UNCLOSED_QUOTE_PATTERN = rf'(?:(?:{_FIELD_PATTERN}),)*+"{_QUOTED_CONTENT_PATTERN}'

# Regex replacements, applied in order, that convert a header to underscore-separated words.
NAME_REWRITES = (("(?<=[a-z])(?=[A-Z])", "_"), ("[^A-Za-z0-9]+", "_"), ("^_|_$", ""))
DEFAULT_COLUMN_NAME = "x"


def opens_quote(line: Column) -> Column:
    """Check whether a line that starts a record ends inside a quoted field."""
    return line.rlike(rf"\A{_UNCLOSED_QUOTE_PATTERN}\z")


def stays_quoted(line: Column) -> Column:
    """Check whether a line that starts inside a quoted field also ends inside one."""
    return ~line.contains('"') | line.rlike(
        rf'\A{_QUOTED_CONTENT_PATTERN}(?:",{_UNCLOSED_QUOTE_PATTERN})?\z'
    )


def closes_quote(line: Column) -> Column:
    """Check whether a line that starts inside a quoted field completes its record."""
    return line.rlike(rf'\A{_QUOTED_CONTENT_PATTERN}"(?:,(?:{_FIELD_PATTERN}))*+\z')


def split_record(text: ColumnOrName) -> Column:
    """Split a record into raw fields, keeping quotes. Return null if the quoting is malformed."""
    terminated = concat(text, lit(","))
    fields = regexp_extract_all(terminated, lit(rf"\G({_FIELD_PATTERN}),"), 1)
    unquoted = when(~as_column(text).contains('"'), split(text, ","))
    return unquoted.when(terminated.rlike(rf"\A(?:(?:{_FIELD_PATTERN}),)++\z"), fields)


def trimmed_value(text: ColumnOrName) -> Column:
    """Trim spaces and tabs from unquoted text. Return null if the result is empty or NA."""
    value = btrim(text, lit(" \t"))
    return when(~value.isin("", MISSING), value)


def field_value(field: ColumnOrName) -> Column:
    """Unquote and unescape a raw field, then apply `trimmed_value`."""
    field = as_column(field)
    unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return trimmed_value(when(field.startswith('"'), unescaped).otherwise(field))


def _clean_name(field: Column) -> Column:
    name = field_value(field)
    for pattern, replacement in NAME_REWRITES:
        name = regexp_replace(name, pattern, replacement)
    return when(name != "", ascii_lower(name)).otherwise(DEFAULT_COLUMN_NAME)


def header_names(fields: ColumnOrName) -> Column:
    """Normalize header fields to snake_case column names."""
    return transform(fields, _clean_name)


def _suffix_duplicate_names_once(names: Column) -> Column:
    def add_suffix(name: Column, index: Column) -> Column:
        n_previous = size(F.filter(F.slice(names, 1, index), lambda x: x == name))
        return concat_ws("_", name, when(n_previous > 0, n_previous + 1))

    return when(array_distinct(names) == names, names).otherwise(
        transform(names, add_suffix)
    )


def suffix_duplicate_names(names: ColumnOrName) -> Column:
    """Append _2, _3, etc. to repeated names in the array until all names are unique."""
    names = as_column(names).cast("array<string>")
    return aggregate(names, names, lambda acc, _: _suffix_duplicate_names_once(acc))
