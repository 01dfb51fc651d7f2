"""Column expressions for searching, transforming and formatting strings."""

import string
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    greatest,
    length,
    lit,
    lpad,
    nullif,
    regexp_replace,
    split,
    translate,
    trim,
    try_element_at,
    when,
)
from pyspark.sql.types import BooleanType, StructField

from trialtide.functions.logic import ColumnOrName, any_of, as_column, if_else


def contains_any(column: ColumnOrName, substrings: Iterable[str]) -> Column:
    """Check for any of the substrings (case-sensitive). Return null for null input."""
    column = as_column(column)
    return any_of(*(column.contains(substring) for substring in substrings))


def replace_first(column: ColumnOrName, pattern: str, replacement: str = "") -> Column:
    """Replace only the first match of the pattern with a literal string."""
    escaped = replacement.replace("\\", "\\\\").replace("$", "\\$")
    return regexp_replace(
        column, rf"\A(?<head>(?s:.*?))(?:{pattern})", "${head}" + escaped
    )


def prefix_pad(number: ColumnOrName, prefix: str, width: int) -> Column:
    """Zero-pad the number to at least `width` digits, without truncating, and add the prefix."""
    digits = as_column(number).cast("string")
    return concat(lit(prefix), lpad(digits, greatest(length(digits), lit(width)), "0"))


def split_on(column: ColumnOrName, separator: str) -> Column:
    """Split at every occurrence of a literal separator, keeping empty items."""
    return split(column, rf"\Q{separator}\E")


def separate(
    column: ColumnOrName, schema: Mapping[str, str], separator: str
) -> list[Column]:
    """Split into the typed columns of `schema`. With too few parts, the leftmost are null."""
    parts = split_on(column, separator)
    return [
        try_element_at(parts, lit(index - len(schema))).try_cast(data_type).alias(name)
        for index, (name, data_type) in enumerate(schema.items())
    ]


def collapse_multivalued(column: ColumnOrName, separator: str, label: str) -> Column:
    """Replace any value that contains the separator with `label`."""
    column = as_column(column)
    return when(column.contains(separator), label).otherwise(column)


def ascii_lower(column: ColumnOrName) -> Column:
    """Lowercase ASCII letters only."""
    return translate(column, string.ascii_uppercase, string.ascii_lowercase)


def ascii_upper(column: ColumnOrName) -> Column:
    """Uppercase ASCII letters only."""
    return translate(column, string.ascii_lowercase, string.ascii_uppercase)


def null_if_empty(column: ColumnOrName) -> Column:
    """Convert empty strings to null."""
    return nullif(column, lit(""))


def normalize_words(column: ColumnOrName) -> Column:
    """Return ASCII-lowercased, single-spaced words without punctuation, or null if none remain."""
    return null_if_empty(
        trim(regexp_replace(ascii_lower(column), r"[^\p{L}0-9]+", " "))
    )


def column_of(field: StructField) -> Column:
    """Return the Column for a schema field, escaping special characters in its name."""
    return col("`{}`".format(field.name.replace("`", "``")))


def as_text(field: StructField) -> Column:
    """Format a column for reports: booleans as TRUE or FALSE and dates as yyyy-MM-dd."""
    if isinstance(field.dataType, BooleanType):
        return if_else(column_of(field), "TRUE", "FALSE")
    return column_of(field).cast("string")


def format_list(
    items: Column, separator: str = ", ", last_sep: str = " and "
) -> Column:
    """Join an array into text such as 'a, b and c'. Return null if the array is empty."""
    items = items.cast("array<string>")
    size = F.size(items)
    leading = when(size > 1, array_join(F.slice(items, 1, size - 1), separator))
    return when(size > 0, concat_ws(last_sep, leading, try_element_at(items, lit(-1))))
