"""Conditional expressions and literals with explicit null handling."""

import json
import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, from_json, lit, when

ColumnOrName = Column | str
Names = str | Sequence[str]


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(column) if isinstance(column, str) else column


def as_names(names: Names) -> list[str]:
    """Convert a single column name or a sequence of names to a list."""
    return [names] if isinstance(names, str) else list(names)


def typed_literal(value: Any, data_type: str) -> Column:
    """Convert a nested Python value to a typed literal, constant-folded at planning time."""
    return from_json(lit(json.dumps(value, default=str)), data_type)


def fill_missing(column: ColumnOrName, default: Any) -> Column:
    """Replace nulls with `default`."""
    return coalesce(column, lit(default))


def is_true(flag: ColumnOrName) -> Column:
    """Evaluate a nullable boolean, treating null as false."""
    return fill_missing(flag, False)


def is_in(column: ColumnOrName, values: Iterable[Any]) -> Column:
    """Test membership, returning false instead of null so a negated filter keeps null rows."""
    return is_true(as_column(column).isin(list(values)))


def any_of(*flags: ColumnOrName) -> Column:
    """Combine the flags with OR, using SQL three-valued logic."""
    return reduce(operator.or_, map(as_column, flags))


def if_else(
    condition: ColumnOrName, if_true: Any, if_false: Any, missing: Any = None
) -> Column:
    """Return `if_true` or `if_false` based on the condition, or `missing` if it is null."""
    condition = as_column(condition)
    return when(condition, if_true).when(~condition, if_false).otherwise(missing)


def first_match(cases: Mapping[Any, Column], default: Any = None) -> Column:
    """Return the first label whose condition is true, or `default` if none is."""
    return coalesce(*(when(cond, label) for label, cond in cases.items()), lit(default))


def recode(column: ColumnOrName, labels: Mapping[Any, Any]) -> Column:
    """Map codes to labels, returning null for unmapped codes."""
    column = as_column(column)
    return coalesce(*(when(column == code, label) for code, label in labels.items()))
