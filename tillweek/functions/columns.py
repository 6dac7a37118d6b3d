"""General helpers for building column expressions."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND, returning true if there are none."""
    return reduce(operator.and_, list(conditions) or [F.lit(True)])


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, returning false if there are none."""
    return reduce(operator.or_, list(conditions) or [F.lit(False)])


def not_null(*values: ColumnOrName) -> Column:
    """Return true where all values are non-null."""
    return all_of(map(F.isnotnull, values))


def positive(*values: ColumnOrName) -> Column:
    """Return true where all values are greater than zero."""
    return all_of(as_column(value) > 0 for value in values)


def fill_null(value: ColumnOrName, default: object) -> Column:
    """Replace nulls in ``value`` with the literal ``default``."""
    return F.coalesce(value, F.lit(default))


def first_matching_label(
    cases: Iterable[tuple[str, Column]], otherwise: object = None
) -> Column:
    """Return the label of the first ``(label, condition)`` pair whose condition is true."""
    case_expr = F.when(F.lit(False), "")
    for label, condition in cases:
        case_expr = case_expr.when(condition, label)
    return case_expr if otherwise is None else case_expr.otherwise(otherwise)


def fail_if_unparseable(parsed: Column, text: ColumnOrName, expected: str) -> Column:
    """Return ``parsed``, failing the query if it is null for a non-null ``text``.

    Unlike a plain cast, this fails whether or not the session runs in ANSI mode.
    """
    message = F.format_string(f"Expected {expected} but found '%s'", text)
    return F.coalesce(parsed, F.when(F.isnotnull(text), F.raise_error(message)))
