"""Helpers for building column lists and predicates."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def aliased_columns(**expressions: str | Column) -> list[Column]:
    """Build aliased columns for ``select`` or ``agg`` from ``name=SQL string`` or ``name=Column`` arguments.

    Use SQL strings only for hard-coded expressions. Pass values from settings or data as a Column.
    """
    return [
        F.expr(f"{value} AS `{name}`") if isinstance(value, str) else value.alias(name)
        for name, value in expressions.items()
    ]


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND, using three-valued logic. Empty input evaluates to true."""
    return reduce(operator.and_, list(conditions) or [F.lit(True)])


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR, using three-valued logic. Empty input evaluates to false."""
    return reduce(operator.or_, list(conditions) or [F.lit(False)])


def all_not_null(*names: str) -> Column:
    """Return whether all the columns are non-null. Unlike ``dropna``, this supports predicate pushdown."""
    return F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in names))
