"""Helpers for combining boolean column expressions."""

import operator
from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import TypeVar

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, coalesce, col, lit, when

ColumnOrName = Column | str
Item = TypeVar("Item")


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, returning an existing ``Column`` unchanged."""
    return col(value) if isinstance(value, str) else value


def reduce_balanced(
    combine: Callable[[Item, Item], Item], items: Sequence[Item]
) -> Item:
    """Reduce a non-empty sequence as a balanced tree to limit plan and expression depth."""
    if len(items) <= 1:
        return items[0]
    middle = len(items) // 2
    return combine(
        reduce_balanced(combine, items[:middle]),
        reduce_balanced(combine, items[middle:]),
    )


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with SQL ``OR``. Return false if there are none."""
    return reduce_balanced(operator.or_, list(conditions) or [lit(False)])


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with SQL ``AND``. Return true if there are none."""
    return reduce_balanced(operator.and_, list(conditions) or [lit(True)])


def is_true(condition: ColumnOrName) -> Column:
    """Return the condition, treating null as false."""
    return coalesce(condition, lit(False))


def matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels whose condition is true, in input order."""
    return array_compact(
        array(*[when(condition, label) for label, condition in conditions.items()])
    )


def first_matching_label(
    conditions: Mapping[str, Column], default: str | None = None
) -> Column:
    """Return the first label whose condition is true, or ``default`` if none match."""
    labels = [when(condition, label) for label, condition in conditions.items()]
    return coalesce(*labels, lit(default))
