"""Helpers for combining column expressions."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import array, col, inline, struct


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND."""
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR."""
    return reduce(operator.or_, conditions)


def sum_columns(names: Iterable[str]) -> Column:
    """Return the row-wise sum of the named columns."""
    return reduce(operator.add, map(col, names))


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def explode_records(records: Iterable[Mapping[str, Column]]) -> Column:
    """Return a generator expression that emits one row per record, for unpivoting a wide row of aggregates."""
    return inline(array(*(struct(*alias_columns(record)) for record in records)))
