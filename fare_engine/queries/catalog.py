"""Look up the predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fare_engine.queries import (
    airlines,
    delivered_files,
    fact_table,
    fare_model,
    feed,
    kpi_tables,
    routes,
    staging,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    feed,
    delivered_files,
    staging,
    fact_table,
    kpi_tables,
    routes,
    airlines,
    fare_model,
)


def all_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def sql_of(query: Query) -> str | None:
    """Return the query's equivalent DuckDB SQL, or None if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
