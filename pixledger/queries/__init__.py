"""Predefined queries over a dataset directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that write output also take an ``output_dir``. Where a query can be expressed in SQL, the adjacent
``<NAME>_SQL`` constant holds a DuckDB reference implementation, written for clarity rather than scale.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from pixledger.queries import annotation, audits, building, changes, streams, uploads

MODULES = (building, annotation, changes, uploads, audits, streams)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions, keyed by name."""
    return {
        name: function
        for module in MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
