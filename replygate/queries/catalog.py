"""Discover the named queries and their reference SQL."""

import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from replygate.queries import (
    corpus,
    inference,
    operations,
    predictions,
    quality,
    scoring,
    store,
    streams,
    topics,
)

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Collect every public function in the query modules that returns a DataFrame, keyed by name."""
    return {
        name: function
        for module in (
            corpus,
            scoring,
            topics,
            inference,
            store,
            streams,
            quality,
            operations,
            predictions,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and function.__annotations__.get("return") is DataFrame
        and not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the query's reference DuckDB SQL, or None if it has none."""
    return getattr(sys.modules[query.__module__], f"{query.__name__.upper()}_SQL", None)
