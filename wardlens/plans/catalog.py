"""Registry of predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wardlens.plans import (
    alerts,
    cleaning,
    cohorts,
    dashboards,
    estimates,
    graph,
    incremental,
    models,
    networks,
    outcomes,
    quality,
    screening,
    star,
)

_TOPICS = (
    quality,
    cleaning,
    screening,
    star,
    alerts,
    cohorts,
    graph,
    dashboards,
    outcomes,
    incremental,
    networks,
    estimates,
    models,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in _TOPICS
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and not name.startswith("_")
}
