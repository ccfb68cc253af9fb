"""Registry of all named queries, keyed by function name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from fieldtally.plans import (
    activity,
    audits,
    hierarchy,
    insights,
    loading,
    predictions,
    publishing,
    streams,
    waterfalls,
)

_QUERY_MODULES = (
    publishing,
    loading,
    activity,
    hierarchy,
    waterfalls,
    audits,
    insights,
    streams,
    predictions,
)

NAMED_QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: query
    for module in _QUERY_MODULES
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}
