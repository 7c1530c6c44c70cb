"""Registry of named queries. Each takes a SparkSession and a location; all other parameters have defaults."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starmart.analytics import queries as analytics
from starmart.loads import queries as loads
from starmart.models import queries as models
from starmart.plans import queries as plans
from starmart.quality import queries as quality
from starmart.reports import queries as reports

Query = Callable[[SparkSession, str], DataFrame]


def named_queries() -> dict[str, Query]:
    """Return the public functions defined in the ``queries`` modules, keyed by name."""
    return {
        name: function
        for module in (loads, plans, quality, reports, analytics, models)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
