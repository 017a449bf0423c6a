"""Look up predefined queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from spanmill.plans import (
    app_metrics,
    estimates,
    learning,
    messages,
    requests,
    span_metrics,
    store,
    traces,
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (
            requests,
            messages,
            span_metrics,
            app_metrics,
            store,
            traces,
            estimates,
            learning,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
