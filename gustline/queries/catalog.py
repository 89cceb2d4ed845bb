"""Registry of the predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gustline.queries import (
    anomalies,
    cleaning,
    files,
    loads,
    models,
    outliers,
    quality,
    streams,
    summaries,
    writes,
)

_MODULES = (
    cleaning,
    outliers,
    quality,
    summaries,
    anomalies,
    models,
    files,
    writes,
    loads,
    streams,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
