"""Registry of all predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from barloom.plans import (
    backtests,
    evaluation,
    history,
    indicators,
    intraday,
    models,
    price_files,
    quotes,
    reports,
    streams,
    training_data,
)

MODULES = (
    history,
    quotes,
    price_files,
    indicators,
    intraday,
    training_data,
    models,
    evaluation,
    backtests,
    reports,
    streams,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
