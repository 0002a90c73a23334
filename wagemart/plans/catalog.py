"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from wagemart.plans import analysis, loads, quality, reports, streams, tables

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (loads, tables, reports, quality, analysis, streams)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
