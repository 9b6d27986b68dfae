"""Registry of the built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from weekwatch.queries import (
    baseline,
    features,
    follow_ups,
    jobs,
    logs,
    models,
    profiles,
    rules,
    streams,
    uploads,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        jobs,
        uploads,
        logs,
        profiles,
        features,
        models,
        baseline,
        rules,
        follow_ups,
        streams,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
