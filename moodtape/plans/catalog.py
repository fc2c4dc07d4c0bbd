"""Discovery of named queries."""

import inspect
from collections.abc import Callable
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from moodtape.plans import (
    dashboard,
    discussion,
    hourly,
    ingest,
    learning,
    posts,
    prices,
    streams,
    timeseries,
    upkeep,
    upvotes,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = [
    ingest,
    posts,
    hourly,
    dashboard,
    upvotes,
    discussion,
    prices,
    timeseries,
    upkeep,
    streams,
    learning,
]


def named_queries() -> dict[str, Query]:
    """Return all queries by name. A query is a public function defined in one of ``_MODULES``."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def get_parameter_types(query: Query) -> dict[str, type]:
    """Return the types of the optional parameters that follow ``spark`` and ``data_dir``."""
    params = list(inspect.signature(query).parameters.values())[2:]
    return {
        param.name: (get_args(param.annotation) or [param.annotation])[0]
        for param in params
    }
