"""Registry for looking up built-in queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reachline.queries import analysis, inputs, ivr, ranking, streams, training, updates

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: member
        for module in (inputs, training, ranking, ivr, analysis, updates, streams)
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
