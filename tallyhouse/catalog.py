"""The named queries: functions that take a session and a folder of input tables and return a DataFrame."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.insights import queries as insights
from tallyhouse.learning import queries as learning
from tallyhouse.models import queries as models
from tallyhouse.plans import queries as plans
from tallyhouse.quality import queries as quality
from tallyhouse.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries(*modules: ModuleType) -> dict[str, Query]:
    """The public functions that the modules define, by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


QUERIES = discover_queries(plans, models, streaming, quality, insights, learning)
