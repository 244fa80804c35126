"""Predefined queries. Each takes a SparkSession and the input folder and returns a DataFrame.

Queries that can be expressed in SQL have a `.sql` file of the same name next to their code.
"""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    "jobs",
    "surveys",
    "deliveries",
    "locations",
    "weather",
    "poverty",
    "models",
    "steps",
)


def discover_queries() -> dict[str, Query]:
    """Return all queries by name: the topic modules' public `(spark, folder)` functions."""
    return {
        name: member
        for topic in TOPICS
        for name, member in vars(import_module(f"{__name__}.{topic}")).items()
        if inspect.isfunction(member)
        and not name.startswith("_")
        and list(inspect.signature(member).parameters) == ["spark", "folder"]
    }
