"""Registry of built-in queries. Each query takes a Spark session and the input table directory."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    "loads",
    "upkeep",
    "quality",
    "delays",
    "operations",
    "tracks",
    "traffic",
    "linking",
    "network",
    "models",
    "streaming",
)


def get_topic_queries(topic: str) -> dict[str, Query]:
    """Return the queries defined in a topic's package, keyed by name."""
    module = importlib.import_module(f"skyledger.{topic}.queries")
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def get_all_queries() -> dict[str, Query]:
    """Return the queries for all topics, keyed by name."""
    return {
        name: query
        for topic in TOPICS
        for name, query in get_topic_queries(topic).items()
    }
