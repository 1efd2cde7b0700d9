"""Built-in queries. Each takes a session and a folder of Parquet tables and returns a DataFrame.

The folder contains ``<table>.parquet`` for the source tables, the settings and ``tree_nodes``. A
query reads only the tables that it needs.
"""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

TOPICS = (
    "deliveries",
    "usage",
    "payments",
    "features",
    "monitoring",
    "scoring",
    "evaluation",
    "explanations",
    "retention",
    "training",
)


def get_all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public query functions defined in the topic modules, keyed by name."""
    modules = [import_module(f"{__name__}.{topic}") for topic in TOPICS]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
