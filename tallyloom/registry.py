"""The named queries: the functions of the four ``queries`` modules, less their helpers."""

from collections.abc import Callable
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

from tallyloom.catalog import queries as catalog
from tallyloom.crawl import queries as crawl
from tallyloom.ledger import queries as ledger
from tallyloom.messages import queries as messages

Query = Callable[[SparkSession, str], DataFrame]


def named_queries() -> dict[str, Query]:
    """Each takes a session and a folder of tables, and returns a DataFrame."""
    return {
        name: function
        for module in (ledger, messages, crawl, catalog)
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
