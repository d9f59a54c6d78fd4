"""Registry of predefined queries by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from farelake.plans import (
    customers,
    diagnostics,
    estimates,
    incremental,
    ingestion,
    market,
    preparation,
    repurchase,
    segmentation,
)

Query = Callable[[SparkSession, str], DataFrame]

TOPIC_MODULES = (
    ingestion,
    preparation,
    market,
    customers,
    diagnostics,
    segmentation,
    repurchase,
    incremental,
    estimates,
)


def all_queries() -> dict[str, Query]:
    """Return the public functions of the topic modules by name, in definition order."""
    return {
        name: member
        for module in TOPIC_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
