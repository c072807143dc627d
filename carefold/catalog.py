"""Registry of built-in queries by name. Each takes a SparkSession and a directory of landed source tables."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from carefold.jobs import queries as jobs
from carefold.linkage import queries as linkage
from carefold.models import queries as models
from carefold.plans import queries as plans
from carefold.quality import queries as quality
from carefold.reports import queries as reports
from carefold.streaming import queries as streaming

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (plans, jobs, reports, quality, linkage, models, streaming)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
