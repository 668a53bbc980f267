"""Registry of all named queries, used by the CLI and tests."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from kerbsight.plans.health import queries as health
from kerbsight.plans.ingest import queries as ingest
from kerbsight.plans.live import queries as live
from kerbsight.plans.monitor import queries as monitor
from kerbsight.plans.roads import queries as roads
from kerbsight.plans.traffic import queries as traffic
from kerbsight.plans.vision import queries as vision

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (ingest, monitor, roads, traffic, vision, health, live)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
