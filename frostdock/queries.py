"""Discovery of the built-in queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from frostdock.plans.costing import queries as costing
from frostdock.plans.ewm import queries as ewm
from frostdock.plans.images import queries as images
from frostdock.plans.ledger import queries as ledger
from frostdock.plans.loads import queries as loads
from frostdock.plans.publishing import queries as publishing
from frostdock.plans.stock import queries as stock
from frostdock.plans.wms import queries as wms
from frostdock.plans.workforce import queries as workforce
from frostdock.streaming import queries as streams

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions of all ``queries`` modules, keyed by name in module order."""
    query_modules = (
        wms,
        ewm,
        costing,
        loads,
        workforce,
        stock,
        ledger,
        images,
        publishing,
        streams,
    )
    return {
        name: member
        for module in query_modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and inspect.getmodule(member) is module
        and name[0] != "_"
    }
