"""Registry of plans, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from creditmart.plans import (
    features,
    labels,
    monitoring,
    portfolio,
    profiling,
    quality,
    scoring,
    steps,
    streams,
    training,
)

Plan = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    labels,
    features,
    profiling,
    portfolio,
    quality,
    training,
    scoring,
    monitoring,
    streams,
    steps,
)

PLANS: dict[str, Plan] = {
    name: plan
    for module in _MODULES
    for name, plan in vars(module).items()
    if inspect.isfunction(plan)
    and plan.__module__ == module.__name__
    and not name.startswith("_")
}
