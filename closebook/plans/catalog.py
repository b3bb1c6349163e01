"""Registry of plans by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from closebook.plans import (
    analysis,
    commentary,
    controls,
    deliveries,
    estimates,
    postings,
    streams,
    warehouse,
)

PLANS: dict[str, Callable[..., DataFrame]] = {
    name: plan
    for module in (
        warehouse,
        deliveries,
        controls,
        analysis,
        postings,
        commentary,
        streams,
        estimates,
    )
    for name, plan in vars(module).items()
    if inspect.isfunction(plan)
    and plan.__module__ == module.__name__
    and not name.startswith("_")
}
