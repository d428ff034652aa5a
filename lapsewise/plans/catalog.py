"""Registry of named queries for the command-line interface."""

from __future__ import annotations

import inspect

from lapsewise.plans import (
    churners,
    datasets,
    distributions,
    listening,
    models,
    payments,
    quality,
    retention,
    segments,
)

QUERIES = {
    name: function
    for module in (
        datasets,
        payments,
        listening,
        segments,
        models,
        churners,
        retention,
        quality,
        distributions,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
